"""Token ids of many texts, with the ids of words that were seen before kept in a table.

A byte-level BPE tokenizer cuts a text into pieces before it merges bytes, and
never merges across a cut.  Words repeat, so the tokenizer itself encodes a
piece once and the table answers for its repeats.  The table has a fixed number
of rows: a new piece replaces the one in its row, so memory stays bounded.
Other tokenizers encode whole texts.
"""

from __future__ import annotations

import json
import os

import numpy as np

from tempora.llm.text_arrays import IS_SPACE, span_hashes

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_MARK = np.zeros(256, bool)
_MARK[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'"]] = True

_LOADED: dict[str, "TokenIds"] = {}


def load(path: str) -> "TokenIds":
    """The tokenizer in ``path`` (``.json`` or ``.model``), loaded once per Python worker."""
    if path not in _LOADED:
        _LOADED[path] = TokenIds(path)
    return _LOADED[path]


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where byte-level BPE certainly cuts: at the start of each text,
    before white space that follows something else, and between an ASCII letter
    and an ASCII mark other than an apostrophe."""
    cut = np.zeros(len(data), bool)
    space = IS_SPACE[data]
    # The last byte of a wide white-space character must not pass for a letter.
    wide = np.zeros(len(data), bool)
    wide[1:] = (data[1:] >= 0x80) & (data[:-1] == 0xC2)
    wide[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    cut[1:] = (space[1:] & ~space[:-1] & ~wide[:-1]) | (_MARK[data[1:]] & _LETTER[data[:-1]])
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


class TokenIds:
    """Encode batches of texts; ``rows`` and ``width`` bound the table of known pieces."""

    def __init__(self, path: str, rows: int = 1 << 21, width: int = 7):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.separator, self.special = None, []
        if path.endswith(".model"):
            import sentencepiece

            self._model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: self._model.encode(texts, num_threads=1)
        else:
            from tokenizers import Tokenizer

            self._model = Tokenizer.from_file(path)
            self._model.no_truncation()
            self._model.no_padding()
            self._encode = lambda texts: [e.ids for e in self._model.encode_batch_fast(texts, add_special_tokens=False)]
            with open(path, encoding="utf-8") as f:
                spec = json.load(f)
            cuts = spec.get("pre_tokenizer") or {}
            plain = [t for t in spec.get("added_tokens", []) if not (t["lstrip"] or t["rstrip"] or t["single_word"])]
            if (cuts.get("type") == "ByteLevel" and cuts.get("use_regex", True) and not cuts.get("add_prefix_space")
                    and not spec.get("normalizer") and plain and len(plain) == len(spec["added_tokens"])):
                self.separator = plain[0]["content"].encode(), plain[0]["id"]
                self.special = [t["content"].encode() for t in plain]
        self._keys = np.zeros(rows if self.separator else 0, np.uint64)
        self._ids = np.zeros((len(self._keys), width), np.uint16 if self._small() else np.uint32)
        self._sizes = np.zeros(len(self._keys), np.uint8)

    def _small(self) -> bool:
        return self.separator is not None and self._model.get_vocab_size() <= 1 << 16

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the position of each text's first id (one more than texts)."""
        whole = self._with_special(data, offsets)
        if whole is not None:
            lists = [np.asarray(x, np.uint32) for x in whole]
            return (np.concatenate(lists) if lists else np.zeros(0, np.uint32),
                    np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)]).astype(np.int64))
        starts, sizes, ids, long = self._pieces(data, offsets)
        ends = np.cumsum(sizes, dtype=np.int64)
        total = int(ends[-1]) if len(ends) else 0
        out = np.zeros(total, np.uint32)
        width = ids.shape[1]
        short = sizes <= width
        filled = np.arange(width) < np.where(short, sizes, 0)[:, None]
        if short.all():
            out[:] = ids[filled]
        else:
            place = np.repeat(short, sizes)
            out[place] = ids[filled]
            for i, found in long.items():
                out[ends[i] - len(found):ends[i]] = found
        firsts = np.concatenate([[0], ends])[np.searchsorted(starts, offsets)]
        return out, firsts

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The number of ids of each text."""
        whole = self._with_special(data, offsets)
        if whole is not None:
            return np.array([len(x) for x in whole], np.int64)
        starts, sizes, _, _ = self._pieces(data, offsets, with_ids=False)
        return np.diff(np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[np.searchsorted(starts, offsets)])

    def _with_special(self, data: np.ndarray, offsets: np.ndarray) -> list | None:
        """Ids by the tokenizer alone, where cuts aren't known or a text spells out a special token."""
        raw = None
        if self.separator:
            raw = data.tobytes()
            if not any(s in raw for s in self.special):
                return None
        raw = data.tobytes() if raw is None else raw
        return [self._encode([raw[a:b].decode("utf-8", "replace")])[0] for a, b in zip(offsets[:-1], offsets[1:])]

    def _pieces(self, data: np.ndarray, offsets: np.ndarray, with_ids: bool = True):
        """Start, number of ids and first ids of each piece; all ids of pieces beyond the table's width."""
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        hashes = span_hashes(data, starts, ends)
        rows = (hashes >> np.uint64(20)).astype(np.int64) & (len(self._keys) - 1)
        sizes = self._sizes[rows].astype(np.int64)
        ids = self._ids[rows] if with_ids else self._ids[:0]
        new = np.flatnonzero(self._keys[rows] != hashes)
        long: dict[int, np.ndarray] = {}
        if len(new):
            _, first, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            at = new[first]
            raw = data.tobytes()
            mark, mark_id = self.separator
            joined = mark.join([raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            flat = np.asarray(self._encode([joined.decode("utf-8", "replace")])[0], np.uint32)
            stops = np.append(np.flatnonzero(flat == mark_id), len(flat))
            begins = np.concatenate([[0], stops[:-1] + 1])
            found = stops - begins
            width = self._ids.shape[1]
            spread = np.minimum(begins[:, None] + np.arange(width), len(flat) - 1)
            first_ids = flat[spread].astype(self._ids.dtype)
            sizes[new] = found[back]
            if with_ids:
                ids[new] = first_ids[back]
                for k in np.flatnonzero(found[back] > width):
                    long[int(new[k])] = flat[begins[back[k]]:stops[back[k]]]
            keep = found <= width
            kept = rows[at][keep]
            self._ids[kept], self._sizes[kept] = first_ids[keep], found[keep]
            # Two new pieces of one row: the key written last must match the ids written last.
            self._keys[kept] = hashes[at][keep]
        return starts, sizes, ids, long
