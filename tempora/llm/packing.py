"""Pack documents into training sequences, each next to documents with similar words.

Every task reads its documents in shards of about ``shard_tokens`` tokens and
builds a BM25 index over each shard.  A window starts with an unused document;
the index returns its best unused neighbours, which fill the window in order of
their score.  When they run out, the next unused document brings its own neighbours.
A document that doesn't fit is cut, and its rest stays available,
so only the last window of a task can be short.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tempora.llm import token_ids
from tempora.llm.tables import read_table, texts_of
from tempora.llm.text_arrays import LOWER, release_memory, span_hashes, text_batches, word_spans

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
_DOC_BITS = np.uint64(24)
_DOC_MASK = np.uint64((1 << 24) - 1)


class Bm25Index:
    """Which documents of one shard share rare words, scored by BM25.

    ``words`` holds the word hashes of all documents, ``firsts`` the position of
    each document's first word (one more than documents).
    """

    def __init__(self, words: np.ndarray, firsts: np.ndarray, query_terms: int = 24, k1: float = 1.2, b: float = 0.75):
        lengths = np.diff(firsts)
        self.size = n = len(lengths)
        owner = np.repeat(np.arange(n, dtype=np.uint64), lengths)
        packed = np.sort(((words >> _DOC_BITS) << _DOC_BITS) | owner)
        new = np.ones(len(packed), bool)
        new[1:] = packed[1:] != packed[:-1]
        at = np.flatnonzero(new)
        counts = np.diff(np.append(at, len(packed)))
        packed = packed[at]
        docs = (packed & _DOC_MASK).astype(np.int32)
        terms = packed >> _DOC_BITS
        head = np.ones(len(terms), bool)
        head[1:] = terms[1:] != terms[:-1]
        begins = np.flatnonzero(head)
        found_in = np.diff(np.append(begins, len(terms)))
        term = np.repeat(np.arange(len(begins)), found_in)
        idf = np.log1p((n - found_in + 0.5) / (found_in + 0.5))
        norm = k1 * (1 - b + b * lengths / max(lengths.mean(), 1e-9)) if n else lengths
        self.weights = (idf[term] * counts * (k1 + 1) / (counts + norm[docs])).astype(np.float32)
        self.docs, self.begins, self.found_in = docs, begins, found_in
        # A document's query is its heaviest terms among those that another document has.
        shared = np.flatnonzero(found_in[term] > 1)
        order = shared[np.lexsort((-self.weights[shared], docs[shared]))]
        owners = docs[order]
        rank = np.arange(len(order)) - np.searchsorted(owners, owners)
        best = rank < query_terms
        self.query_terms = term[order[best]]
        self.query_firsts = np.searchsorted(owners[best], np.arange(n + 1))

    def neighbours(self, doc: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a query term with ``doc``, best first; ties by position."""
        terms = self.query_terms[self.query_firsts[doc]:self.query_firsts[doc + 1]]
        sizes = self.found_in[terms]
        total = int(sizes.sum())
        if not total:
            return np.zeros(0, np.int64)
        ends = np.cumsum(sizes)
        postings = np.arange(total) + np.repeat(self.begins[terms] - ends + sizes, sizes)
        docs = self.docs[postings]
        free = unused[docs]
        docs, weights = docs[free], self.weights[postings][free]
        found, back = np.unique(docs, return_inverse=True)
        return found[np.argsort(-np.bincount(back, weights, len(found)), kind="stable")]


def pack_shard(index: Bm25Index, tokens: np.ndarray, window: int, room: int) -> Iterator[tuple[int, int, int, bool]]:
    """Place all tokens of a shard: document, first token, length, and whether a new window begins.

    ``tokens`` are the documents' lengths; ``room`` is what the window begun by
    the previous shard still takes.
    """
    placed = np.zeros(len(tokens), np.int64)
    unused = tokens > 0
    queue: list[int] = []
    seed = 0
    while True:
        while queue and not unused[queue[-1]]:
            queue.pop()
        alone = not queue
        if queue:
            doc = queue.pop()
        else:
            while seed < len(tokens) and not unused[seed]:
                seed += 1
            if seed == len(tokens):
                return
            doc = seed
        while unused[doc]:
            begins = room == 0
            if begins:
                room = window
            length = int(min(room, tokens[doc] - placed[doc]))
            yield doc, int(placed[doc]), length, begins
            placed[doc] += length
            room -= length
            unused[doc] = placed[doc] < tokens[doc]
            if (begins or alone) and room:
                queue = index.neighbours(doc, unused)[::-1].tolist()


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1,
                   shard_tokens: int = 2_000_000) -> DataFrame:
    """Cut and pack all documents into sequences of ``window`` tokens; one row per piece.

    A document's tokens are the ids that the tokenizer gives its whole text,
    followed by ``end_id``; a null text counts as empty and has that id alone.
    Each token lies in exactly one piece: ``start`` and ``length`` place the
    piece in its document, ``sequence_id`` and ``offset`` in its sequence.
    ``ids_crc32`` is the CRC-32 of the piece's ids as little-endian 32-bit
    numbers, to check a sequence once it's written.  Repeated rows are packed
    as often as they come.  Memory follows ``shard_tokens`` and the longest text.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = token_ids.load(tokenizer)
        sequence, used = TaskContext.get().partitionId() << 32, window
        doc_ids, ids, sizes, words, word_counts = [], [], [], [], []

        def pack() -> pa.RecordBatch:
            nonlocal sequence, used
            flat, tokens = np.concatenate(ids), np.concatenate(sizes)
            firsts = np.concatenate([[0], np.cumsum(tokens)])
            index = Bm25Index(np.concatenate(words), np.concatenate([[0], np.cumsum(np.concatenate(word_counts))]))
            docs, rows = [], []
            for doc, start, length, begins in pack_shard(index, tokens, window, window - used):
                if begins:
                    sequence, used = sequence + 1, 0
                at = firsts[doc] + start
                docs.append(doc)
                rows.append((start, length, zlib.crc32(flat[at:at + length]), tokens[doc], sequence, used))
                used += length
            keys = pa.concat_arrays(doc_ids).take(pa.array(docs))
            for part in (doc_ids, ids, sizes, words, word_counts):
                part.clear()
            return pa.RecordBatch.from_arrays([keys, *(pa.array(np.array(c, np.int64)) for c in zip(*rows))],
                                              names=[c.split()[0] for c in PIECES.split(", ")])

        held = 0
        for batch in batches:
            for first, data, offsets in text_batches(batch.column(1)):
                flat, firsts = model.encode(data, offsets)
                doc_ids.append(batch.column(0).slice(first, len(offsets) - 1))
                ids.append(np.insert(flat, firsts[1:], end_id).astype("<u4"))
                sizes.append(np.diff(firsts) + 1)
                starts, ends, word_firsts = word_spans(data, offsets)
                words.append(span_hashes(LOWER[data], starts, ends))
                word_counts.append(np.diff(word_firsts))
                held += len(ids[-1])
                if held >= shard_tokens:
                    yield pack()
                    held = 0
        if held:
            yield pack()
        release_memory()

    return texts_of(docs).mapInArrow(pieces, PIECES)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer)
