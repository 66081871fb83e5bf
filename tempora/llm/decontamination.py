"""Find documents that hold passages of a benchmark, allowing for small edits.

A window of a document and a benchmark item are compared as word sequences.  The
CGK embedding (Chakraborty, Goldenberg, Koucky, 2016) walks along a sequence and
at each step repeats or leaves the current word by a random rule that both sides
share, so sequences at a small edit distance agree in most steps.  Each
repetition samples a few steps as a hash key; windows and items with an equal key
are compared by their exact edit distance.  Items of a few words leave no room for
edits and are looked up as they are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm.tables import DOCUMENT_COLUMNS, read_table, small_side, texts_of
from tempora.llm.text_arrays import mix, run_hashes, span_hashes, text_batches, word_spans

#: Items of fewer words must occur unchanged.
LEAST_EDITED_WORDS = 8
#: Share of an item's words that may be inserted, deleted or replaced.
EDITS = 0.2
REPETITIONS, SAMPLED_STEPS = 32, 3
GRAM = 3

#: Characters of scripts that don't separate words (Thai to Khmer, kana, Han) count as words; their punctuation doesn't count.
_UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF])|[\u3000-\u303F\uFF00-\uFF0F\uFF1A-\uFF20]"

_BETWEEN = np.zeros(256, bool)
_BETWEEN[[c for c in range(128) if not chr(c).isalnum()]] = True


def edits_allowed(words: int) -> int:
    return int(EDITS * words)


def normal_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of lower-case texts, without ASCII punctuation, and each text's first word."""
    starts, ends, firsts = word_spans(data, offsets, _BETWEEN)
    return span_hashes(data, starts, ends), firsts


def plain_text(text: Column) -> Column:
    """``text`` in lower case, with spaces around each character of a script that has none."""
    return F.regexp_replace(F.lower(text), _UNSPACED, " $1 ")


def sampled_keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """One hash key per repetition and window, from ``2 * size`` steps of the CGK walk from each start."""
    random = np.random.default_rng(size)
    padded = np.append(words, np.uint64(0))
    keys = np.zeros((REPETITIONS, len(starts)), np.uint64)
    for r in range(REPETITIONS):
        sampled = set(random.choice(2 * size, SAMPLED_STEPS, replace=False).tolist())
        salts = random.integers(1, 1 << 63, 2 * size, np.uint64)
        at = starts.copy()
        for step in range(max(sampled) + 1):
            word = padded[np.where(at < ends, at, len(words))]
            if step in sampled:
                keys[r] = mix(keys[r] * np.uint64(3) + word)
            at += (((word ^ salts[step]) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(63)).astype(np.int64)
        keys[r] += np.uint64(r)
    return keys


def least_edits(item: np.ndarray, words: np.ndarray) -> int:
    """Smallest word edit distance between ``item`` and any run of ``words``."""
    row = np.zeros(len(words) + 1, np.int64)
    steps = np.arange(len(words) + 1)
    for i, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = i
        new[1:] = np.minimum(row[1:] + 1, row[:-1] + (words != word))
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min())


class ItemIndex:
    """Sampled keys and three-word runs of a bounded set of benchmark items, and short items by their words."""

    def __init__(self, items: list[tuple[int, str]], least_words: int = 1):
        self.ids, self.words = [], []
        self.short: dict[int, dict[int, list[tuple[int, np.ndarray]]]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            data = np.frombuffer(text.encode(), np.uint8)
            words, _ = normal_words(data, np.array([0, len(data)]))
            if len(words) >= max(LEAST_EDITED_WORDS, least_words):
                self.ids.append(item_id)
                self.words.append(words)
            elif len(words) >= max(least_words, 1):
                self.short[len(words)][int(run_hashes(words, len(words))[0])].append((item_id, words))
        self.short = {size: dict(items) for size, items in self.short.items()}
        sizes = [len(w) for w in self.words]
        self.longest = max(sizes, default=0)
        # A window within the allowed edits still shares this many three-word runs with its item.
        self.least_grams = min((max(n - GRAM + 1 - GRAM * edits_allowed(n), 1) for n in sizes), default=1)
        self.grams = np.unique(np.concatenate([run_hashes(w, GRAM) for w in self.words] or [np.zeros(0, np.uint64)]))
        self.marks = np.zeros(1 << 20, bool)
        self.marks[(self.grams >> np.uint64(44)).astype(np.int64)] = True
        self.keys: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for i, w in enumerate(self.words):
            size = 1 << (len(w).bit_length() - 1)
            for key in sampled_keys(w, np.array([0]), np.array([len(w)]), size)[:, 0].tolist():
                self.keys[size][key].append(i)
        self.keys = {size: dict(keys) for size, keys in self.keys.items()}

    def find(self, words: np.ndarray, firsts: np.ndarray) -> list[tuple[int, int, int]]:
        """Text, item id and edits of every item found in a batch of texts."""
        return self._unchanged(words, firsts) + [(t, self.ids[i], edits) for t, i, edits in self._edited(words, firsts)]

    def _unchanged(self, words: np.ndarray, firsts: np.ndarray) -> list[tuple[int, int, int]]:
        found = []
        for size, items in self.short.items():
            runs = run_hashes(words, size)
            places = np.flatnonzero(np.isin(runs, np.fromiter(items, np.uint64, len(items))))
            text = np.searchsorted(firsts, places, side="right") - 1
            inside = places + size <= firsts[text + 1]
            # One place of each run in each text is enough.
            seen = {(t, int(runs[p])): p for t, p in zip(text[inside].tolist(), places[inside].tolist())}
            found += [(t, item_id, 0) for (t, run), p in seen.items() for item_id, item in items[run] if np.array_equal(item, words[p:p + size])]
        return found

    def _edited(self, words: np.ndarray, firsts: np.ndarray) -> list[tuple[int, int, int]]:
        if not self.words:
            return []
        runs = run_hashes(words, GRAM)
        hits = np.flatnonzero(self.marks[(runs >> np.uint64(44)).astype(np.int64)])
        hits = hits[np.isin(runs[hits], self.grams)]
        if not len(hits):
            return []
        seen = np.zeros(len(words) + self.longest + 1, np.int64)
        seen[hits + 1] = 1
        seen = np.cumsum(seen)
        reach = self.longest + edits_allowed(self.longest)
        starts = np.flatnonzero(seen[np.minimum(np.arange(len(words)) + reach, len(seen) - 1)] - seen[:len(words)] >= self.least_grams)
        text = np.searchsorted(firsts, starts, side="right") - 1
        found: dict[tuple[int, int], int] = {}
        for size, index in self.keys.items():
            keys = sampled_keys(words, starts, np.minimum(starts + 2 * size, firsts[text + 1]), size)
            known = np.fromiter(index, np.uint64, len(index))
            tested = set()
            for r, s in zip(*np.nonzero(np.isin(keys, known))):
                for item in index[int(keys[r, s])]:
                    near = (int(text[s]), item, int(starts[s]) // 4)
                    if near in tested or (near[0], item) in found and found[near[0], item] == 0:
                        continue
                    tested.add(near)
                    allowed = edits_allowed(len(self.words[item]))
                    begin = max(int(starts[s]) - allowed - 4, int(firsts[text[s]]))
                    end = min(int(starts[s]) + len(self.words[item]) + allowed + 4, int(firsts[text[s] + 1]))
                    # Each of the item's words that the window lacks costs an edit, so most windows need no exact distance.
                    missing = np.isin(self.words[item], words[begin:end], invert=True).sum()
                    best = found.get((near[0], item), allowed + 1)
                    if missing < best:
                        edits = least_edits(self.words[item], words[begin:end])
                        if edits < best:
                            found[near[0], item] = edits
        return [(t, i, e) for (t, i), e in sorted(found.items())]


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, slice_bytes: int = 32 << 20, least_words: int = 1) -> DataFrame:
    """Every benchmark item found in every document: doc_id, item_id, edits.

    Case and ASCII punctuation don't count.  ``edits`` is the number of words
    inserted, deleted or replaced, at most a fifth of the item's words, and 0 for
    items of fewer than eight words.  Items without words or with fewer than ``least_words``
    are ignored, null ones among them; null texts hold nothing.  The benchmark is sent to the tasks in slices of ``slice_bytes``, and
    the documents are read once for each, so any benchmark fits in memory.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), plain_text(F.col("text").cast("string")).alias("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = total // slice_bytes + 1
    texts = texts_of(docs).withColumn("text", plain_text(F.col("text")))
    schema = "doc_id long, item_id long, edits long"

    def search(part: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == part).distinct().collect()
        index = ItemIndex([tuple(r) for r in rows], least_words)

        def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column(0).to_pylist()
                found = []
                for first, data, offsets in text_batches(batch.column(1)):
                    found += [(keys[first + t], i, e) for t, i, e in index.find(*normal_words(data, offsets))]
                yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in range(3)],
                                                 names=["doc_id", "item_id", "edits"])

        return texts.mapInArrow(passages, schema)

    result = search(0)
    for part in range(1, slices):
        result = result.unionByName(search(part))
    return result


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that leaked into the documents."""
    return find_benchmark_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = 4) -> DataFrame:
    """The documents that hold no benchmark passage, with the columns of a document table.

    Items of fewer than ``least_words`` words, such as "yes" or "New York", are everyday
    language and prove no leak, so they drop nothing.
    """
    found = find_benchmark_passages(docs, benchmark, least_words=least_words).select("doc_id").distinct()
    return docs.select(*DOCUMENT_COLUMNS).join(small_side(found), "doc_id", "left_anti")
