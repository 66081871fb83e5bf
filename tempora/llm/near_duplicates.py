"""Find documents that share most of their five-word shingles, and keep one of each group.

MinHash samples of each text are cut into bands; documents with an equal band
meet in a bucket.  The samples are also folded into an odd sketch: every sample
flips one bit of a small bitmap, and the bits in which two bitmaps differ tell
how similar the texts are.  Pairs that the sketches call similar are confirmed
on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm.components import connected_components
from tempora.llm.tables import DOCUMENT_COLUMNS, read_table, small_side, stored, texts_of
from tempora.llm.text_arrays import LOWER, mix, run_hashes, span_hashes, text_batches, word_spans

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 4
SAMPLES = BANDS * BAND_ROWS
SKETCH_LONGS = 8
SKETCH_BITS = 64 * SKETCH_LONGS
#: Pairs whose sketches estimate less than this aren't confirmed; four standard errors below 0.75.
LEAST_ESTIMATE = 0.55

_FACTORS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle of every text, and each text's first one (one more than texts).

    Letters A to Z count as lower case.  A text of fewer than five words is one
    shingle, a text without words has none.  Repeated shingles come repeatedly.
    """
    lower = LOWER[data]
    starts, ends, firsts = word_spans(lower, offsets)
    words = span_hashes(lower, starts, ends)
    counts = np.diff(firsts)
    per_text = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(per_text)])
    place = np.arange(begins[-1]) - np.repeat(begins[:-1], per_text) + np.repeat(firsts[:-1], per_text)
    runs = np.zeros(len(words), np.uint64)
    runs[:max(len(words) - SHINGLE_WORDS + 1, 0)] = run_hashes(words, SHINGLE_WORDS)
    for text in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        runs[firsts[text]] = run_hashes(words[firsts[text]:firsts[text + 1]], int(counts[text]))[0] + np.uint64(counts[text])
    return runs[place], begins


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: number of distinct shingles, two hashes of its word sequence, bands and odd sketch."""
    names = ["doc_id", "n_shingles", "k0", "k1", "bands", *(f"s{i}" for i in range(SKETCH_LONGS))]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_batches(batch.column(1)):
                found, begins = shingles(data, offsets)
                texts = len(offsets) - 1
                sizes = np.array([np.unique(found[a:b]).size for a, b in zip(begins[:-1], begins[1:])], np.int64)
                order = np.arange(len(found), dtype=np.uint64) - np.repeat(begins[:-1], np.diff(begins)).astype(np.uint64)
                filled = np.flatnonzero(sizes)
                samples = np.zeros((SAMPLES, texts), np.uint64)
                keys = np.zeros((2, texts), np.uint64)
                if len(filled):
                    at = begins[:-1][filled]
                    for i, factor in enumerate(_FACTORS):
                        samples[i, filled] = np.minimum.reduceat(found * factor, at)
                    keys[0, filled] = np.add.reduceat(mix(found + order * _FACTORS[0]), at)
                    keys[1, filled] = np.add.reduceat(mix(found ^ (order + np.uint64(1)) * _FACTORS[1]), at)
                samples = mix(samples + np.arange(SAMPLES, dtype=np.uint64)[:, None])
                bits = (samples >> np.uint64(40)).astype(np.int64) % SKETCH_BITS + np.arange(texts) * SKETCH_BITS
                odd = (np.bincount(bits.ravel(), minlength=texts * SKETCH_BITS) & 1).astype(np.uint8)
                sketch = np.packbits(odd).view(np.int64).reshape(texts, SKETCH_LONGS)
                bands = np.zeros((BANDS, texts), np.uint64)
                for r in range(BAND_ROWS):
                    bands = mix(bands * np.uint64(31) + samples[r::BAND_ROWS])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, texts), pa.array(sizes), *(pa.array(k.view(np.int64)) for k in keys),
                     pa.ListArray.from_arrays(pa.array(np.arange(texts + 1, dtype=np.int32) * BANDS),
                                              pa.array(np.ascontiguousarray(bands.T).ravel().view(np.int64))),
                     *(pa.array(np.ascontiguousarray(sketch[:, i])) for i in range(SKETCH_LONGS))], names=names)

    types = ["long", "long", "long", "long", "array<long>", *["long"] * SKETCH_LONGS]
    return texts_of(docs).mapInArrow(rows, ", ".join(f"{n} {t}" for n, t in zip(names, types)))


def sketches_allow(a: str, b: str) -> F.Column:
    """Whether the odd sketches of two rows estimate a similarity of ``LEAST_ESTIMATE`` or more."""
    differing = 2 * SAMPLES * (1 - LEAST_ESTIMATE)
    most = SKETCH_BITS / 2 * (1 - math.exp(-2 * differing / SKETCH_BITS))
    return sum(F.bit_count(F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}"))) for i in range(SKETCH_LONGS)) <= most


def confirm(pairs: DataFrame, texts: DataFrame, percent: int = 75) -> DataFrame:
    """The pairs (a, b) whose full shingle sets share ``percent`` of their union or more."""
    def similar(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keep = []
            for left, right in zip(frame["left"], frame["right"]):
                sets = []
                for text in (left, right):
                    data = np.frombuffer(text.encode(), np.uint8)
                    sets.append(np.unique(shingles(data, np.array([0, len(data)]))[0]))
                shared = np.intersect1d(*sets, assume_unique=True).size
                keep.append(100 * shared >= percent * (len(sets[0]) + len(sets[1]) - shared) > 0)
            yield frame.loc[np.array(keep, bool), ["a", "b"]]

    used = named_texts(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), texts)
    both = (pairs.join(used.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a")
            .join(used.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b"))
    return both.select("a", "b", "left", "right").mapInPandas(similar, "a long, b long")


def named_texts(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of the documents in ``ids``, one each."""
    return stored(texts.join(small_side(ids.distinct()), "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def remaining_links(members: DataFrame, sketches: DataFrame, texts: DataFrame, percent: int = 75, block: int = 512) -> DataFrame:
    """Links between documents that share a bucket but lie in different components: a, b.

    ``members`` has bucket, doc_id, component and component_size, ``sketches`` each document's sketch.
    Documents outside a bucket's largest component are compared with all
    documents of the bucket: first by sketch, then on full shingle sets.  Large
    buckets are cut into blocks, and each pair of blocks is a group of bounded
    size.  One link to each other component is enough and is all that's returned.
    """
    most = SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - LEAST_ESTIMATE) / SKETCH_BITS))
    sketch = [f"s{i}" for i in range(SKETCH_LONGS)]

    def sets(frame: pd.DataFrame) -> list[np.ndarray]:
        data = [np.frombuffer(text.encode(), np.uint8) for text in frame["text"]]
        return [np.unique(shingles(d, np.array([0, len(d)]))[0]) for d in data]

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("doc_id")
        rows, columns = frame[frame["row"]], frame[~frame["row"]]
        left, right = (np.ascontiguousarray(f[sketch].to_numpy(np.int64)).view(np.uint64) for f in (rows, columns))
        apart = rows["component"].to_numpy()[:, None] != columns["component"].to_numpy()[None, :]
        differing = sum(np.bitwise_count(left[:, i][:, None] ^ right[:, i][None, :]).astype(np.int16) for i in range(SKETCH_LONGS))
        likely = apart & (differing <= most)
        rows, columns, likely = rows[likely.any(axis=1)], columns[likely.any(axis=0)], likely[likely.any(axis=1)][:, likely.any(axis=0)]
        links = []
        if len(rows):
            found, wanted = sets(columns), sets(rows)
            sizes = np.array([len(f) for f in found])
            known, place = np.unique(np.concatenate(found), return_inverse=True)
            begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            components = columns["component"].to_numpy()
            for i, own in enumerate(wanted):
                shared = np.add.reduceat(np.isin(known, own, assume_unique=True)[place].astype(np.int64), begins)
                linked = np.flatnonzero(likely[i] & (100 * shared >= percent * (len(own) + sizes - shared)))
                _, one_each = np.unique(components[linked], return_index=True)
                links += [(rows["doc_id"].iat[i], columns["doc_id"].iat[j]) for j in linked[one_each]]
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    # Each step is stored, so that no plan repeats the steps before it.
    parts = members.groupBy("bucket", "component").agg(F.max("component_size").alias("whole"), F.count(F.lit(1)).alias("n"))
    buckets = stored(parts.groupBy("bucket").agg(F.max(F.struct("whole", "component", "n")).alias("top"), F.sum("n").alias("size"))
                     .where(F.col("size") > F.col("top.n"))
                     .select("bucket", F.col("top.component").alias("largest"), F.ceil(F.col("size") / block).alias("j_blocks"),
                             F.ceil((F.col("size") - F.col("top.n")) / block).alias("i_blocks")))
    rows = stored(members.join(buckets, "bucket")
                  .select("bucket", "doc_id", "component", (F.col("component") != F.col("largest")).alias("outside"), "i_blocks", "j_blocks"))
    used = named_texts(rows.select("doc_id"), texts).join(sketches, "doc_id")

    # A document outside stands in its block of rows, and every document in its block of columns, once for each block it meets.
    cell = lambda row, i, j: F.struct(F.lit(row).alias("row"), i.cast("long").alias("i"), j.cast("long").alias("j"))
    up_to = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    h = F.xxhash64("doc_id")
    as_row = F.transform(up_to("j_blocks"), lambda j: cell(True, F.pmod(h, F.col("i_blocks")), j))
    as_column = F.transform(up_to("i_blocks"), lambda i: cell(False, i, F.pmod(h, F.col("j_blocks"))))
    grid = (rows.join(used, "doc_id")
            .withColumn("cell", F.explode(F.when(F.col("outside"), F.concat(as_row, as_column)).otherwise(as_column)))
            .select("bucket", "doc_id", "component", "text", *sketch, "cell.*"))
    return grid.groupBy("bucket", "i", "j").applyInPandas(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their sets of lower-case five-word shingles
    share at least 75 % of their union.  ``component_id`` is the smallest doc_id
    that a document reaches by links, itself included, and ``kept`` marks the
    document with that id.  Copies of one word sequence are compared as one text.
    Null and empty texts have no shingles, are linked with nothing and are kept.
    A repeated doc_id gives a row for each of its rows, all with one component.
    A row without a doc_id has no component and isn't kept.
    """
    texts = texts_of(docs)
    signed = stored(signatures(docs))
    copies = signed.where("n_shingles > 0").groupBy("k0", "k1").agg(F.min("doc_id").alias("first_id"))
    first = stored(signed.where("n_shingles > 0").select("doc_id", "k0", "k1").join(copies, ["k0", "k1"])
                   .select("doc_id", "first_id").distinct())
    sketch = [f"s{i}" for i in range(SKETCH_LONGS)]
    distinct = stored(signed.join(first.where("doc_id = first_id").select("doc_id"), "doc_id", "left_semi")
                      .dropDuplicates(["doc_id"]).select("doc_id", "bands", *sketch))
    members = distinct.select("doc_id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(members.join(shared, "bucket"))

    # Every document of a bucket is compared with the bucket's first one.
    pairs = members.where("doc_id <> leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    used = distinct.drop("bands")
    likely = stored(pairs.join(used.alias("x"), F.col("a") == F.col("x.doc_id")).join(used.alias("y"), F.col("b") == F.col("y.doc_id"))
                    .where(sketches_allow("x", "y")).select("a", "b"))
    # Copies listed under several ids are linked through the smallest of them.
    links = confirm(likely, texts).unionByName(first.where("doc_id <> first_id").select(F.col("first_id").alias("a"), F.col("doc_id").alias("b")))
    links = stored(links)
    found = stored(connected_components(links))

    # Then the documents of a bucket that are still apart are compared with each other.
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    apart = (members.where("n > 2").select("bucket", "doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .withColumn("component", F.coalesce("component", "doc_id")).join(sizes, "component", "left").fillna(1, ["component_size"]))
    more = stored(remaining_links(stored(apart), used, texts))
    if more.limit(1).count():
        # Components found so far are links from their smallest document, so the first search isn't repeated.
        found = stored(connected_components(found.select(F.col("component").alias("a"), F.col("node").alias("b")).unionByName(more)))

    return (signed.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with the columns of a document table; rows without a doc_id stay."""
    copies = near_duplicate_groups(docs).where(~F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return docs.select(*DOCUMENT_COLUMNS).join(small_side(copies), "doc_id", "left_anti")
