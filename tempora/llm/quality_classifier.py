"""Tell good documents from bad by a regularised quadratic discriminant over text statistics.

Each class of labelled documents is modelled as one normal distribution of the
statistics.  Its covariance is shrunk towards the covariance of all classes and
towards a multiple of the identity, so that few labels are enough.  A score is
the posterior probability of the good class, from the difference of the two
log densities; the Cholesky factors are computed once, when the model is fitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm.tables import DOCUMENT_COLUMNS, read_table, stored, texts_of
from tempora.llm.text_arrays import LOWER, mix, run_hashes, span_hashes, text_batches, word_spans

STATISTICS = ["upper", "digit", "sentence_mark", "symbol", "exclamation", "wide", "word_length",
              "line_words", "new_words", "repeated_triples", "stutter"]

_CLASS = np.full(256, 5, np.int64)  # bytes of characters outside ASCII
_CLASS[:128] = 3  # symbols, unless set below
_CLASS[[*range(0, 33), 127]] = 7
_CLASS[97:123] = 6
_CLASS[65:91] = 0
_CLASS[48:58] = 1
_CLASS[[ord(c) for c in ".,;:?'\"()-"]] = 2
_CLASS[ord("!")] = 4


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` per text.

    Shares are smoothed with a prior worth a few dozen characters or words, so
    short and empty texts lie near the middle, and then spread by a logarithm.
    """
    n = len(offsets) - 1
    data = np.asarray(data)
    rows = np.repeat(np.arange(n), np.diff(offsets))
    kinds = np.bincount(rows * 8 + _CLASS[data], minlength=8 * n).reshape(n, 8).astype(float)
    starts, ends, firsts = word_spans(data, offsets)
    words = np.diff(firsts).astype(float)
    lines = np.bincount(rows[data == 10], minlength=n) + 1.0
    chars = kinds[:, :7].sum(axis=1)
    prior = np.array([0.02, 0.002, 0.03, 0.001, 0.0005, 0.02])
    shares = (kinds[:, :6] + 60 * prior) / (chars + 60)[:, None]

    hashes = span_hashes(LOWER[data], starts, ends)
    owner = np.repeat(np.arange(n), np.diff(firsts))
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    _, first = np.unique(hashes ^ salt[owner], return_index=True)
    distinct = np.bincount(owner[first], minlength=n)
    triples = run_hashes(hashes, 3)
    inside = owner[:len(triples)] == owner[2:len(triples) + 2]
    triple_owner = owner[:len(triples)][inside]
    _, first = np.unique(triples[inside] ^ salt[triple_owner], return_index=True)
    all_triples = np.bincount(triple_owner, minlength=n)
    repeated = all_triples - np.bincount(triple_owner[first], minlength=n)
    twice = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    stutter = np.bincount(owner[1:][twice], minlength=n)
    return np.column_stack([
        np.log(shares),
        np.log((chars + 6.0 * 20) / (words + 20)),
        np.log((words + 20.0) / (lines + 1)) / np.log(words + 40),
        np.log((distinct + 20.0) / (words + 20)) / np.log(words + 40),
        np.log((repeated + 0.5) / (all_triples + 30)),
        np.log((stutter + 0.5) / (words + 30)),
    ])


def _column_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text of an Arrow column."""
    return np.concatenate([np.zeros((0, len(STATISTICS))), *(text_statistics(data, offsets) for _, data, offsets in text_batches(texts))])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``STATISTICS`` of each whole text; a null text counts as empty."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = _column_statistics(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(table[:, i]) for i in range(len(STATISTICS)))],
                                             names=["doc_id", *STATISTICS])

    return texts_of(docs).mapInArrow(rows, ", ".join(["doc_id long", *(f"{s} double" for s in STATISTICS)]))


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Class means, inverse Cholesky factors and log weights; no classes if labels were missing."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame, label: str, shrink: float = 0.2, ridge: float = 0.02) -> "QuadraticDiscriminant":
        """Fit on all rows of ``labelled`` from sums that Spark computes; only those sums reach the driver.

        ``shrink`` is the weight of the pooled covariance, ``ridge`` that of the
        identity.  Without two rows of either class the model knows nothing and
        scores every document 1.
        """
        pairs = [(i, j) for i in range(len(STATISTICS)) for j in range(i, len(STATISTICS))]
        sums = (labelled.where(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int").alias("label"))
                .agg(F.count(F.lit(1)).alias("n"), *(F.sum(s).alias(s) for s in STATISTICS),
                     *(F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])).alias(f"p{i}_{j}") for i, j in pairs)))
        found = {r["label"]: r for r in sums.collect()}
        if len(found) < 2 or min(r["n"] for r in found.values()) < 2:
            return cls(np.zeros((0, 0)), np.zeros((0, 0, 0)), np.zeros(0))
        counts = np.array([found[k]["n"] for k in (0, 1)], float)
        means = np.array([[found[k][s] / found[k]["n"] for s in STATISTICS] for k in (0, 1)])
        spread = np.zeros((2, len(STATISTICS), len(STATISTICS)))
        for k in (0, 1):
            for i, j in pairs:
                spread[k, i, j] = spread[k, j, i] = found[k][f"p{i}_{j}"] / counts[k] - means[k, i] * means[k, j]
        pooled = np.tensordot(counts / counts.sum(), spread, 1)
        factors, weights = [], []
        for k in (0, 1):
            mixed = (1 - shrink) * spread[k] + shrink * pooled
            mixed = (1 - ridge) * mixed + ridge * np.eye(len(STATISTICS)) * max(np.trace(mixed) / len(STATISTICS), 1e-6)
            lower = np.linalg.cholesky(mixed)
            factors.append(np.linalg.inv(lower))
            weights.append(np.log(counts[k] / counts.sum()) - np.log(np.diag(lower)).sum())
        return cls(means, np.array(factors), np.array(weights))

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Posterior probability of label 1 for each row."""
        if not len(self.weights):
            return np.ones(len(statistics))
        logs = [w - 0.5 * (((statistics - m) @ f.T) ** 2).sum(axis=1)
                for m, f, w in zip(self.means, self.factors, self.weights)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def _held_out(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def _learned(statistics: DataFrame, labels: DataFrame, folds: int) -> QuadraticDiscriminant:
    """The model of the labelled documents that aren't held out."""
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("quality"))
    return QuadraticDiscriminant.fit(statistics.where(~_held_out(folds)).join(known, "doc_id"), "quality")


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, folds: int = 5) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score, predicted.

    Labels (doc_id, quality 0 or 1) are learned only where the CRC-32 of the
    id's text isn't divisible by ``folds``; the rest is held out for judging the
    model.  ``predicted`` is 1 from ``threshold`` on.  Null and empty texts get
    the score of a text without features; null labels are ignored, and of
    several labels for one document the greatest counts.  A repeated document
    gives a repeated row.
    """
    statistics = stored(document_statistics(docs))
    model = _learned(statistics, labels, folds)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.column_stack([batch.column(i + 1).to_numpy(zero_copy_only=False) for i in range(len(STATISTICS))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(table))], names=["doc_id", "score"])

    return (statistics.mapInArrow(rows, "doc_id long, score double")
            .select("doc_id", F.coalesce(_held_out(folds), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, folds: int = 5) -> DataFrame:
    """The documents that the classifier predicts to be good, with the columns of a document table.

    Each row is judged by its own text, so rows without a doc_id or with a repeated one count like any other.
    """
    model = _learned(stored(document_statistics(docs)), labels, folds)
    rows = docs.select(*DOCUMENT_COLUMNS)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(_column_statistics(batch.column(1))) >= threshold))

    return rows.mapInArrow(good, rows.schema)
