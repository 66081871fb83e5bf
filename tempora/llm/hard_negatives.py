"""Hard negatives: rows of another label that are almost as close to an anchor as its positives.

Every block of rows gets one-bit codes: the vectors are turned by random rotations and
only the signs are kept, along with each vector's length and its alignment with its code.
Counting the common bits of a code and a query estimates their inner product.  What the
code leaves out is at right angles to it, so the Cauchy-Schwarz inequality bounds its part,
and every estimate comes with an interval that surely holds the score.  Rows whose
interval cannot reach a result are dropped; the others are scored in integers.  The
result is therefore exact, whatever the vectors are like.

A first pass finds the positives of all anchors, a second one the negatives in the
score range that those set.  Anchors and rows are compared block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.llm.tables import read_table, stored
from tempora.llm.vectors import in_blocks, in_order, matrix, result_table, rotation, usable

#: Rotations whose signs make up a code: more bits give narrower intervals.
ROTATIONS = 2
#: Binary digits of a rotated query's components.
PLANES = 6
#: Rows with the best estimates, which are scored first to see what score a result must reach.
FIRST = 32
#: Pairs of an anchor and a row that are estimated at once.
PAIRS = 131_072
#: Beyond every score.
BEYOND = 2 ** 62

NEAREST = "anchor_id long, vec_id long, score long"
MINED = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Integer components: 256 times the vector, rounded down."""
    return np.floor(vectors * 256)


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products; doubles hold them exactly up to 2**53, longs beyond."""
    most = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1]
    if most < 2 ** 53:
        return (queries @ rows.T).astype(np.int64)
    return queries.astype(np.int64) @ rows.astype(np.int64).T


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of true and false as 64-bit words."""
    octets = np.packbits(bits, axis=-1)
    return np.ascontiguousarray(np.pad(octets, [(0, 0)] * (bits.ndim - 1) + [(0, -octets.shape[-1] % 8)])).view(np.uint64)


class Codes:
    """One-bit codes of ``rows``, and bounds of the rows' inner products with queries."""

    def __init__(self, rows: np.ndarray, turns: np.ndarray):
        signs = rows @ turns > 0
        back = np.where(signs, 1.0, -1.0) @ turns.T
        self.turns = turns
        self.words = packed(signs)
        self.ones = signs.sum(axis=1)
        self.length = np.linalg.norm(back, axis=1)
        self.norm = np.linalg.norm(rows, axis=1)
        both = np.maximum(self.length * self.norm, 1e-300)
        self.alignment = np.clip(np.einsum("ij,ij->i", back, rows) / both, 0, 1)

    def interval(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Middle and half width of the interval that holds each inner product, a row for each query."""
        turned = queries @ self.turns
        least = turned.min(axis=1, keepdims=True)
        step = np.maximum(np.ptp(turned, axis=1, keepdims=True), 1e-300) / (2 ** PLANES - 1)
        levels = np.rint((turned - least) / step).astype(np.int64)
        rounding = np.abs(turned - least - step * levels).sum(axis=1, keepdims=True)
        common = np.zeros((len(queries), len(self.words)), np.int32)
        for plane in range(PLANES):
            query_words = packed(levels >> plane & 1 == 1)
            for word in range(self.words.shape[1]):
                shared = np.bitwise_count(query_words[:, word, None] & self.words[:, word])
                common += shared.astype(np.int32) << plane
        whole = least * turned.shape[1] + step * levels.sum(axis=1, keepdims=True)
        along = (2 * (least * self.ones + step * common) - whole) / np.maximum(self.length, 1e-300)
        slack = rounding / np.maximum(self.length, 1e-300)
        square = np.einsum("ij,ij->i", queries, queries)[:, None]
        across = np.sqrt(np.maximum(square - np.maximum(np.abs(along) - slack, 0) ** 2, 0))
        half = self.norm * (self.alignment * slack + np.sqrt(1 - self.alignment ** 2) * across)
        return self.norm * self.alignment * along, half * (1 + 1e-9) + 1e-6


def reaching(anchors: np.ndarray, rows: np.ndarray, codes: Codes, allowed: np.ndarray,
             wanted: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and score of each allowed pair whose score lies within the anchor's bounds.

    ``wanted`` gives the least and the greatest useful score of each anchor, from the scores of its best estimates.
    """
    middle, half = codes.interval(anchors)
    first = np.argpartition(np.where(allowed, -middle, np.inf), min(FIRST, len(rows)) - 1)[:, :FIRST]
    scores = np.einsum("ad,afd->af", anchors.astype(np.int64), rows[first].astype(np.int64))
    low, high = (bound[:, None] for bound in wanted(np.where(np.take_along_axis(allowed, first, 1), scores, -BEYOND)))
    kept = allowed & (middle + half >= low) & (middle - half <= high)
    columns = np.flatnonzero(kept.any(axis=0))
    exact = products(anchors, rows[columns])
    anchor, column = np.nonzero(kept[:, columns] & (exact >= low) & (exact <= high))
    return anchor, columns[column], exact[anchor, column]


def nth_best(scores: np.ndarray, n: int) -> np.ndarray:
    """The ``n``-th greatest score of each row, or one below all scores if there are fewer."""
    return np.sort(scores, axis=1)[:, -n] if scores.shape[1] >= n else np.full(len(scores), -BEYOND)


def _parts(anchors: np.ndarray, rows: int) -> Iterator[np.ndarray]:
    return iter(np.array_split(anchors, -(-len(anchors) * rows // PAIRS)) if len(anchors) and rows else ())


def nearest_alike(size: int, count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For a block of anchors and one of rows: the ``count`` best other rows of each anchor's label."""
    turns = np.hstack([rotation(size, seed) for seed in range(ROTATIONS)])

    def compare(queries: pa.Table, block: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        anchor_ids, ids = queries["vec_id"].to_numpy(), block["vec_id"].to_numpy()
        anchors, rows = scaled(matrix(queries["vector"], size)), scaled(matrix(block["vector"], size))
        anchor_labels, labels = queries["label"].to_numpy(), block["label"].to_numpy()
        for label in np.unique(anchor_labels):
            of_label = np.flatnonzero(labels == label)
            codes = Codes(rows[of_label], turns)
            for part in _parts(np.flatnonzero(anchor_labels == label), len(of_label)):
                anchor, row, score = reaching(anchors[part], rows[of_label], codes, anchor_ids[part, None] != ids[of_label],
                                              lambda scores: (nth_best(scores, count), np.full(len(scores), BEYOND)))
                order, rank = in_order(anchor, score, ids[of_label[row]])
                order = order[rank < count]
                for column, values in zip(out, (anchor_ids[part[anchor]], ids[of_label[row]], score)):
                    column.append(values[order])
        return result_table(NEAREST, out)
    return compare


def negatives_below(size: int, positives: int, count: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For a block of anchors and one of rows: the ``count`` best rows of other labels in the range of each positive."""
    turns = np.hstack([rotation(size, seed) for seed in range(ROTATIONS)])

    def compare(queries: pa.Table, block: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], [], [], []]
        anchor_ids, ids = queries["vec_id"].to_numpy(), block["vec_id"].to_numpy()
        anchors, rows = scaled(matrix(queries["vector"], size)), scaled(matrix(block["vector"], size))
        anchor_labels, labels = queries["label"].to_numpy(), block["label"].to_numpy()
        positive_ids = matrix(queries["positive_ids"], positives, np.int64)
        positive_scores = matrix(queries["positive_scores"], positives, np.int64)
        known = np.arange(positives) < queries["positive_ids"].combine_chunks().value_lengths().to_numpy()[:, None]
        least = np.where(known, -(-positive_scores * low // 100), BEYOND)
        most = np.where(known, positive_scores * high // 100, -BEYOND)
        codes = Codes(rows, turns)
        for part in _parts(np.arange(len(anchors)), len(rows)):
            def wanted(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                reach = [np.maximum(lo, nth_best(np.where((scores >= lo[:, None]) & (scores <= hi[:, None]), scores, -BEYOND), count))
                         for lo, hi in zip(least[part].T, most[part].T)]
                return np.min(reach, axis=0), most[part].max(axis=1)

            anchor, row, score = reaching(anchors[part], rows, codes, anchor_labels[part, None] != labels, wanted)
            anchor = part[anchor]
            for n in range(positives):
                fits = np.flatnonzero((score >= least[anchor, n]) & (score <= most[anchor, n]))
                order, rank = in_order(anchor[fits], score[fits], ids[row[fits]])
                fits = fits[order[rank < count]]
                of = anchor[fits]
                for column, values in zip(out, (anchor_ids[of], positive_ids[of, n], ids[row[fits]], positive_scores[of, n], score[fits])):
                    column.append(values)
        return result_table(MINED, out)
    return compare


def ranked(found: DataFrame, of: list[str], score: str, vec_id: str, count: int) -> DataFrame:
    """The ``count`` best rows of each group, with their ``rank`` from 1; ties go to the smaller id."""
    best = Window.partitionBy(*of).orderBy(F.desc(score), vec_id)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(embeddings: DataFrame, anchor: Column, label: str | Column = "label", vector: str = "embedding",
                   positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score ``low`` to ``high`` percent of the positive.

    ``anchor`` marks the anchors among the rows of ``embeddings``; their positives are the best other rows of the
    same label.  Rows without an id, a label or a vector of finite components take no part, and
    shorter vectors count as if zeros followed.  ``vec_id`` names a row: rows that repeat
    one are separate candidates, of which the least vector is the anchor.  An empty table gives no rows.
    """
    rows = (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), (F.col(label) if isinstance(label, str) else label).alias("label"),
                              F.col(vector).alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("vector")))
    n, size, anchors = rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.count_if("anchor")).first()
    queries = rows.where("anchor").groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("row")).select("vec_id", "row.*")
    rows = rows.drop("anchor")

    alike = in_blocks(queries, anchors, rows, n, nearest_alike(size or 1, positives), NEAREST)
    chosen = ranked(alike, ["anchor_id"], "score", "vec_id", positives).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("best"))
    queries = stored(queries.join(chosen, F.col("vec_id") == F.col("anchor_id")).select(
        "vec_id", "vector", "label", F.col("best.vec_id").alias("positive_ids"), F.col("best.score").alias("positive_scores")))

    mined = in_blocks(queries, anchors, rows, n, negatives_below(size or 1, positives, negatives, low, high), MINED)
    return ranked(mined, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding.

    The labels of the table follow the vectors closely, so every seventh row takes the next label:
    that leaves close rows with another label, as noisy labels do.
    """
    number = F.col("vec_id")
    label = F.when(number % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, sf_dir, "embeddings"), number % 50 == 0, label)
