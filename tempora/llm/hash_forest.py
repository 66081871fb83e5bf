"""Approximate nearest neighbours with a forest of hash prefixes.

A hash string has a bit for each of 32 random directions: the side on which a vector
lies.  Each tree of the forest is one block's hash strings, in an order of directions of
its own, as a sorted array; vectors with a common prefix stand next to each other.
A query first descends in every tree to the longest prefix that any row shares with it.
Then it ascends in all trees at once, one bit at a time, until the rows under its
prefixes are ``share`` of the block.  Those candidates are scored exactly.

Every row is indexed.  Sharing a prefix is a matter of chance, so some neighbours are
missed; a larger ``share`` or more trees find more of them.  Embeddings without any clusters are
the hardest case: there, 24 trees and a share of 0.9 find about 95 of 100.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm.hard_negatives import ranked
from tempora.llm.tables import read_table
from tempora.llm.vectors import in_blocks, in_order, matrix, result_table, rotation, usable

#: Bits of a hash string.
BITS = 32
#: Queries of a block that are looked up at once.
QUERIES = 4096

FOUND = "query_id long, vec_id long, score double"


def hash_strings(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The bits of each vector as one number, the first bit highest."""
    weights = 1 << np.arange(directions.shape[1] - 1, -1, -1)
    return (vectors @ directions > 0) @ weights


class Tree:
    """The hash strings of ``rows`` as a sorted array."""

    def __init__(self, rows: np.ndarray, seed: int):
        # Directions at right angles split the vectors more evenly; a second rotation serves short vectors.
        turns = [rotation(rows.shape[1], seed + 1000 * n) for n in range(-(-BITS // rows.shape[1]))]
        self.directions = np.hstack(turns)[:, :BITS]
        strings = hash_strings(rows, self.directions)
        self.order = np.argsort(strings, kind="stable")
        self.strings = strings[self.order]

    def longest_prefix(self, strings: np.ndarray) -> np.ndarray:
        """How many leading bits each string shares with the rows' string that is most like it: one of its neighbours."""
        place = np.searchsorted(self.strings, strings)
        beside = [self.strings[np.clip(place + step, 0, len(self.strings) - 1)] ^ strings for step in (-1, 0)]
        return BITS - np.frexp(np.minimum(*beside).astype(float))[1].astype(np.int64)

    def under(self, strings: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the rows that share the first ``depth`` bits of each string."""
        low = strings >> BITS - depth << BITS - depth
        return np.searchsorted(self.strings, low), np.searchsorted(self.strings, low + (1 << BITS - depth))


def candidates(trees: list[Tree], queries: np.ndarray, wanted: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of queries with the rows that all trees hold under one of their common prefixes."""
    strings = [hash_strings(queries, tree.directions) for tree in trees]
    depth = np.max([tree.longest_prefix(own) for tree, own in zip(trees, strings)], axis=0)
    rising = np.arange(len(queries))
    while len(rising):
        found = np.zeros(len(rising), np.int64)
        for tree, own in zip(trees, strings):
            start, end = tree.under(own[rising], depth[rising])
            found += end - start
        rising = rising[(found < wanted) & (depth[rising] > 0)]
        depth[rising] -= 1
    for tree, own in zip(trees, strings):
        start, end = tree.under(own, depth)
        ranges, group = np.unique(np.stack([start, end]), axis=1, return_inverse=True)
        members = np.split(np.argsort(group, kind="stable"), np.cumsum(np.bincount(group))[:-1])
        for (first, last), of in zip(ranges.T, members):
            if last > first:
                yield of, tree.order[first:last]


def nearest(size: int, count: int, trees: int, share: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For a block of queries and one of rows: the ``count`` nearest candidates of each query."""
    def compare(queries: pa.Table, block: pa.Table) -> pa.Table:
        rows, ids = matrix(block["vector"], size), block["vec_id"].to_numpy()
        forest = [Tree(rows, seed) for seed in range(trees)]
        # So many that at least one tree holds ``count`` rows beside the query, or the query rises to the root and sees all rows.
        wanted = max(share * len(rows), trees * (count + 1))
        points, names = matrix(queries["vector"], size), queries["vec_id"].to_numpy()
        out: list[list[np.ndarray]] = [[], [], []]
        for first in range(0, len(points), QUERIES):
            part, own = points[first:first + QUERIES], names[first:first + QUERIES]
            least = np.full(len(part), -np.inf)
            pairs = []
            for of, found in candidates(forest, part, wanted):
                scores = np.where(own[of, None] != ids[found], part[of] @ rows[found].T, -np.inf)
                if len(found) > count:
                    # Sums of equal vectors may differ in the last digits here, so ties stay in.
                    kth = np.partition(scores, -count, axis=1)[:, -count]
                    least[of] = np.maximum(least[of], kth - 1e-9 * np.abs(kth))
                query, row = np.nonzero((scores >= least[of, None]) & (scores > -np.inf))
                pairs.append(np.stack([of[query], found[row]]))
            query, row = np.unique(np.concatenate(pairs, axis=1), axis=1) if pairs else np.empty((2, 0), np.int64)
            score = np.einsum("ij,ij->i", part[query], rows[row])
            order, rank = in_order(query, score, ids[row])
            order = order[rank < count]
            for column, values in zip(out, (own[query], ids[row], score)):
                column.append(values[order])
        return result_table(FOUND, out)
    return compare


def nearest_neighbours(embeddings: DataFrame, query: Column, count: int = 20, vector: str = "embedding",
                       trees: int = 24, share: float = 0.9) -> DataFrame:
    """The ``count`` rows with the largest inner product found for each row that ``query`` marks, except the row itself.

    Scores are inner products of the original vectors, in double precision; ties go to the smaller id.  Rows without
    an id or with a vector that is missing, zero or not finite take no part; shorter vectors
    count as if zeros followed.  ``vec_id`` names a row: rows that repeat one are separate
    candidates, of which the least vector is the query.  An empty table gives no rows.
    """
    rows = (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).alias("vector"),
                              F.coalesce(query, F.lit(False)).alias("query"))
            .where(F.col("vec_id").isNotNull() & usable("vector") & F.exists("vector", lambda x: x != 0)))
    n, size, queries = rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.count_if("query")).first()
    asked = rows.where("query").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    found = in_blocks(asked, queries, rows.drop("query"), n, nearest(size or 1, count, trees, share), FOUND)
    return ranked(found, ["query_id"], "score", "vec_id", count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
