"""Vectors of an embeddings table: usable rows, numpy matrices, and queries compared with all rows block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one block; a task holds one block of queries and one of rows at a time.
BLOCK = 131_072
#: Smaller tables are cut into up to so many blocks, so that several tasks share the work.
SHARES = 16


def usable(vector: str | Column) -> Column:
    """True for a vector that is there and has only finite components."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array, size: int, kind: type = np.float64) -> np.ndarray:
    """Lists of up to ``size`` numbers as the rows of a matrix; zeros follow the numbers of a shorter list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), size), kind)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def in_order(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by group, falling score and id, and each place's rank within its group, from 0."""
    order = np.lexsort((ids, -scores, groups))
    sorted_groups = groups[order]
    return order, np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups)


def result_table(schema: str, columns: list[list[np.ndarray]]) -> pa.Table:
    """A table of numbers from the parts of its columns, which ``schema`` names with their types."""
    fields = [field.split() for field in schema.split(", ")]
    kinds = {"long": np.int64, "double": np.float64}
    return pa.table({name: np.concatenate([np.empty(0, kinds[kind]), *parts]) for (name, kind), parts in zip(fields, columns, strict=True)})


def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same for the same seed."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def in_blocks(queries: DataFrame, n_queries: int, rows: DataFrame, n_rows: int,
              compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare(queries, rows)`` for every block of ``queries`` with every block of ``rows``.

    Both sides are dealt by ``vec_id`` into even blocks of bounded size, so no task holds
    more than two blocks, however many vectors or labels are alike.
    """
    query_blocks = max(1, -(-n_queries // BLOCK))
    row_blocks = max(1, -(-n_rows // BLOCK), min(SHARES, n_rows // 512))

    def dealt(side: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        # New column identities: both sides may come from one table.
        return (side.select(*[F.col(name).alias(name) for name in side.columns])
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("_queries", "_rows"))

    def compare_filled(queries: pa.Table, rows: pa.Table) -> pa.Table:
        return compare(queries, rows) if len(queries) and len(rows) else result_table(schema, [[] for _ in schema.split(",")])

    return (dealt(queries, "_queries", query_blocks, "_rows", row_blocks)
            .cogroup(dealt(rows, "_rows", row_blocks, "_queries", query_blocks)).applyInArrow(compare_filled, schema))
