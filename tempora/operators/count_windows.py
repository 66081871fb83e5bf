"""Tumbling count windows: every ``n`` consecutive rows, globally or per key.

Rows are numbered in arrival order with the distributed ordinal of
``tempora.operators.ordering``; a window is then an ordinary aggregation on
``position div n``.  Only complete windows are emitted, so appending rows
never changes an emitted result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.operators.ordering import BUCKET, ArrivalRanges, ordinal


def count_window_max(rows: DataFrame, value: str, order: str, n: int, ranges: ArrivalRanges,
                     keys: list[str] | None = None) -> DataFrame:
    """Greatest ``value`` of each complete run of ``n`` rows (per key) in ``order``.

    ``rows`` holds one row per record and carries the range column.  Output:
    ``keys..., window_no, max_value, last_seq``.
    """
    keys = list(keys or [])
    numbered = ordinal(rows, [order], "_pos", keys=keys, ranges=ranges)
    return (numbered.groupBy(*keys, (F.col("_pos") / F.lit(n)).cast("bigint").alias("window_no"))
            .agg(F.max(value).alias("max_value"), F.max(order).alias("last_seq"),
                 F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") == n)
            .drop("_rows"))


def two_level_count_window_max(keyed: DataFrame, m: int, ranges: ArrivalRanges) -> DataFrame:
    """A global count window of ``m`` keyed results, ordered by each result's ``last_seq``.

    ``keyed`` is the output of ``count_window_max`` with keys.  Its
    ``last_seq`` values are arrival-order values, so the same cut points
    split them into balanced ranges.
    """
    results = ranges.assign(keyed, F.col("last_seq"), BUCKET)
    numbered = ordinal(results, ["last_seq"], "_pos", ranges=ranges)
    return (numbered.groupBy((F.col("_pos") / F.lit(m)).cast("bigint").alias("window_no"))
            .agg(F.max("max_value").alias("max_value"), F.max("last_seq").alias("last_seq"),
                 F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") == m)
            .drop("_rows"))
