"""Early and repeated window results.

A window can publish its running aggregate before it closes: every
``max_count`` rows, at each event-time tick of ``interval``, and once at
close.  Results are cumulative and never purge, so values may repeat.

Rules, for the accepted rows of one window in arrival order (``n`` is a row's
1-based position, ``wm`` its watermark):

* count firing at each row with ``n % max_count == 0``: value ``n``, fired at
  the row's order value;
* ticks ``j * interval`` from the first multiple after the window's first row
  time, while ``tick < end - 1``: value = rows with ``n == 1`` or
  ``wm < tick``;
* final firing at ``end - 1``: all accepted rows.

The tick values are computed without pairing rows with ticks: a row is
counted from tick index ``floor(wm / interval) + 1`` on, so rows are reduced
to counts per (window, first tick index) with map-side combining, and a
running sum over those few entries per window gives each tick's value.  Work
and shuffle stay proportional to the rows, not rows times ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.operators.ordering import ArrivalRanges, ordinal

COUNT = "count"
INTERVAL = "interval"
FINAL = "final"

FIRING_COLUMNS = ["window_start", "reason", "fire_at", "value"]


def _floor_div(x: Column, d: int) -> Column:
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("bigint")


def final_firings(rows: DataFrame, size_ms: int, keys: list[str]) -> DataFrame:
    return (rows.groupBy(*keys, "window_start")
            .agg(F.count(F.lit(1)).alias("value"))
            .select(*keys, "window_start", F.lit(FINAL).alias("reason"),
                    (F.col("window_start") + F.lit(size_ms - 1)).alias("fire_at"), "value"))


def count_firings(rows: DataFrame, max_count: int, order: list[str], fire_col: str,
                  keys: list[str], ranges: ArrivalRanges) -> DataFrame:
    numbered = ordinal(rows, order, "_n0", keys=[*keys, "window_start"], ranges=ranges)
    n = F.col("_n0") + 1
    return (numbered.where(n % max_count == 0)
            .select(*keys, "window_start", F.lit(COUNT).alias("reason"),
                    F.col(fire_col).cast("bigint").alias("fire_at"), n.cast("bigint").alias("value")))


def interval_firings(rows: DataFrame, size_ms: int, interval_ms: int, order: list[str],
                     keys: list[str]) -> DataFrame:
    group = [*keys, "window_start"]
    floor_start = _floor_div(F.col("window_start"), interval_ms)
    j_row = F.when(F.col("watermark_ms").isNull(), floor_start).otherwise(
        F.greatest(_floor_div(F.col("watermark_ms"), interval_ms) + 1, floor_start))
    marked = rows.withColumn("_j", j_row)
    order_key = F.struct(*order)
    per_window = marked.groupBy(*group).agg(
        F.min_by("time_ms", order_key).alias("_t1"),
        F.min_by("_j", order_key).alias("_j_first"))
    last_j = _floor_div(F.col("window_start") + F.lit(size_ms - 2), interval_ms)
    ticks = (per_window
             .withColumn("_first_tick", _floor_div(F.col("_t1"), interval_ms) + 1)
             .where(F.col("_first_tick") <= last_j)
             .select(*group, "_j_first",
                     F.explode(F.sequence(F.col("_first_tick"), last_j)).alias("_j"),
                     F.lit(1).alias("_kind"), F.lit(0).cast("bigint").alias("_cnt")))
    counts = (marked.groupBy(*group, "_j").agg(F.count(F.lit(1)).alias("_cnt"))
              .select(*group, F.lit(None).cast("bigint").alias("_j_first"), "_j",
                      F.lit(0).alias("_kind"), "_cnt"))
    w = (Window.partitionBy(*group).orderBy("_j", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = ticks.unionByName(counts).withColumn("_cum", F.sum("_cnt").over(w))
    value = F.col("_cum") + F.when(F.col("_j_first") > F.col("_j"), 1).otherwise(0)
    return (both.where(F.col("_kind") == 1)
            .select(*keys, "window_start", F.lit(INTERVAL).alias("reason"),
                    (F.col("_j") * F.lit(interval_ms)).alias("fire_at"),
                    value.cast("bigint").alias("value")))


def window_firings(rows: DataFrame, size_ms: int, *, ranges: ArrivalRanges,
                   order: list[str], fire_col: str, interval_ms: int | None = None,
                   max_count: int | None = None, keys: list[str] | None = None) -> DataFrame:
    """All firings of the accepted rows of each window.

    ``rows`` holds accepted rows only, one per record, with ``window_start``,
    ``time_ms``, ``watermark_ms`` (null for the very first row), the order
    columns and the range column of ``ranges``.  Output columns:
    ``keys..., window_start, reason, fire_at, value``.
    """
    keys = list(keys or [])
    parts = [final_firings(rows, size_ms, keys)]
    if max_count:
        parts.append(count_firings(rows, max_count, order, fire_col, keys, ranges))
    if interval_ms:
        parts.append(interval_firings(rows, size_ms, interval_ms, order, keys))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
