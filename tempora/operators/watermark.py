"""Replay watermarks and lateness.

For a table replayed in arrival order, the watermark of a row is the greatest
event time among *earlier* rows, minus a delay (bounded out-of-orderness) or
minus 1 ms (ascending timestamps).  A row joins its tumbling window only
while the window is open: ``window end - 1 ms > watermark``.  An
``allowed lateness`` keeps a closed window open for corrections for a grace
period.  This matches a streaming engine that advances its watermark after
every row; Spark's own streaming watermark advances per micro-batch instead
(see ``tempora.streaming``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.functions.time import window_start_ms
from tempora.operators.ordering import ArrivalRanges, running_max_before

ON_TIME = "on_time"
GRACE = "grace"
LATE = "late"


def with_replay_watermark(df: DataFrame, time_ms: str, order: list[str | Column], delay_ms: int,
                          ranges: ArrivalRanges, out: str = "watermark_ms",
                          ascending: bool = False, prior_max_ms: int | None = None,
                          summary_source: DataFrame | None = None) -> DataFrame:
    """Add ``out``: greatest ``time_ms`` of earlier rows minus ``delay_ms``.

    ``ascending=True`` gives the zero-delay watermark, which trails the
    greatest time by 1 ms.  Null for the first row.  ``df`` must carry the
    range column of ``ranges`` and hold one row per record.
    ``prior_max_ms`` is the greatest time of rows that came before ``df``
    (a previous micro-batch), so a stream continues the same watermark.
    ``summary_source``: the rows of ``df`` before copies were removed, with
    the range column and ``time_ms`` (see ``running_max_before``).
    """
    offset = 1 if ascending else 0
    marked = running_max_before(df, time_ms, order, "_max_before", ranges=ranges,
                                summary_source=summary_source)
    if prior_max_ms is not None:
        marked = marked.withColumn("_max_before",
                                   F.greatest(F.col("_max_before"), F.lit(int(prior_max_ms))))
    return (marked.withColumn(out, F.col("_max_before") - F.lit(delay_ms + offset))
            .drop("_max_before"))


def window_start(time_ms: str | Column, size_ms: int) -> Column:
    col = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    return window_start_ms(col, size_ms)


def lateness_status(start_ms: Column, size_ms: int, watermark_ms: Column,
                    lateness_ms: int = 0) -> Column:
    """``on_time`` while ``end - 1 > watermark`` (or no watermark yet), ``grace``
    while the watermark is below ``end - 1 + lateness``, else ``late``."""
    last = start_ms + F.lit(size_ms - 1)
    return (F.when(watermark_ms.isNull() | (last > watermark_ms), F.lit(ON_TIME))
            .when(watermark_ms < last + F.lit(lateness_ms), F.lit(GRACE))
            .otherwise(F.lit(LATE)))


def is_on_time(start_ms: Column, size_ms: int, watermark_ms: Column) -> Column:
    return watermark_ms.isNull() | (start_ms + F.lit(size_ms - 1) > watermark_ms)
