"""Payload sizes over a stream of timed text lines, on Spark's event-time watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.functions.text import utf16_length
from tempora.plans.payloads import parse_payload_lines


#: Milliseconds of the first and last instant that a timestamp shows as a four-digit year.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def payload_window_stream(lines: DataFrame, size_ms: int = 2000) -> DataFrame:
    """Streaming payload size (UTF-16 units) and count per (ts_ms key, window).

    Times outside of the years 1 to 9999 count as the nearest of them for the
    watermark; key and window start keep the written value.  Spark's watermark
    starts in 1970, so lines of earlier windows are late and dropped.
    """
    pairs = (parse_payload_lines(lines)
             .withColumn("event_time", F.timestamp_millis(F.greatest(F.lit(FIRST_MS), F.least(F.col("ts_ms"), F.lit(LAST_MS)))))
             .withWatermark("event_time", "0 seconds"))
    sized = pairs.groupBy(F.col("ts_ms").alias("key_ms"), F.window("event_time", f"{size_ms} milliseconds")).agg(
        F.sum(utf16_length(F.col("payload"))).cast("bigint").alias("size"),
        F.count(F.lit(1)).alias("count"))
    return sized.select("key_ms", F.expr(f"try_subtract(key_ms, pmod(key_ms, {size_ms}))").alias("window_start"),
                        "size", "count")
