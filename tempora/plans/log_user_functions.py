"""User functions over log events: a per-row flat-map and a per-window function.

``access_requests`` is a user flat-map: it reads the content of each parsed
event and emits one request row for each ``<METHOD> <path> <status>
<latency>ms <node>`` access line, dropping other events.
``service_window_summary`` is a user window function: for each service and
5 s window it sees all on-time events and reports event, error and
distinct-type counts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.operators import log_lines
from tempora.operators.user_functions import map_rows
from tempora.operators.user_functions import window_apply as apply_per_window
from tempora.operators.watermark import ON_TIME
from tempora.plans.log_monitoring import load_records, parsed_events, watermarked_events

ACCESS_PATTERN = r"^(GET|POST|PUT|PATCH|DELETE|HEAD) (/\S*) (\d{3}) (\d+)ms (\S+)$"

REQUEST_SCHEMA = T.StructType([
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("latency_ms", T.LongType()),
    T.StructField("node", T.StringType()),
])


def access_requests_fn(events: pd.DataFrame) -> pd.DataFrame:
    """User flat-map: one request row per access-log event, none for other events."""
    parts = events["content"].str.extract(ACCESS_PATTERN)
    hit = parts[0].notna()
    out = pd.DataFrame({
        "partition_id": events.loc[hit, "partition_id"].astype("int32"),
        "record_offset": events.loc[hit, "record_offset"].astype("int64"),
        "method": parts.loc[hit, 0],
        "path": parts.loc[hit, 1],
        "status": parts.loc[hit, 2].astype("int32"),
        "latency_ms": parts.loc[hit, 3].astype("int64"),
        "node": parts.loc[hit, 4],
    })
    return out.reset_index(drop=True)


def row_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the access-line flat-map to every parsed event."""
    events = parsed_events(load_records(spark, tables_dir)).select("partition_id", "record_offset",
                                                                   "content")
    return map_rows(events, access_requests_fn, REQUEST_SCHEMA)


SUMMARY_SCHEMA = T.StructType([
    T.StructField("service", T.StringType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("events", T.LongType()),
    T.StructField("errors", T.LongType()),
    T.StructField("distinct_types", T.LongType()),
])


def summarize_window(bounds: dict, rows: pd.DataFrame) -> pd.DataFrame:
    """User window function: counts over all events of one service window."""
    return pd.DataFrame([{
        "service": bounds["service"],
        "window_start": bounds["start"],
        "events": len(rows),
        "errors": int(rows["is_error"].sum()),
        "distinct_types": int(rows["type"].nunique()),
    }])


def window_apply(spark: SparkSession, tables_dir: str, size_ms: int = 5000) -> DataFrame:
    """Run the window summary over the on-time events of each (service, 5 s window)."""
    frame = watermarked_events(load_records(spark, tables_dir), size_ms, 10_000, extra=["key"])
    rows = (frame.where(F.col("status") == ON_TIME)
            .select(F.col("key").alias("service"), "time_ms", "type",
                    log_lines.is_error("type").alias("is_error")))
    out = apply_per_window(rows, "time_ms", size_ms, ["service"], summarize_window, SUMMARY_SCHEMA)
    return out.withColumn("window_start", F.timestamp_millis("window_start"))
