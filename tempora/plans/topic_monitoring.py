"""Reports for operating the log monitor, over the records of one broker topic or several.

They replay the ``topic_records`` table in arrival order, as ``log_monitoring`` does, and
answer what the monitor's alerts and windows leave open: how long an outage lasted and
which service it hit, how many rows another watermark delay would lose, and which
services answer slowly or with errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.time import interval_ms, render_seconds, window_start_ms
from tempora.operators import log_lines
from tempora.operators.islands import with_island_start
from tempora.operators.ordering import BUCKET, ArrivalRanges, dedup_in_ranges, running_max_before
from tempora.operators.watermark import ON_TIME, is_on_time
from tempora.plans.log_monitoring import TOPIC, event_documents, watermarked_events
from tempora.session import computed_once, prepare, work_folder
from tempora.sinks import documents
from tempora.sources import broker

#: Watermark delays in seconds that the delay report compares.
DELAYS = (0, 5, 10, 30, 60, 600, 3600, 7200)

#: A request line: method, path, status and latency, parted by single spaces; more may follow.
REQUEST = r"\A[A-Z]+ /[^ ]* ([1-5])[0-9]{2} ([0-9]{1,9})ms(?: |\z)"


#: Topics that are monitored together.
TOPICS = ("access_log", "audit_log")


def load_topic(spark: SparkSession, tables_dir: str, topic: str | None = TOPIC) -> DataFrame:
    return broker.read_records(prepare(spark), f"{tables_dir.rstrip('/')}/topic_records.parquet", topic,
                               broker.LONG_PARTITION_SCHEMA)


def incidents(key_counts: DataFrame, size_ms: int, threshold: int) -> DataFrame:
    """Merge windows with more than ``threshold`` errors into incidents.

    ``key_counts`` has the on-time ``errors`` of each ``window_start`` (ms) and ``key``.  The
    service with the most errors over the whole incident is its ``top_service``; records without a key don't compete.
    """
    windows = key_counts.groupBy("window_start").agg(F.sum("errors").alias("errors")).where(F.col("errors") > threshold)
    merged = with_island_start(windows, "window_start", size_ms)
    totals = merged.groupBy("island_start").agg(
        (F.max("window_start") + size_ms).alias("end"), F.count(F.lit(1)).alias("windows"),
        F.sum("errors").alias("errors"), F.max("errors").alias("peak_count"))
    by_key = (key_counts.where(F.col("key").isNotNull()).join(merged.select("window_start", "island_start"), "window_start")
              .groupBy("island_start", "key").agg(F.sum("errors").alias("errors")))
    # The least pair: most errors first, then the key that sorts first.
    top = by_key.groupBy("island_start").agg(F.min(F.struct(-F.col("errors"), "key"))["key"].alias("top_service"))
    return totals.join(top, "island_start", "left").select(
        F.timestamp_millis("island_start").alias("start_time"), F.timestamp_millis("end").alias("end_time"),
        "windows", "errors", "peak_count", "top_service")


def error_incidents(spark: SparkSession, tables_dir: str, threshold: int = 5, size: str = "5 seconds",
                    delay: str = "10 seconds") -> DataFrame:
    """One row per outage: alert windows that follow one another without a gap raise one incident."""
    size_ms = interval_ms(size)
    frame = watermarked_events(load_topic(spark, tables_dir), size_ms, interval_ms(delay), extra=["key"])
    errors = frame.where((F.col("status") == ON_TIME) & log_lines.is_error("type"))
    return incidents(computed_once(errors.groupBy("window_start", "key").agg(F.count(F.lit(1)).alias("errors"))), size_ms, threshold)


def watermark_delay_report(spark: SparkSession, tables_dir: str, delays: tuple[int, ...] = DELAYS,
                           size: str = "5 seconds") -> DataFrame:
    """For each delay in seconds, the rows and errors that the windows would lose, to choose the monitor's delay.

    One pass serves all delays: a row's slack is how far the greatest earlier event time lies beyond the
    end of the row's window, and the row is late under every delay up to its slack.  A window
    loses all its errors under delays up to the least slack among them.
    """
    size_ms = interval_ms(size)
    frame = watermarked_events(load_topic(spark, tables_dir), size_ms, 0)
    # The first row has no watermark and is never late.
    slack = F.coalesce(F.col("watermark_ms") - (F.col("window_start") + size_ms - 1), F.lit(-2 ** 62))
    rows = frame.select("window_start", slack.alias("slack"), log_lines.is_error("type").alias("error"))
    chosen = sorted(set(delays))
    by_window = rows.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.when(F.col("error"), F.col("slack"))).alias("least"),
        *[F.count_if(F.col("slack") >= d * 1000).alias(f"rows_{n}") for n, d in enumerate(chosen)],
        *[F.count_if(F.col("error") & (F.col("slack") >= d * 1000)).alias(f"errors_{n}") for n, d in enumerate(chosen)])
    report = by_window.agg(F.array(*[F.struct(
        F.lit(d).cast("bigint").alias("delay_seconds"),
        F.coalesce(F.sum(f"rows_{n}"), F.lit(0)).alias("late_rows"),
        F.coalesce(F.sum(f"errors_{n}"), F.lit(0)).alias("late_errors"),
        F.count_if(F.col("least") >= d * 1000).alias("lost_windows"),
        (F.sum(f"rows_{n}") / F.sum("rows")).alias("late_share")) for n, d in enumerate(chosen)]).alias("delays"))
    return report.select(F.inline("delays"))


def access_status_windows(spark: SparkSession, tables_dir: str, size: str = "1 minute", delay: str = "10 seconds") -> DataFrame:
    """Requests and greatest latency per service, window and status class, to watch failing endpoints."""
    request = [F.regexp_extract("content", REQUEST, group).alias(name) for group, name in ((1, "class"), (2, "latency"))]
    frame = watermarked_events(load_topic(spark, tables_dir), interval_ms(size), interval_ms(delay), extra=["key", *request])
    return (frame.where((F.col("status") == ON_TIME) & (F.col("class") != ""))
            .groupBy(F.col("key").alias("service"), "window_start", F.concat("class", F.lit("xx")).alias("status_class"))
            .agg(F.count(F.lit(1)).alias("requests"), F.max(F.col("latency").cast("bigint")).alias("max_latency_ms"))
            .withColumn("window_start", F.timestamp_millis("window_start")))


def topic_error_counts(records: DataFrame, topics: tuple[str, ...], size_ms: int, delay_ms: int) -> DataFrame:
    """On-time errors per topic and window (ms) under one watermark: that of the topic furthest behind.

    Until every topic has sent a parsed row, nothing is late.
    """
    ranges = ArrivalRanges.plan(records, F.unix_micros("record_ts"))
    events = log_lines.parse_events(broker.decode_records(records)).select(
        *broker.IDENTITY, "arrival_ts", "type", F.unix_millis("time").alias("time_ms"))
    placed = ranges.assign(events, F.unix_micros("arrival_ts"))
    marked = dedup_in_ranges(placed, ranges=ranges)
    for n, topic in enumerate(topics):
        own = F.when(F.col("topic") == topic, F.col("time_ms")).alias("_own")
        marked = running_max_before(marked.select("*", own), "_own", ["arrival_ts", *broker.IDENTITY], f"_clock_{n}", ranges=ranges,
                                    summary_source=placed.select(BUCKET, own)).drop("_own")
    clocks = F.array(*[F.coalesce(f"_clock_{n}", F.lit(-2 ** 62)) for n in range(len(topics))])
    start = window_start_ms(F.col("time_ms"), size_ms)
    on_time = is_on_time(start, size_ms, F.array_min(clocks) - delay_ms)
    return marked.where(on_time & log_lines.is_error("type")).groupBy("topic", start.alias("window_start")).agg(F.count(F.lit(1)).alias("count"))


def multi_topic_log_monitor(spark: SparkSession, tables_dir: str, topics: tuple[str, ...] = TOPICS, threshold: int = 5,
                            size: str = "5 seconds", delay: str = "10 seconds", folder: str | None = None) -> DataFrame:
    """Monitor the errors of several topics together; returns the stored counts per topic and window.

    ``folder`` gets the indexes ``detail`` and ``metrics`` and the ``alerts``: windows with more than ``threshold`` errors.
    """
    folder = folder or work_folder(spark, "topics")
    size_ms = interval_ms(size)
    records = load_topic(spark, tables_dir, None).where(F.col("topic").isin(*topics))
    documents.write_documents(event_documents(records), f"{folder}/detail", documents.DETAIL_INDEX)
    counts = topic_error_counts(records, topics, size_ms, interval_ms(delay))
    time = render_seconds(F.timestamp_millis("window_start"))
    metric = F.to_json(F.struct("topic", time.alias("time"), F.lit(size_ms).alias("interval"), "count"))
    documents.write_documents(counts.select(F.concat_ws("/", "topic", time).alias("doc_id"), metric.alias("source")),
                              f"{folder}/metrics", documents.METRIC_INDEX)
    stored = documents.read_documents(spark, f"{folder}/metrics", documents.METRIC_INDEX).select(
        F.from_json("source", "topic string, time string, count bigint").alias("m"))
    windows = stored.select("m.topic", F.to_timestamp("m.time").alias("window_start"), "m.count")
    windows.where(F.col("count") > threshold).write.mode("overwrite").parquet(f"{folder}/alerts")
    return windows
