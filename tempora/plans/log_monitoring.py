"""Log monitoring over broker records: parse, store, window, alert.

The pipeline reads log lines delivered by a broker, parses them into typed
events, stores one detail document per event, counts errors per event-time
window under a bounded-delay watermark, stores one metric document per
window and raises alerts for windows above a threshold.

The job functions here replay a table of records in arrival order
``(record_ts, partition_id, record_offset)``; the watermark of each row is
exact (see ``tempora.operators.watermark``).  Each function takes the folder
holding the ``log_records`` table; the sink jobs also take a target folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.time import interval_ms, render_seconds
from tempora.operators import log_lines
from tempora.operators.firing import window_firings
from tempora.operators.ordering import BUCKET, ArrivalRanges, dedup_in_ranges, ordinal
from tempora.operators.watermark import (GRACE, LATE, ON_TIME, lateness_status,
                                         with_replay_watermark)
from tempora.session import prepare, work_folder
from tempora.sinks import documents, text
from tempora.sources import broker

TOPIC = "access_log"
ARRIVAL = ["arrival_ts", "partition_id", "record_offset"]


def records_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/log_records.parquet"


def load_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broker.read_records(prepare(spark), records_path(tables_dir))


def parsed_events(records: DataFrame, on_error: str = "drop") -> DataFrame:
    """One log event per record identity (copies removed), with a stable uuid.

    The uuid is derived after copies are removed, so it is neither computed
    for copies nor carried through the shuffle.
    """
    events = log_lines.parse_events(broker.decode_records(records), on_error=on_error)
    cols = ["topic", "partition_id", "record_offset", "arrival_ts", "key", "time", "type",
            "content"]
    return events.select(*cols).distinct().withColumn("uuid", log_lines.record_uuid())


def event_documents(records: DataFrame, on_error: str = "drop") -> DataFrame:
    """Detail documents of every parsed record, copies included.

    A document's id is its record identity, so a redelivered copy writes the
    same document again and the index keeps one; no shuffle is needed to
    remove copies first.
    """
    events = log_lines.parse_events(broker.decode_records(records), on_error=on_error)
    return documents.detail_documents(events)


def watermarked_events(records: DataFrame, size_ms: int, delay_ms: int,
                       extra: list[str | Column] | None = None, lateness_ms: int = 0,
                       ranges: ArrivalRanges | None = None,
                       prior_max_ms: int | None = None) -> DataFrame:
    """Parsed events in arrival order with their watermark, window and lateness status.

    Columns: topic, partition_id, record_offset, arrival_ts, time, time_ms,
    type, ``extra``..., watermark_ms, window_start (ms), status, plus the range
    column.  One shuffle, by arrival range, removes copies and computes the
    watermark together.  ``prior_max_ms`` carries the greatest event time of
    earlier micro-batches into a stream's batch.
    """
    ranges = ranges or _ranges_of(records)
    keep = ["topic", "partition_id", "record_offset", "arrival_ts", "time", "type", *(extra or [])]
    events = log_lines.parse_events(broker.decode_records(records)).select(*keep)
    assigned = ranges.assign(events, F.unix_micros("arrival_ts"))
    timed = dedup_in_ranges(assigned, ranges=ranges).withColumn("time_ms", F.unix_millis("time"))
    marked = with_replay_watermark(
        timed, "time_ms", ARRIVAL, delay_ms, ranges, prior_max_ms=prior_max_ms,
        summary_source=assigned.select(BUCKET, F.unix_millis("time").alias("time_ms")))
    start = F.col("time_ms") - F.pmod(F.col("time_ms"), F.lit(size_ms))
    return (marked.withColumn("window_start", start)
            .withColumn("status", lateness_status(F.col("window_start"), size_ms,
                                                  F.col("watermark_ms"), lateness_ms)))


def _ranges_of(records: DataFrame, buckets: int | None = None) -> ArrivalRanges:
    return ArrivalRanges.plan(records, F.unix_micros("record_ts"), buckets)


def error_window_counts(records: DataFrame, size_ms: int = 5000,
                        delay_ms: int = 10_000) -> DataFrame:
    """On-time error count per window start (ms); windows without errors give no row."""
    frame = watermarked_events(records, size_ms, delay_ms)
    on_time = frame.where((F.col("status") == ON_TIME) & log_lines.is_error("type"))
    return on_time.groupBy("window_start").agg(F.count(F.lit(1)).alias("count"))


def as_metrics(counts: DataFrame, size_ms: int) -> DataFrame:
    """Metric rows ``(time, interval, count)`` with time = window start text."""
    return counts.select(render_seconds(F.timestamp_millis("window_start")).alias("time"),
                         F.lit(size_ms).cast("bigint").alias("interval"),
                         F.col("count").cast("bigint").alias("count"))


# ----------------------------------------------------------------- queries


def kafka_record_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records as text lines with source identity; redelivered copies once."""
    return broker.decode_records(load_records(spark, tables_dir)).distinct()


def redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record identity with the number of times it was delivered."""
    return broker.distinct_records(load_records(spark, tables_dir))


def committed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next offset to commit per topic partition after consuming the whole table."""
    return broker.committed_offsets(load_records(spark, tables_dir))


def log_line_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed lines (not blank, three fields) with their record identity."""
    decoded = broker.decode_records(load_records(spark, tables_dir))
    kept = log_lines.filter_wellformed(decoded)
    return kept.select("topic", "partition_id", "record_offset", "value").distinct().drop("topic")


def log_event_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed log events, one per parsed record identity."""
    events = parsed_events(load_records(spark, tables_dir))
    return events.select("partition_id", "record_offset", "uuid", "time", "type", "content")


def log_parse_quarantine(spark: SparkSession, tables_dir: str,
                         quarantine_path: str | None = None) -> DataFrame:
    """Every distinct record with the reason it was rejected (null when it parses).

    Rejected records are also written to their own table at
    ``quarantine_path`` (a fresh work folder when not given).
    """
    records = load_records(spark, tables_dir)
    write_quarantine(records, quarantine_path or work_folder(spark, "log-quarantine"))
    classified = (log_lines.classify_lines(broker.decode_records(records))
                  .select("topic", "partition_id", "record_offset", F.col("value").alias("raw"),
                          "reason")
                  .distinct())
    return classified.drop("topic")


def rejected_records(records: DataFrame) -> DataFrame:
    """Rejected records ``(topic, partition_id, record_offset, raw, reason)``, copies once."""
    classified = log_lines.classify_lines(broker.decode_records(records))
    return (classified.where(F.col("reason").isNotNull())
            .select("topic", "partition_id", "record_offset", F.col("value").alias("raw"), "reason").distinct())


def write_quarantine(records: DataFrame, path: str) -> None:
    text.write_run(rejected_records(records), path)


def check_on_error(on_error: str) -> None:
    if on_error not in ("drop", "fail", "quarantine"):
        raise ValueError(f"on_error must be 'drop', 'fail' or 'quarantine', not {on_error!r}")


def event_type_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route each parsed event to the ``main`` (detail store) and ``aggs`` (windows) outputs.

    Both outputs come from one scan: each event is tagged by every route it
    takes, then exploded, so the input is read once.
    """
    events = parsed_events(load_records(spark, tables_dir))
    routes = {"main": F.lit(True), "aggs": F.lit(True)}
    return route(events, routes).select("tag", "partition_id", "record_offset", "type")


def route(df: DataFrame, routes: dict) -> DataFrame:
    """Tag each row with every route whose predicate holds, one output row per tag."""
    tags = F.array(*[F.when(pred, F.lit(tag)) for tag, pred in routes.items()])
    return df.withColumn("tag", F.explode(F.filter(tags, lambda t: t.isNotNull())))


def bounded_watermark_trace(spark: SparkSession, tables_dir: str, size: str = "5 seconds",
                            delay: str = "10 seconds") -> DataFrame:
    """Each parsed event with its bounded-delay watermark and whether its window is open."""
    frame = watermarked_events(load_records(spark, tables_dir), interval_ms(size), interval_ms(delay))
    status = F.when(F.col("status") == ON_TIME, F.lit("on_time")).otherwise(F.lit("late"))
    return frame.select("partition_id", "record_offset", F.col("time").alias("event_time"),
                        F.timestamp_millis("watermark_ms").alias("watermark"), status.alias("status"))


def error_count_window(spark: SparkSession, tables_dir: str, size: str = "5 seconds",
                       delay: str = "10 seconds") -> DataFrame:
    """On-time error count per epoch-aligned tumbling window under a bounded-delay watermark."""
    size_ms = interval_ms(size)
    counts = error_window_counts(load_records(spark, tables_dir), size_ms, interval_ms(delay))
    return counts.select(F.timestamp_millis("window_start").alias("window_start"),
                         F.timestamp_millis(F.col("window_start") + size_ms).alias("window_end"),
                         F.col("count").cast("bigint").alias("count"))


def error_alert(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    """Windows whose on-time error count is strictly above ``threshold``."""
    counts = error_window_counts(load_records(spark, tables_dir))
    return alerts(as_metrics(counts, 5000), threshold)


def alerts(metrics: DataFrame, threshold: int = 5) -> DataFrame:
    return metrics.where(F.col("count") > threshold)


def service_error_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time error count per service (producer key) and 5 s window; the watermark is global."""
    frame = watermarked_events(load_records(spark, tables_dir), 5000, 10_000, extra=["key"])
    on_time = frame.where((F.col("status") == ON_TIME) & log_lines.is_error("type"))
    return (on_time.groupBy(F.col("key").alias("service"), "window_start")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("service", F.timestamp_millis("window_start").alias("window_start"), "count"))


def service_error_alert(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    """Service windows whose on-time error count is strictly above ``threshold``.

    The global alert can hide one failing service among many healthy ones,
    or fire for many services failing a little; this alert names the service.
    """
    return service_error_windows(spark, tables_dir).where(F.col("count") > threshold)


def event_type_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time event count per 5 s window and type as written."""
    frame = watermarked_events(load_records(spark, tables_dir), 5000, 10_000)
    return (frame.where(F.col("status") == ON_TIME)
            .groupBy("window_start", "type").agg(F.count(F.lit(1)).alias("count"))
            .select(F.timestamp_millis("window_start").alias("window_start"), "type", "count"))


def late_rows_by_window(frame: DataFrame) -> DataFrame:
    """Late rows, the errors among them and the greatest lag in whole seconds, per ``window_start`` (ms)."""
    late = frame.where(F.col("status") != ON_TIME)
    lag_ms = F.col("watermark_ms") - F.col("time_ms")
    return late.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_if(log_lines.is_error("type")).alias("late_errors"),
        F.max(F.floor(lag_ms / 1000)).cast("bigint").alias("max_lag_seconds"))


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window, the rows the 5 s / 10 s watermark dropped and how far behind they were."""
    frame = watermarked_events(load_records(spark, tables_dir), 5000, 10_000)
    return late_rows_by_window(frame).withColumn("window_start", F.timestamp_millis("window_start"))


def lateness_results(records: DataFrame, size_ms: int, delay_ms: int,
                     lateness_ms: int) -> DataFrame:
    """Final and late-correction results of error windows with allowed lateness.

    ``final``: one per window with on-time errors.  ``late``: one per error row
    in grace, counting the window's on-time errors plus its grace errors up to
    and including that row.  Because the watermark never decreases, all
    on-time rows of a window arrive before its first grace row.
    """
    frame = watermarked_events(records, size_ms, delay_ms, lateness_ms=lateness_ms)
    errors = frame.where(log_lines.is_error("type") & (F.col("status") != LATE))
    on_time_counts = (errors.where(F.col("status") == ON_TIME)
                      .groupBy("window_start").agg(F.count(F.lit(1)).alias("on_time")))
    finals = on_time_counts.select("window_start", F.lit("final").alias("reason"),
                                   F.lit(None).cast("int").alias("partition_id"),
                                   F.lit(None).cast("bigint").alias("record_offset"),
                                   F.col("on_time").alias("count"))
    grace = errors.where(F.col("status") == GRACE)
    numbered = ordinal(grace, ARRIVAL, "_g", keys=["window_start"], bucket=BUCKET)
    lates = (numbered.join(on_time_counts, "window_start", "left")
             .select("window_start", F.lit("late").alias("reason"), "partition_id", "record_offset",
                     (F.coalesce(F.col("on_time"), F.lit(0)) + F.col("_g") + 1).alias("count")))
    return finals.unionByName(lates).withColumn("count", F.col("count").cast("bigint"))


def error_window_lateness(spark: SparkSession, tables_dir: str,
                          lateness: str = "1 minute") -> DataFrame:
    """Error counts per 5 s window with a final result and a correction per row in grace."""
    results = lateness_results(load_records(spark, tables_dir), 5000, 10_000, interval_ms(lateness))
    return results.select(F.timestamp_millis("window_start").alias("window_start"), "reason",
                          "partition_id", "record_offset", "count")


def daily_error_early_results(spark: SparkSession, tables_dir: str, size: str = "1 day",
                              interval: str = "1 hour", delay: str = "10 seconds") -> DataFrame:
    """Per-day on-time error counts, published every hour of event time and at close."""
    size_ms, every_ms = interval_ms(size), interval_ms(interval)
    records = load_records(spark, tables_dir)
    ranges = _ranges_of(records)
    frame = watermarked_events(records, size_ms, interval_ms(delay), ranges=ranges)
    errors = frame.where((F.col("status") == ON_TIME) & log_lines.is_error("type"))
    fired = window_firings(errors, size_ms, ranges=ranges, order=ARRIVAL,
                           fire_col="record_offset", interval_ms=every_ms)
    return fired.select(F.timestamp_millis("window_start").alias("window_start"), "reason",
                        F.timestamp_millis("fire_at").alias("fire_at"), "value")


# -------------------------------------------------------------- sink jobs


def log_detail_index_job(spark: SparkSession, tables_dir: str, target: str | None = None,
                         batch_size: int | None = None) -> DataFrame:
    """Write one detail document per parsed record to ``access_log``; return the stored documents."""
    target = target or work_folder(spark, "detail-index")
    documents.write_documents(event_documents(load_records(spark, tables_dir)), target,
                              documents.DETAIL_INDEX, batch_size=batch_size)
    return documents.read_documents(spark, target, documents.DETAIL_INDEX)


def error_metric_index_job(spark: SparkSession, tables_dir: str, target: str | None = None,
                           batch_size: int | None = None) -> DataFrame:
    """Write one metric document per 5 s error window to ``access_log_aggs``, id = window start."""
    target = target or work_folder(spark, "metric-index")
    metrics = as_metrics(error_window_counts(load_records(spark, tables_dir)), 5000)
    documents.write_documents(documents.metric_documents(metrics), target, documents.METRIC_INDEX,
                              batch_size=batch_size)
    return stored_metrics(spark, target)


def stored_metrics(spark: SparkSession, target: str) -> DataFrame:
    stored = documents.read_documents(spark, target, documents.METRIC_INDEX)
    parsed = F.from_json("source", "time string, interval bigint, count bigint")
    return stored.select("doc_id", parsed.alias("m")).select("doc_id", "m.time", "m.interval",
                                                             "m.count")


def metric_doc_upsert(spark: SparkSession, tables_dir: str, target: str | None = None,
                      lateness: str = "1 minute") -> DataFrame:
    """Apply every final and late result to the metric index in firing order; return the index.

    Several results of one window are reduced to the last one in firing
    order before the write, as a bulk request applied in order would leave.
    """
    target = target or work_folder(spark, "metric-upsert")
    results = lateness_results(load_records(spark, tables_dir), 5000, 10_000, interval_ms(lateness))
    upsert_results(results, target, 5000)
    return stored_metrics(spark, target).select("doc_id", "interval", "count")


def upsert_results(results: DataFrame, target: str, size_ms: int) -> None:
    """Store the last of each window's results in the metric index, id = window start."""
    # Firing order within a window: the final result, then late rows in arrival order.
    rank = F.when(F.col("reason") == "final", F.lit(0)).otherwise(F.col("count"))
    last = results.groupBy("window_start").agg(F.max_by("count", rank).alias("count"))
    documents.write_documents(documents.metric_documents(as_metrics(last, size_ms)), target, documents.METRIC_INDEX)


def log_text_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Overwrite a folder with one ``[uuid] [time] [type] [content]`` line per event."""
    target = target or work_folder(spark, "text-export")
    events = parsed_events(load_records(spark, tables_dir))
    text.overwrite_text(text.bracketed_event_lines(events), target)
    return text.read_text(spark, target)


def log_monitor_job(spark: SparkSession, tables_dir: str, detail_target: str | None = None,
                    metric_target: str | None = None, alert_path: str | None = None,
                    threshold: int = 5, on_error: str = "drop",
                    quarantine_path: str | None = None) -> DataFrame:
    """The whole log-monitoring job over a table of records; returns the stored metrics.

    Steps: read records of topic ``access_log``; parse (``on_error``: bad
    times ``fail`` the job, are dropped, or with ``quarantine`` are also
    written with their reason to ``quarantine_path``); store detail documents; count on-time
    errors per 5 s window under a 10 s watermark; store metric documents
    (id = window start); write alert rows (count > ``threshold``).
    """
    check_on_error(on_error)
    records = broker.read_records(prepare(spark), records_path(tables_dir), topic=TOPIC)
    detail_target = detail_target or work_folder(spark, "monitor-detail")
    metric_target = metric_target or work_folder(spark, "monitor-metrics")
    alert_path = alert_path or work_folder(spark, "monitor-alerts")
    if on_error == "quarantine" or quarantine_path:
        write_quarantine(records, quarantine_path or work_folder(spark, "monitor-quarantine"))
    documents.write_documents(
        event_documents(records, on_error="fail" if on_error == "fail" else "drop"),
        detail_target, documents.DETAIL_INDEX)
    metrics = as_metrics(error_window_counts(records), 5000)
    documents.write_documents(documents.metric_documents(metrics), metric_target,
                              documents.METRIC_INDEX)
    stored = stored_metrics(spark, metric_target).select("time", "interval", "count")
    text.write_run(alerts(stored, threshold), alert_path)
    return stored


def error_message_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors whose messages differ only in their numbers, as one row: how many, in how many services, since when.

    Late errors count too.  A frequent pattern is reduced to one row per service before its rows meet.
    """
    events = log_lines.parse_events(broker.decode_records(load_records(spark, tables_dir))).where(log_lines.is_error("type"))
    errors = events.select(*broker.IDENTITY, "key", "time", F.regexp_replace("content", "[0-9]+", "#").alias("pattern")).distinct()
    by_service = errors.groupBy("pattern", "key").agg(F.count(F.lit(1)).alias("errors"), F.min("time").alias("first"), F.max("time").alias("last"))
    return by_service.groupBy("pattern").agg(
        F.sum("errors").alias("errors"), F.count("key").alias("services"), F.min("first").alias("first_time"), F.max("last").alias("last_time"))
