"""Run the streams over stored tables, as a backfill does or a test of a stream's settings.

Spark appends a table to a source folder slice by slice, in arrival order, and the stream
runs after each slice on the same checkpoint, so every run also restarts the stream.
Each job returns what the stream has stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tempora.functions.time import interval_ms
from tempora.plans import payloads, timed_readings, topic_monitoring
from tempora.plans.log_monitoring import TOPIC
from tempora.session import prepare, work_folder
from tempora.sinks import documents
from tempora.sources import broker
from tempora.streaming import count_window_stream, firing_stream, log_stream, stream_reports, timed_streams
from tempora.streaming.corrections import CorrectedWindows
from tempora.streaming.silent_services import SilentServices
from tempora.streaming.window_functions import error_evidence

SLICES = 4
#: Spark reads a file of this size in one task, so larger ones would leave cores idle where a slice comes from few files.
FILE_ROWS = 100_000
AT_ONCE = {"availableNow": True}


def arrivals(table: DataFrame, order: Column, source: str, slices: int = SLICES) -> Iterator[str]:
    """Append ``table`` to the folder ``source`` in slices of about equal size by ``order``, a number; yields after each."""
    numbered = table.withColumn("_order", order)
    cuts = sorted(set(numbered.approxQuantile("_order", [i / slices for i in range(1, slices)], 0.01)))
    number = sum((F.coalesce((F.col("_order") > c).cast("int"), F.lit(0)) for c in cuts), F.lit(0))
    for i in range(len(cuts) + 1):
        numbered.where(number == i).drop("_order").write.mode("append").option("maxRecordsPerFile", FILE_ROWS).parquet(source)
        yield source


def _run_slices(records: DataFrame, folder: str, schema: T.StructType, start: Callable[[DataFrame], StreamingQuery],
                slices: int = SLICES) -> None:
    """Run the stream that ``start`` begins after each slice of the broker records."""
    for source in arrivals(records, F.unix_micros("record_ts"), f"{folder}/source", slices):
        start(broker.read_record_stream(records.sparkSession, source, schema=schema)).awaitTermination()


def _run_records(spark: SparkSession, sf_dir: str, folder: str, start: Callable[[DataFrame], StreamingQuery],
                 slices: int = SLICES) -> None:
    records = broker.read_records(prepare(spark), f"{sf_dir}/log_records.parquet")
    _run_slices(records, folder, broker.RECORD_SCHEMA, start, slices)


def _run_rows(table: DataFrame, folder: str, start: Callable[[DataFrame], StreamingQuery]) -> None:
    """The same for a table with the arrival number ``seq``."""
    for source in arrivals(table, F.col("seq"), f"{folder}/source"):
        start(table.sparkSession.readStream.schema(table.schema).parquet(source)).awaitTermination()


def _to_sink(stream: DataFrame, folder: str) -> StreamingQuery:
    return (stream.writeStream.format("parquet").outputMode("append").option("path", f"{folder}/out")
            .option("checkpointLocation", f"{folder}/checkpoint").trigger(**AT_ONCE).start())


def error_count_window_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    folder = work_folder(spark, "error-stream")
    _run_records(spark, sf_dir, folder, lambda records: _to_sink(log_stream.error_window_stream(records), folder))
    return spark.read.schema("window_start timestamp, count long").parquet(f"{folder}/out")


def error_alert_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    folder = work_folder(spark, "alert-stream")
    _run_records(spark, sf_dir, folder, lambda records: _to_sink(log_stream.error_alert_stream(records), folder))
    return spark.read.schema("window_start timestamp, count long").parquet(f"{folder}/out")


def log_detail_stream_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    folder = work_folder(spark, "detail-stream")
    target = f"{folder}/index"
    _run_records(spark, sf_dir, folder, lambda records: log_stream.detail_document_stream(
        records, target, f"{folder}/checkpoint", batch_size=100_000, trigger=AT_ONCE))
    return documents.read_documents(spark, target, documents.DETAIL_INDEX)


def log_monitor_job(spark: SparkSession, sf_dir: str, on_error: str = "drop", folder: str | None = None) -> DataFrame:
    """The whole monitoring job over a stored topic; returns the metrics that it stored.

    Offsets and open windows are checkpointed after every slice.  A run that stopped part-way goes on from there if it
    gets the same ``folder`` again, which also holds the indexes ``detail`` and ``metrics``, the ``alerts``, and with
    ``on_error="quarantine"`` the rejected records.
    """
    folder = folder or work_folder(spark, "monitor")
    monitor = log_stream.LogMonitor(
        spark, f"{folder}/detail", f"{folder}/metrics", f"{folder}/state", alert_path=f"{folder}/alerts", on_error=on_error,
        quarantine_path=f"{folder}/rejected" if on_error == "quarantine" else None)
    records = broker.read_records(prepare(spark), f"{sf_dir}/log_records.parquet", topic=TOPIC)
    _run_slices(records, folder, broker.RECORD_SCHEMA, lambda new: monitor.start(new, f"{folder}/checkpoint", trigger=AT_ONCE))
    monitor.close_all()
    return monitor.stored_metrics()


def _run_topic(spark: SparkSession, sf_dir: str, folder: str, start: Callable[[DataFrame], StreamingQuery]) -> None:
    _run_slices(topic_monitoring.load_topic(spark, sf_dir), folder, broker.LONG_PARTITION_SCHEMA, start)


def error_window_lateness_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Final and corrected error counts of a topic; the metric index ends with each window's last count."""
    folder = work_folder(spark, "corrections")
    windows = CorrectedWindows(spark, f"{folder}/metrics", f"{folder}/results", f"{folder}/state")
    _run_topic(spark, sf_dir, folder, lambda records: windows.start(records, f"{folder}/checkpoint", trigger=AT_ONCE))
    return windows.results()


def late_row_report_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Late rows of a topic per window, after all its records have been read."""
    folder = work_folder(spark, "late-rows")
    totals = stream_reports.LateRowTotals(spark, f"{folder}/state")
    _run_topic(spark, sf_dir, folder, lambda records: totals.start(records, f"{folder}/checkpoint", trigger=AT_ONCE))
    return totals.results()


def monitor_stream_lag(spark: SparkSession, sf_dir: str, interval: str = "5 seconds") -> DataFrame:
    """For each trigger interval of a topic: records read, late rows and how far the watermark lags behind."""
    folder = work_folder(spark, "lag")
    lag = stream_reports.ArrivalLag(spark, f"{folder}/table", f"{folder}/state", interval_ms(interval))
    _run_topic(spark, sf_dir, folder, lambda records: lag.start(records, f"{folder}/checkpoint", trigger=AT_ONCE))
    lag.close_all()
    return lag.results()


def alert_evidence_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The errors behind each alert of a topic, so that staff see what failed."""
    folder = work_folder(spark, "evidence")
    evidence = error_evidence(spark, f"{folder}/errors", f"{folder}/state")
    _run_topic(spark, sf_dir, folder, lambda records: evidence.start(records, f"{folder}/checkpoint", trigger=AT_ONCE))
    return evidence.results()


def silent_service_stream(spark: SparkSession, sf_dir: str, gap: str = "15 minutes") -> DataFrame:
    """Services of a topic that stopped logging for ``gap`` or longer, and when they came back."""
    folder = work_folder(spark, "silence")
    silence = SilentServices(spark, folder, f"{folder}/state", interval_ms(gap))
    _run_topic(spark, sf_dir, folder, lambda records: silence.start(records, f"{folder}/checkpoint", trigger=AT_ONCE))
    return silence.results()


def log_monitor_restart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the monitor on the first half of the records, stop it, and restart it on the same checkpoint for the rest."""
    folder = work_folder(spark, "monitor-restart")
    monitor = log_stream.LogMonitor(spark, f"{folder}/detail", f"{folder}/metrics", f"{folder}/state",
                                    alert_path=f"{folder}/alerts", emitted_path=f"{folder}/emitted")
    _run_records(spark, sf_dir, folder, lambda records: monitor.start(records, f"{folder}/checkpoint", trigger=AT_ONCE), slices=2)
    monitor.close_all()
    return monitor.emitted_metrics()


def _count_windows(spark: SparkSession, sf_dir: str, keys: list[str] | None) -> DataFrame:
    folder = work_folder(spark, "count-stream")
    job = count_window_stream.CountWindowMax(spark, f"{folder}/out", f"{folder}/state", n=10, keys=keys)

    def start(readings: DataFrame) -> StreamingQuery:
        rows = readings.where(F.col("value").isNotNull())
        return job.start(rows.withColumn("key", timed_readings.modulo_key()) if keys else rows, f"{folder}/checkpoint", trigger=AT_ONCE)

    _run_rows(timed_readings.load_readings(spark, sf_dir), folder, start)
    return job.results().select(*(keys or []), "window_no", "max_value", "last_seq")


def count_window_max_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _count_windows(spark, sf_dir, None)


def keyed_count_window_max_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _count_windows(spark, sf_dir, ["key"])


def early_firing_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    folder = work_folder(spark, "firing-stream")
    job = firing_stream.EarlyFiring(spark, f"{folder}/out", f"{folder}/state")
    _run_rows(timed_readings.load_readings(spark, sf_dir), folder, lambda rows: job.start(rows, f"{folder}/checkpoint", trigger=AT_ONCE))
    job.close_all()
    return job.results()


def payload_window_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    folder = work_folder(spark, "payload-stream")
    _run_rows(payloads.load_lines(spark, sf_dir), folder, lambda lines: _to_sink(timed_streams.payload_window_stream(lines), folder))
    return spark.read.schema("key_ms long, window_start long, size long, count long").parquet(f"{folder}/out")
