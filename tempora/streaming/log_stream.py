"""Log monitoring on a live stream of broker records.

Two forms:

* ``error_window_stream`` / ``error_alert_stream``: Spark's own event-time
  machinery.  Every parsed event advances the watermark (the error test is
  inside the aggregate, not a filter in front of it, so Catalyst cannot push
  it below the watermark); windows are appended once, when closed.  Spark
  advances its watermark per micro-batch, so a row that an exact replay
  would drop can still count if it arrives in the batch after its window's
  closing row.
* ``LogMonitor``: the whole monitoring job as a ``foreachBatch`` stream that
  reproduces the replay results exactly, however the input is cut into
  batches and across restarts.  It carries the open windows with their on-time
  error counts between batches, besides the clock and offsets of every
  ``RecordStream``.  Every batch is an ordinary distributed job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tempora.operators import log_lines
from tempora.operators.watermark import ON_TIME
from tempora.plans import log_monitoring
from tempora.sinks import documents
from tempora.sources import broker
from tempora.streaming.record_stream import Clock, RecordStream, fresh


def parsed_stream(records: DataFrame) -> DataFrame:
    """Parsed log events of a record stream (stateless: decode, split, strict time)."""
    return log_lines.parse_events(broker.decode_records(records))


def error_window_stream(records: DataFrame, size: str = "5 seconds", delay: str = "10 seconds",
                        threshold: int | None = None) -> DataFrame:
    """Streaming error count per tumbling window, appended once per closed window.

    Redelivered copies count once.  A first aggregate keeps one small state row
    per error record of an open window, and one for all its other events, which
    only advance the watermark; a second one counts the records.
    """
    events = parsed_stream(records).withWatermark("time", delay)
    identity = F.struct(*[F.col(c) for c in broker.IDENTITY])
    errors = (events.groupBy(F.window("time", size), F.when(log_lines.is_error("type"), identity).alias("record"))
              .agg(F.count(F.lit(1)).alias("copies")))
    counts = errors.groupBy(F.window(F.window_time("window"), size)).agg(F.count("record").alias("count"))
    out = counts.where(F.col("count") > 0).select(F.col("window.start").alias("window_start"),
                                                  "count")
    if threshold is not None:
        out = out.where(F.col("count") > threshold)
    return out


def error_alert_stream(records: DataFrame, threshold: int = 5) -> DataFrame:
    """Streaming alerts: closed 5 s windows with more than ``threshold`` errors."""
    return error_window_stream(records, threshold=threshold)


def detail_document_stream(records: DataFrame, target: str, checkpoint: str,
                           batch_size: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Store every parsed event as a detail document as it arrives; late rows included.

    Document ids come from the record identity, so retried batches and
    redelivered copies replace documents instead of duplicating them.
    """
    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        documents.write_documents(documents.detail_documents(batch), target,
                                  documents.DETAIL_INDEX, batch_size=batch_size)

    writer = (parsed_stream(records).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


OPEN_SCHEMA = T.StructType([
    T.StructField("window_start", T.LongType()),
    T.StructField("count", T.LongType()),
])


class LogMonitor(RecordStream):
    """The log-monitoring job as an exact, restartable ``foreachBatch`` stream.

    Per batch: skip records that were delivered before, store detail documents, compute each row's
    watermark from the carried greatest event time, add on-time errors to the open
    windows, and store a metric document (and an alert row above
    ``threshold``) for every window the batch closes.  ``close_all`` ends a
    finite input: it stores the windows still open, as end of input closes
    all windows.  With ``emitted_path``, every emitted metric row is also kept
    as it is, so a window that was emitted twice would show.

    ``on_error``: lines with a bad time ``fail`` the batch, are dropped (``drop``), or are also
    written with their reason to ``quarantine_path``, where other malformed lines go too.
    """

    def __init__(self, spark: SparkSession, detail_target: str, metric_target: str,
                 state_root: str, alert_path: str | None = None, size_ms: int = 5000,
                 delay_ms: int = 10_000, threshold: int = 5, batch_size: int | None = None,
                 emitted_path: str | None = None, on_error: str = "drop", quarantine_path: str | None = None):
        super().__init__(spark, state_root, size_ms, delay_ms)
        log_monitoring.check_on_error(on_error)
        self.detail_target = detail_target
        self.metric_target = metric_target
        self.alert_path = alert_path
        self.emitted_path = emitted_path
        self.threshold = threshold
        self.batch_size = batch_size
        self.on_error = on_error
        self.quarantine_path = quarantine_path

    def _store_windows(self, windows: DataFrame, tag: str) -> None:
        metrics = log_monitoring.as_metrics(windows, self.size_ms)
        documents.write_documents(documents.metric_documents(metrics), self.metric_target,
                                  documents.METRIC_INDEX, batch_size=self.batch_size)
        if self.alert_path:
            log_monitoring.alerts(metrics, self.threshold).write.mode("overwrite").parquet(
                f"{self.alert_path}/batch={tag}")
        if self.emitted_path:
            metrics.write.mode("overwrite").parquet(f"{self.emitted_path}/batch={tag}")

    def handle(self, records: DataFrame, clock: Clock, batch_id: int) -> None:
        new = fresh(records)
        if self.quarantine_path:
            log_monitoring.rejected_records(new).write.mode("overwrite").parquet(f"{self.quarantine_path}/batch={batch_id}")
        documents.write_documents(log_monitoring.event_documents(new, "fail" if self.on_error == "fail" else "drop"),
                                  self.detail_target, documents.DETAIL_INDEX, batch_size=self.batch_size)
        frame = log_monitoring.watermarked_events(new, self.size_ms, self.delay_ms, prior_max_ms=clock.before)
        on_time = (frame.where((F.col("status") == ON_TIME) & log_lines.is_error("type"))
                   .groupBy("window_start").agg(F.count(F.lit(1)).alias("count")))
        windows = (self.state.read("open_windows", batch_id, OPEN_SCHEMA).unionByName(on_time).groupBy("window_start")
                   .agg(F.sum("count").cast("bigint").alias("count")).persist())
        closed = clock.closed(F.col("window_start") + self.size_ms - 1)
        self._store_windows(windows.where(closed), str(batch_id))
        self.state.write("open_windows", batch_id, windows.where(~closed))
        windows.unpersist()

    def close_all(self) -> None:
        """End of a finite input: store every window still open and clear them."""
        version = self.state.latest_version("open_windows")
        if version is None:
            return
        still_open = self.state.read("open_windows", version + 1, OPEN_SCHEMA).persist()
        try:
            self._store_windows(still_open, f"close-{version}")
        finally:
            still_open.unpersist()
        self.state.write("open_windows", version, self.spark.createDataFrame([], OPEN_SCHEMA))

    def stored_metrics(self) -> DataFrame:
        return log_monitoring.stored_metrics(self.spark, self.metric_target).select(
            "time", "interval", "count")

    def emitted_metrics(self) -> DataFrame:
        """All metric rows in ``emitted_path``, with no copies removed."""
        return self.spark.read.parquet(f"{self.emitted_path}/batch=*").select("time", "interval", "count")
