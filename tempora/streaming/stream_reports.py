"""Reports on how a record stream runs: rows lost as late, and how far the watermark lags behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.functions.time import window_start_ms
from tempora.operators import log_lines
from tempora.operators.ordering import BUCKET, ArrivalRanges
from tempora.operators.watermark import is_on_time, with_replay_watermark
from tempora.plans.log_monitoring import ARRIVAL, late_rows_by_window, watermarked_events
from tempora.sources import broker
from tempora.streaming.record_stream import Clock, RecordStream, fresh

TOTALS = T.StructType([T.StructField(name, T.LongType()) for name in ("window_start", "late_rows", "late_errors", "max_lag_seconds")])
LAG = T.StructType([T.StructField(name, T.LongType()) for name in ("start_ms", "records_read", "late_rows", "watermark_ms", "newest_ms")])


class LateRowTotals(RecordStream):
    """Late rows per window, kept up to date while rows arrive.

    Rows may be late by any time, so every window stays open to change.  A batch writes only
    what it adds to the windows it touches.  Every ``merge_every`` batches, all
    additions so far are merged into new totals, so a reader never has many folders to add up and no batch
    rewrites the windows of the whole past for a few late rows.
    """

    def __init__(self, spark: SparkSession, state_root: str, size_ms: int = 5000, delay_ms: int = 10_000, merge_every: int = 100):
        super().__init__(spark, state_root, size_ms, delay_ms)
        self.merge_every = merge_every

    def handle(self, records: DataFrame, clock: Clock, batch_id: int) -> None:
        added = late_rows_by_window(watermarked_events(fresh(records), self.size_ms, self.delay_ms, prior_max_ms=clock.before))
        self.state.write("added", batch_id, added)
        if (batch_id + 1) % self.merge_every == 0:
            self.state.write("totals", batch_id, self._summed(batch_id))

    def _summed(self, until: int) -> DataFrame:
        """Totals after batch ``until``: the last merged ones and what later batches added."""
        merged = (until + 1) // self.merge_every * self.merge_every - 1
        if merged == until:
            merged -= self.merge_every
        parts = self.state.read("totals", merged + 1, TOTALS) if merged >= 0 else self.spark.createDataFrame([], TOTALS)
        parts = parts.unionByName(self.state.read_range("added", merged + 1, until, TOTALS))
        return parts.groupBy("window_start").agg(F.sum("late_rows").alias("late_rows"), F.sum("late_errors").alias("late_errors"),
                                                 F.max("max_lag_seconds").alias("max_lag_seconds"))

    def results(self) -> DataFrame:
        """One row per window with a late row, with its totals so far."""
        last = self.state.latest_version("added")
        totals = self.spark.createDataFrame([], TOTALS) if last is None else self._summed(last)
        return totals.withColumn("window_start", F.timestamp_millis("window_start"))


class ArrivalLag(RecordStream):
    """One row for each ``interval_ms`` of arrival time: records read, late rows, and the watermark's lag.

    An interval is written once a record of a later one has arrived, and never again, so the table is the same
    however Spark cuts the stream.  Until then the interval's sums are carried.  ``close_all`` writes the last one.
    """

    def __init__(self, spark: SparkSession, table_path: str, state_root: str, interval_ms: int = 5000,
                 size_ms: int = 5000, delay_ms: int = 10_000):
        super().__init__(spark, state_root, size_ms, delay_ms)
        self.table_path = table_path.rstrip("/")
        self.interval_ms = interval_ms

    def _by_interval(self, records: DataFrame, clock: Clock) -> DataFrame:
        """Sums of the batch by interval.  Rejected lines count as read, so they stay in and get a watermark too."""
        ranges = ArrivalRanges.plan(records, F.unix_micros("record_ts"))
        lines = log_lines.classify_lines(broker.decode_records(records.where(~F.col("repeated")))).select(
            "topic", "partition_id", "record_offset", "arrival_ts", F.when(F.col("reason").isNull(), F.unix_millis("time")).alias("time_ms"))
        again = records.where("repeated").select("topic", "partition_id", "record_offset", F.col("record_ts").alias("arrival_ts"),
                                                 F.lit(None).cast("bigint").alias("time_ms"))
        placed = ranges.assign(lines.unionByName(again), F.unix_micros("arrival_ts")).repartition(BUCKET)
        delivered = placed.groupBy(*placed.columns).agg(F.count(F.lit(1)).alias("copies"))
        marked = with_replay_watermark(delivered, "time_ms", ARRIVAL, self.delay_ms, ranges, prior_max_ms=clock.before)
        on_time = is_on_time(window_start_ms(F.col("time_ms"), self.size_ms), self.size_ms, F.col("watermark_ms"))
        newest = F.unix_millis("arrival_ts")
        return marked.groupBy(window_start_ms(newest, self.interval_ms).alias("start_ms")).agg(
            F.sum("copies").alias("records_read"), F.count_if(F.col("time_ms").isNotNull() & ~on_time).alias("late_rows"),
            F.max(F.greatest("watermark_ms", F.col("time_ms") - self.delay_ms)).alias("watermark_ms"), F.max(newest).alias("newest_ms"))

    def handle(self, records: DataFrame, clock: Clock, batch_id: int) -> None:
        carried = self.state.read("open", batch_id, LAG)
        current = carried.agg(F.max("start_ms")).first()[0]
        # A record that is delivered again later counts where it arrives: its own interval is written already.
        own = F.greatest("start_ms", F.lit(current).cast("bigint"))
        sums = (self._by_interval(records, clock).unionByName(carried).groupBy(own.alias("start_ms")).agg(
            F.sum("records_read").alias("records_read"), F.sum("late_rows").alias("late_rows"),
            F.max("watermark_ms").alias("watermark_ms"), F.max("newest_ms").alias("newest_ms")).persist())
        latest = sums.agg(F.max("start_ms")).first()[0]
        is_open = F.col("start_ms") == F.lit(latest)
        sums.where(~is_open).write.mode("overwrite").parquet(f"{self.table_path}/batch={batch_id}")
        self.state.write("open", batch_id, sums.where(is_open))
        sums.unpersist()

    def close_all(self) -> None:
        """End of a finite input: write the interval that is still open."""
        last = self.state.latest_version("open")
        if last is not None:
            self.state.read("open", last + 1, LAG).write.mode("overwrite").parquet(f"{self.table_path}/batch={last + 1}")

    def results(self) -> DataFrame:
        return self.spark.read.schema(LAG).parquet(f"{self.table_path}/batch=*").select(
            F.timestamp_millis("start_ms").alias("batch_start"), "records_read", "late_rows",
            F.timestamp_millis("watermark_ms").alias("watermark"), (F.col("newest_ms") - F.col("watermark_ms")).alias("lag_ms"))
