"""Error counts that stay right after their window has closed.

A window's count is final when the watermark passes its end.  Errors that arrive within the
allowed lateness after that still count: each gives a corrected result.  The stream
keeps two numbers a window until its grace period is over: the errors that came on time
and those that came in grace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.operators import log_lines
from tempora.operators.ordering import BUCKET, ordinal
from tempora.operators.watermark import GRACE, LATE, ON_TIME
from tempora.plans.log_monitoring import ARRIVAL, upsert_results, watermarked_events
from tempora.streaming.record_stream import Clock, RecordStream, fresh

WINDOWS = T.StructType([T.StructField(name, T.LongType()) for name in ("window_start", "on_time", "grace")])
RESULTS = T.StructType([
    T.StructField("window_start", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("partition_id", T.LongType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("count", T.LongType()),
])


class CorrectedWindows(RecordStream):
    """Final and corrected error counts of a record stream, stored in the metric index as they come.

    Every result is also kept in ``results_path``, one folder a batch, which a retried batch writes again.
    """

    def __init__(self, spark: SparkSession, metric_target: str, results_path: str, state_root: str,
                 size_ms: int = 5000, delay_ms: int = 10_000, lateness_ms: int = 60_000):
        super().__init__(spark, state_root, size_ms, delay_ms)
        self.metric_target = metric_target
        self.results_path = results_path.rstrip("/")
        self.lateness_ms = lateness_ms

    def handle(self, records: DataFrame, clock: Clock, batch_id: int) -> None:
        frame = watermarked_events(fresh(records), self.size_ms, self.delay_ms, lateness_ms=self.lateness_ms,
                                   prior_max_ms=clock.before)
        errors = frame.where(log_lines.is_error("type") & (F.col("status") != LATE)).persist()
        counts = errors.groupBy("window_start").agg(F.count_if(F.col("status") == ON_TIME).alias("on_time"),
                                                    F.count_if(F.col("status") == GRACE).alias("grace"))
        carried = self.state.read("windows", batch_id, WINDOWS)
        windows = (counts.withColumn("earlier", F.lit(0)).unionByName(carried.withColumn("earlier", F.col("grace")))
                   .groupBy("window_start").agg(*[F.sum(name).alias(name) for name in ("on_time", "grace", "earlier")]).persist())

        last = F.col("window_start") + self.size_ms - 1
        closing = clock.closed(last) & ~clock.closed(last, after=False) & (F.col("on_time") > 0)
        finals = windows.where(closing).select(
            "window_start", F.lit("final").alias("reason"), F.lit(None).cast("bigint").alias("partition_id"),
            F.lit(None).cast("bigint").alias("record_offset"), F.col("on_time").alias("count"))
        # The watermark never falls, so a window's errors in grace all come after those on time.
        in_grace = ordinal(errors.where(F.col("status") == GRACE), ARRIVAL, "number", keys=["window_start"], bucket=BUCKET)
        corrected = in_grace.join(windows, "window_start").select(
            "window_start", F.lit("late").alias("reason"), F.col("partition_id").cast("bigint").alias("partition_id"), "record_offset",
            (F.col("on_time") + F.col("earlier") + F.col("number") + 1).alias("count"))

        path = f"{self.results_path}/batch={batch_id}"
        finals.unionByName(corrected).write.mode("overwrite").parquet(path)
        upsert_results(self.spark.read.schema(RESULTS).parquet(path), self.metric_target, self.size_ms)
        self.state.write("windows", batch_id, windows.where(~clock.closed(last + self.lateness_ms)).drop("earlier"))
        windows.unpersist()
        errors.unpersist()

    def results(self) -> DataFrame:
        """All results so far; windows that are still open have none."""
        return self.spark.read.schema(RESULTS).parquet(f"{self.results_path}/batch=*").withColumn(
            "window_start", F.timestamp_millis("window_start"))
