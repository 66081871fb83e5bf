"""User functions over the closed windows of a record stream.

The function sees every window once, with all its on-time rows, when the watermark has passed its
end.  Until then the stream carries the rows of open windows from batch to batch: those of
the last few seconds, as a window closes after its length and the watermark's delay.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.operators import log_lines
from tempora.operators.user_functions import window_apply
from tempora.operators.watermark import ON_TIME
from tempora.plans.log_monitoring import watermarked_events
from tempora.streaming.record_stream import Clock, RecordStream, fresh

ROWS = T.StructType([
    T.StructField("window_start", T.LongType()),
    T.StructField("time_ms", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("partition_id", T.LongType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("service", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("content", T.StringType()),
])


class WindowFunction(RecordStream):
    """Calls ``fn(bounds, rows)`` once for each closed window, or each closed window of each of ``keys``.

    ``bounds`` holds ``start`` and ``end`` in ms and the key values; ``rows`` has the columns of ``ROWS`` in arrival
    order.  ``kept`` chooses the events that are passed on; all of them move the watermark.
    What the function returns is stored in ``output_path``, one folder a batch.
    """

    def __init__(self, spark: SparkSession, fn: Callable[[dict, pd.DataFrame], pd.DataFrame], schema: T.StructType | str,
                 output_path: str, state_root: str, keys: list[str] | None = None, kept: Column | None = None,
                 size_ms: int = 5000, delay_ms: int = 10_000):
        super().__init__(spark, state_root, size_ms, delay_ms)
        self.fn = fn
        self.schema = schema
        self.output_path = output_path.rstrip("/")
        self.keys = keys or []
        self.kept = F.lit(True) if kept is None else kept

    def handle(self, records: DataFrame, clock: Clock, batch_id: int) -> None:
        frame = watermarked_events(fresh(records), self.size_ms, self.delay_ms, extra=["key", "content"], prior_max_ms=clock.before)
        on_time = frame.where((F.col("status") == ON_TIME) & self.kept).withColumnRenamed("key", "service")
        rows = on_time.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ROWS.fields]).unionByName(
            self.state.read("rows", batch_id, ROWS)).persist()
        closed = clock.closed(F.col("window_start") + self.size_ms - 1)
        fn = self.fn

        def in_arrival_order(bounds: dict, window: pd.DataFrame) -> pd.DataFrame:
            return fn(bounds, window.sort_values(["arrival_ts", "partition_id", "record_offset"], ignore_index=True))

        (window_apply(rows.where(closed), "time_ms", self.size_ms, self.keys, in_arrival_order, self.schema)
         .write.mode("overwrite").parquet(f"{self.output_path}/batch={batch_id}"))
        self.state.write("rows", batch_id, rows.where(~closed))
        rows.unpersist()

    def results(self) -> DataFrame:
        """All rows that the function has returned so far."""
        return self.spark.read.schema(self.schema).parquet(f"{self.output_path}/batch=*")


EVIDENCE = "window_start timestamp, position long, partition_id long, record_offset long, service string, content string"


def alert_evidence(threshold: int = 5) -> Callable[[dict, pd.DataFrame], pd.DataFrame]:
    """A window function that lists the errors of a window if there are more than ``threshold``."""
    def evidence(bounds: dict, errors: pd.DataFrame) -> pd.DataFrame:
        listed = errors if len(errors) > threshold else errors[:0]
        return pd.DataFrame({
            "window_start": pd.Series(pd.Timestamp(bounds["start"], unit="ms"), listed.index, "datetime64[ns]"),
            "position": listed.index + 1, **{name: listed[name] for name in ("partition_id", "record_offset", "service", "content")}})
    return evidence


def error_evidence(spark: SparkSession, output_path: str, state_root: str, threshold: int = 5) -> WindowFunction:
    """Stores the errors behind each alert."""
    return WindowFunction(spark, alert_evidence(threshold), EVIDENCE, output_path, state_root, kept=log_lines.is_error("type"))
