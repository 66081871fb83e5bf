"""The common part of exact streams over broker records.

A ``foreachBatch`` stream that equals a replay of the whole input, however it is cut into
batches and across restarts, must know two things from earlier batches: the greatest event time, which
sets the watermark of the next rows, and the last offset of each topic partition, by which
redelivered records are told from new ones.  ``RecordStream`` carries both and hands every batch to
``handle``, where a subclass does its own work and keeps its own state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tempora.operators import log_lines
from tempora.sources import broker
from tempora.streaming.state import BatchState

OFFSETS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.LongType()),
    T.StructField("last_offset", T.LongType()),
])
CLOCK_SCHEMA = T.StructType([T.StructField("max_time_ms", T.LongType())])


@dataclass(frozen=True)
class Clock:
    """Greatest event times (ms) before a batch and after it; none before the first parsed row."""

    before: int | None
    after: int | None
    delay_ms: int

    def closed(self, last_ms: F.Column, after: bool = True) -> F.Column:
        """Whether the watermark has reached ``last_ms``, the last ms of a window, after the batch or before it."""
        time = self.after if after else self.before
        return F.lit(False) if time is None else last_ms <= F.lit(time - self.delay_ms)


class RecordStream:
    """Carries the clock and the offsets between micro-batches; ``handle`` does the work of one batch."""

    def __init__(self, spark: SparkSession, state_root: str, size_ms: int = 5000, delay_ms: int = 10_000):
        self.spark = spark
        self.state = BatchState(spark, state_root)
        self.size_ms = size_ms
        self.delay_ms = delay_ms

    def handle(self, records: DataFrame, clock: Clock, batch_id: int) -> None:
        """Work on one batch.

        ``records`` has all delivered rows; ``repeated`` marks those of earlier batches.  They are stored with
        the time of each line, so that the steps of a batch needn't all parse it.
        """
        raise NotImplementedError

    def process(self, batch: DataFrame, batch_id: int) -> None:
        offsets = self.state.read("offsets", batch_id, OFFSETS_SCHEMA)
        known = self.state.read("clock", batch_id, CLOCK_SCHEMA).collect()
        before = known[0]["max_time_ms"] if known else None
        # Offsets are bounded by the number of topic partitions: safe to broadcast.
        records = (batch.join(F.broadcast(offsets), ["topic", "partition_id"], "left")
                   .withColumn("repeated", F.coalesce(F.col("record_offset") <= F.col("last_offset"), F.lit(False)))
                   .drop("last_offset").withColumn(log_lines.LINE_TIME, log_lines.line_time(F.col("record_value").cast("string")))
                   .persist())
        try:
            latest = records.agg(F.max(F.unix_millis(log_lines.LINE_TIME))).first()[0]
            after = max((time for time in (before, latest) if time is not None), default=None)
            self.handle(records, Clock(before, after, self.delay_ms), batch_id)
            seen = records.groupBy("topic", "partition_id").agg(F.max("record_offset").alias("last_offset"))
            self.state.write("offsets", batch_id, offsets.unionByName(seen).groupBy("topic", "partition_id")
                             .agg(F.max("last_offset").alias("last_offset")))
            self.state.write("clock", batch_id, self.spark.createDataFrame([(after,)], CLOCK_SCHEMA))
        finally:
            records.unpersist()

    def start(self, records: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        writer = records.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def fresh(records: DataFrame) -> DataFrame:
    """The records that no earlier batch delivered."""
    return records.where(~F.col("repeated")).drop("repeated")
