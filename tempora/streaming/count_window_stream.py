"""Count windows on a stream: every ``n`` rows (per key), exact across batches.

A count window can span micro-batches, so each batch continues from a small
carried table with one row per key: rows seen so far, the greatest value
and last order value of the open (incomplete) window, and the greatest order
value seen (a row at or below it is a replay and is skipped).  Within a
batch the rows are numbered with the distributed ordinal of
``tempora.operators.ordering``, so no task sees a whole batch or key.
Complete windows are appended to ``output_path/batch=<id>``; a retried
batch rewrites its own folder, so every window is stored once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tempora.operators.ordering import ArrivalRanges, ordinal
from tempora.streaming.state import BatchState


CONSTANT_KEY = "_all"


class CountWindowMax:
    """Greatest ``value`` of each complete run of ``n`` rows per key, over a stream."""

    def __init__(self, spark: SparkSession, output_path: str, state_root: str, n: int = 10,
                 keys: list[str] | None = None, value: str = "value", order: str = "seq"):
        self.spark = spark
        self.output_path = output_path.rstrip("/")
        self.state = BatchState(spark, state_root)
        self.n = n
        self.user_keys = list(keys or [])
        # Without keys every row shares one constant key; the ordinal still
        # splits it over arrival ranges, so no task holds the whole batch.
        self.keys = self.user_keys or [CONSTANT_KEY]
        self.value = value
        self.order = order

    def _keyed(self, batch: DataFrame) -> DataFrame:
        return batch if self.user_keys else batch.withColumn(CONSTANT_KEY, F.lit(0))

    def _carry_schema(self, batch: DataFrame) -> T.StructType:
        key_fields = [batch.schema[k] for k in self.keys]
        return T.StructType([*key_fields,
                             T.StructField("rows", T.LongType()),
                             T.StructField("open_max", batch.schema[self.value].dataType),
                             T.StructField("open_last", T.LongType()),
                             T.StructField("seen_last", T.LongType())])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``batch`` holds rows with the key columns, ``order`` and a non-null ``value``."""
        keys, n = self.keys, self.n
        batch = self._keyed(batch)
        carry = self.state.read("carry", batch_id, self._carry_schema(batch)).persist()
        rows = (batch.select(*keys, self.order, self.value).distinct()
                .join(carry.select(*keys, "seen_last"), keys, "left"))
        fresh = (rows.where(F.col("seen_last").isNull() | (F.col(self.order) > F.col("seen_last")))
                 .drop("seen_last").persist())
        try:
            ranges = ArrivalRanges.plan(fresh, F.col(self.order))
            numbered = ordinal(ranges.assign(fresh, F.col(self.order)), [self.order], "_pos",
                               keys=keys, ranges=ranges)
            numbered = numbered.join(carry.select(*keys, F.col("rows").alias("_base")), keys, "left")
            pos = F.coalesce(F.col("_base"), F.lit(0)) + F.col("_pos")
            fresh_windows = (numbered.groupBy(*keys, (pos / F.lit(n)).cast("bigint").alias("window_no"))
                             .agg(F.max(self.value).alias("max_value"),
                                  F.max(self.order).alias("last_seq"),
                                  F.count(F.lit(1)).alias("_rows")))
            carried_open = carry.where(F.col("rows") % n != 0).select(
                *keys, (F.col("rows") / F.lit(n)).cast("bigint").alias("window_no"),
                F.col("open_max").alias("max_value"), F.col("open_last").alias("last_seq"),
                (F.col("rows") % n).alias("_rows"))
            windows = (fresh_windows.unionByName(carried_open)
                       .groupBy(*keys, "window_no")
                       .agg(F.max("max_value").alias("max_value"), F.max("last_seq").alias("last_seq"),
                            F.sum("_rows").alias("_rows"))
                       .persist())
            complete = windows.where(F.col("_rows") == n).drop("_rows")
            if not self.user_keys:
                complete = complete.drop(CONSTANT_KEY)
            complete.write.mode("overwrite").parquet(f"{self.output_path}/batch={batch_id}")

            totals = fresh.groupBy(*keys).agg(F.count(F.lit(1)).alias("_new"),
                                              F.max(self.order).alias("_seen"))
            still_open = windows.where(F.col("_rows") < n).select(
                *keys, F.col("max_value").alias("open_max"), F.col("last_seq").alias("open_last"))
            new_carry = (carry.select(*keys, "rows", "seen_last")
                         .join(totals, keys, "full")
                         .join(still_open, keys, "left")
                         .select(*keys,
                                 (F.coalesce(F.col("rows"), F.lit(0))
                                  + F.coalesce(F.col("_new"), F.lit(0))).cast("bigint").alias("rows"),
                                 "open_max", "open_last",
                                 F.greatest(F.col("seen_last"), F.col("_seen")).alias("seen_last")))
            self.state.write("carry", batch_id, new_carry)
            windows.unpersist()
        finally:
            fresh.unpersist()
            carry.unpersist()

    def start(self, rows: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        writer = rows.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()

    def results(self) -> DataFrame:
        return self.spark.read.parquet(self.output_path).drop("batch")
