"""Alerts for services that have stopped logging.

A service is silent once the watermark lies a whole gap beyond the last event time seen from it.  Only
rows that bring a service's clock forward can end a silence, and the watermark that such a row meets is the
highest one of the time since the row before.  So one pass over a batch finds the silences that ended within it, and one
row per service, carried between batches, tells which services are silent now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.operators.ordering import BUCKET, running_max_before
from tempora.plans.log_monitoring import ARRIVAL, watermarked_events
from tempora.streaming.record_stream import Clock, RecordStream, fresh

SERVICES = T.StructType([T.StructField("service", T.StringType()), T.StructField("last_seen", T.LongType()), T.StructField("silent", T.BooleanType())])
ALERTS = T.StructType(SERVICES.fields[:2])
RETURNS = T.StructType([*ALERTS.fields, T.StructField("back_at", T.LongType())])


class SilentServices(RecordStream):
    """Writes an alert in the batch in which a service is first found silent, and its return in a later one.

    ``<path>/alerts`` and ``<path>/returns`` have one folder a batch, which a retried batch writes again.  Records without
    a key belong to no service but do move the watermark.
    """

    def __init__(self, spark: SparkSession, path: str, state_root: str, gap_ms: int = 900_000, delay_ms: int = 10_000):
        super().__init__(spark, state_root, delay_ms=delay_ms)
        self.path = path.rstrip("/")
        self.gap_ms = gap_ms

    def handle(self, records: DataFrame, clock: Clock, batch_id: int) -> None:
        events = watermarked_events(fresh(records), self.size_ms, self.delay_ms, extra=["key"], prior_max_ms=clock.before)
        events = (events.where(F.col("key").isNotNull())
                  .select(F.col("key").alias("service"), "time_ms", "watermark_ms", BUCKET, *ARRIVAL).persist())
        known = self.state.read("services", batch_id, SERVICES)

        seen = F.greatest("earlier", "last_seen")
        returned = (running_max_before(events, "time_ms", ARRIVAL, "earlier", keys=["service"]).join(known, "service", "left")
                    .where((F.col("time_ms") > seen) & (F.col("watermark_ms") >= seen + self.gap_ms))
                    .select("service", seen.alias("last_seen"), F.col("time_ms").alias("back_at")).persist())
        latest = events.select("service", F.col("time_ms").alias("last_seen")).unionByName(known.drop("silent"))
        watermark = None if clock.after is None else clock.after - self.delay_ms
        silent = F.coalesce(F.col("last_seen") + self.gap_ms <= F.lit(watermark).cast("bigint"), F.lit(False))
        services = latest.groupBy("service").agg(F.max("last_seen").alias("last_seen")).withColumn("silent", silent).persist()

        found = returned.drop("back_at").unionByName(services.where("silent").drop("silent"))
        new = found.join(known.where("silent"), ["service", "last_seen"], "left_anti")
        new.write.mode("overwrite").parquet(f"{self.path}/alerts/batch={batch_id}")
        returned.write.mode("overwrite").parquet(f"{self.path}/returns/batch={batch_id}")
        self.state.write("services", batch_id, services)
        for frame in (services, returned, events):
            frame.unpersist()

    def alerts(self) -> DataFrame:
        return self.spark.read.schema(ALERTS).parquet(f"{self.path}/alerts/batch=*")

    def results(self) -> DataFrame:
        """Every silence so far; ``back_at`` is null while it lasts."""
        returns = self.spark.read.schema(RETURNS).parquet(f"{self.path}/returns/batch=*")
        return self.alerts().join(returns, ["service", "last_seen"], "left").select(
            "service", F.timestamp_millis("last_seen").alias("last_seen"), F.timestamp_millis("back_at").alias("back_at"))
