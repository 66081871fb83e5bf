"""Early window results on a stream, equal to the replay form however batches fall.

Each micro-batch continues from small carried tables:

* ``clock``: the greatest event time and the greatest arrival ``seq`` seen
  (rows at or below it are replays and are skipped);
* ``windows``: per open window, its accepted rows so far, the time of its
  first row, that row's first tick index and the next tick to publish;
* ``ticks``: per open window, how many accepted rows are first counted at
  each tick index (a row counts from tick ``floor(watermark / interval) + 1``).

A batch numbers its accepted rows per window (count firings), adds them to
the tick histogram, and publishes every tick the new watermark has passed
and every window it has closed.  A tick's value is final once the watermark
passes it, because later rows have a later watermark.  The carried tables
have a row per open window (and per tick index of one), never per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tempora.operators.firing import COUNT, FINAL, FIRING_COLUMNS, INTERVAL
from tempora.operators.ordering import ArrivalRanges, ordinal
from tempora.operators.watermark import is_on_time, with_replay_watermark
from tempora.streaming.state import BatchState

CLOCK = T.StructType([T.StructField("max_time_ms", T.LongType()),
                      T.StructField("seen_last", T.LongType())])
WINDOWS = T.StructType([T.StructField("window_start", T.LongType()),
                        T.StructField("n", T.LongType()),
                        T.StructField("t1", T.LongType()),
                        T.StructField("j_first", T.LongType()),
                        T.StructField("next_j", T.LongType())])
TICKS = T.StructType([T.StructField("window_start", T.LongType()),
                      T.StructField("j", T.LongType()),
                      T.StructField("cnt", T.LongType())])


def _floor_div(x, d: int):
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("bigint")


class EarlyFiring:
    """Count, interval and final firings of tumbling windows over a ``(seq, event_ms)`` stream."""

    def __init__(self, spark: SparkSession, output_path: str, state_root: str,
                 size_ms: int = 10_000, interval_ms: int | None = 7000,
                 max_count: int | None = 3):
        self.spark = spark
        self.output_path = output_path.rstrip("/")
        self.state = BatchState(spark, state_root)
        self.size_ms = size_ms
        self.interval_ms = interval_ms
        self.max_count = max_count

    # ----------------------------------------------------------- helpers

    def _last_j(self):
        return _floor_div(F.col("window_start") + F.lit(self.size_ms - 2), self.interval_ms)

    def _tick_values(self, due: DataFrame, ticks: DataFrame) -> DataFrame:
        """Value of each due tick ``(window_start, j, j_first)``: rows first counted at or before it."""
        tick_rows = due.select("window_start", "j", "j_first", F.lit(1).alias("_kind"),
                               F.lit(0).cast("bigint").alias("cnt"))
        counts = ticks.select("window_start", "j", F.lit(None).cast("bigint").alias("j_first"),
                              F.lit(0).alias("_kind"), "cnt")
        w = (Window.partitionBy("window_start").orderBy("j", "_kind")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        both = tick_rows.unionByName(counts).withColumn("_cum", F.sum("cnt").over(w))
        value = F.col("_cum") + F.when(F.col("j_first") > F.col("j"), 1).otherwise(0)
        return (both.where(F.col("_kind") == 1)
                .select("window_start", F.lit(INTERVAL).alias("reason"),
                        (F.col("j") * F.lit(self.interval_ms)).alias("fire_at"),
                        value.cast("bigint").alias("value")))

    def _publish(self, windows: DataFrame, ticks: DataFrame, watermark_ms: int | None,
                 close_all: bool) -> tuple[DataFrame, DataFrame]:
        """Firings due at ``watermark_ms`` and the windows that stay open."""
        end_last = F.col("window_start") + F.lit(self.size_ms - 1)
        closed = F.lit(True) if close_all else (
            F.lit(False) if watermark_ms is None else end_last <= F.lit(watermark_ms))
        parts = [windows.where(closed).select(
            "window_start", F.lit(FINAL).alias("reason"), end_last.alias("fire_at"),
            F.col("n").alias("value"))]
        if self.interval_ms:
            upto = self._last_j() if close_all or watermark_ms is None else F.least(
                self._last_j(), _floor_div(F.lit(watermark_ms), self.interval_ms))
            if watermark_ms is None and not close_all:
                upto = F.col("next_j") - 1
            due = (windows.where(F.col("next_j") <= upto)
                   .select("window_start", "j_first",
                           F.explode(F.sequence(F.col("next_j"), upto)).alias("j")))
            parts.append(self._tick_values(due, ticks))
            windows = windows.withColumn("next_j", F.greatest(F.col("next_j"), upto + 1))
        fired = parts[0]
        for p in parts[1:]:
            fired = fired.unionByName(p)
        return fired, windows.where(~closed)

    # ------------------------------------------------------------- batch

    def process(self, batch: DataFrame, batch_id: int) -> None:
        clock_rows = self.state.read("clock", batch_id, CLOCK).collect()
        prior_max = clock_rows[0]["max_time_ms"] if clock_rows else None
        seen_last = clock_rows[0]["seen_last"] if clock_rows else None
        windows = self.state.read("windows", batch_id, WINDOWS)
        ticks = self.state.read("ticks", batch_id, TICKS)

        rows = batch.select("seq", "event_ms").distinct()
        if seen_last is not None:
            rows = rows.where(F.col("seq") > F.lit(seen_last))
        fresh = rows.persist()
        try:
            stats = fresh.agg(F.max("event_ms"), F.max("seq")).first()
            known = [v for v in (prior_max, stats[0]) if v is not None]
            new_max = max(known) if known else None
            new_seen = max(v for v in (seen_last, stats[1], -1) if v is not None)

            ranges = ArrivalRanges.plan(fresh, F.col("seq"))
            marked = with_replay_watermark(
                ranges.assign(fresh.withColumn("time_ms", F.col("event_ms")), F.col("seq")),
                "time_ms", ["seq"], 0, ranges, ascending=True, prior_max_ms=prior_max)
            start = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(self.size_ms))
            accepted = (marked.withColumn("window_start", start)
                        .where(is_on_time(F.col("window_start"), self.size_ms,
                                          F.col("watermark_ms"))))
            interval = self.interval_ms or self.size_ms
            floor_start = _floor_div(F.col("window_start"), interval)
            j_row = F.when(F.col("watermark_ms").isNull(), floor_start).otherwise(
                F.greatest(_floor_div(F.col("watermark_ms"), interval) + 1, floor_start))
            accepted = accepted.withColumn("j", j_row).persist()

            fired = []
            if self.max_count:
                numbered = ordinal(accepted, ["seq"], "_pos", keys=["window_start"], ranges=ranges)
                numbered = numbered.join(windows.select("window_start", F.col("n").alias("_base")),
                                         "window_start", "left")
                n = F.coalesce(F.col("_base"), F.lit(0)) + F.col("_pos") + 1
                fired.append(numbered.where(n % self.max_count == 0).select(
                    "window_start", F.lit(COUNT).alias("reason"), F.col("seq").alias("fire_at"),
                    n.cast("bigint").alias("value")))

            order_key = F.col("seq")
            firsts = accepted.groupBy("window_start").agg(
                F.count(F.lit(1)).alias("n_new"), F.min_by("event_ms", order_key).alias("t1_new"),
                F.min_by("j", order_key).alias("j_first_new"))
            merged = (windows.join(firsts, "window_start", "full")
                      .select("window_start",
                              (F.coalesce("n", F.lit(0)) + F.coalesce("n_new", F.lit(0))).alias("n"),
                              F.coalesce("t1", "t1_new").alias("t1"),
                              F.coalesce("j_first", "j_first_new").alias("j_first"),
                              F.coalesce("next_j", _floor_div(F.col("t1_new"), interval) + 1)
                              .alias("next_j"))
                      .persist())
            new_ticks = (ticks.unionByName(accepted.groupBy("window_start", "j")
                                           .agg(F.count(F.lit(1)).alias("cnt")))
                         .groupBy("window_start", "j").agg(F.sum("cnt").cast("bigint").alias("cnt"))
                         .persist())
            watermark = None if new_max is None else new_max - 1
            due, still_open = self._publish(merged, new_ticks, watermark, close_all=False)
            fired.append(due)
            out = fired[0]
            for p in fired[1:]:
                out = out.unionByName(p)
            out.select(*FIRING_COLUMNS).write.mode("overwrite").parquet(
                f"{self.output_path}/batch={batch_id}")
            self.state.write("windows", batch_id, still_open)
            self.state.write("ticks", batch_id, new_ticks.join(
                still_open.select("window_start"), "window_start", "left_semi"))
            self.state.write("clock", batch_id, self.spark.createDataFrame([(new_max, new_seen)], CLOCK))
            for df in (merged, new_ticks, accepted):
                df.unpersist()
        finally:
            fresh.unpersist()

    def close_all(self) -> None:
        """End of a finite input: publish every remaining tick and close every window."""
        version = self.state.latest_version("windows")
        if version is None:
            return
        windows = self.state.read("windows", version + 1, WINDOWS)
        ticks = self.state.read("ticks", version + 1, TICKS)
        fired, _ = self._publish(windows, ticks, None, close_all=True)
        fired.select(*FIRING_COLUMNS).write.mode("overwrite").parquet(
            f"{self.output_path}/batch=close-{version}")
        self.state.write("windows", version, self.spark.createDataFrame([], WINDOWS))

    def start(self, readings: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        writer = readings.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()

    def results(self) -> DataFrame:
        return self.spark.read.parquet(self.output_path).select(*FIRING_COLUMNS)
