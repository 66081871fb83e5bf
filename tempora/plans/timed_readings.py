"""Event-time jobs over timed integer readings.

The ``timed_values`` table holds readings ``(seq, event_ms, channel, value)``
in arrival order ``seq``; rows sharing a ``seq`` are redelivered copies.
Jobs here assign tumbling windows, trace the zero-delay (ascending)
watermark, drop rows whose window has closed, count rows per window, publish
early window results, compute count-window maxima and run a user fold.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.functions.time import interval_ms
from tempora.operators import count_windows
from tempora.operators.count_windows import count_window_max
from tempora.operators.firing import FIRING_COLUMNS, window_firings
from tempora.operators.ordering import ArrivalRanges, dedup_in_ranges
from tempora.operators.user_functions import UserAggregate, window_aggregate
from tempora.operators.watermark import is_on_time, with_replay_watermark
from tempora.session import prepare

READING_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("event_ms", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("value", T.IntegerType()),
])


def load_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare(spark).read.schema(READING_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/timed_values.parquet")


def ranged_readings(readings: DataFrame, ranges: ArrivalRanges | None = None
                    ) -> tuple[DataFrame, ArrivalRanges]:
    """One row per seq, split into arrival ranges of ``seq``."""
    ranges = ranges or ArrivalRanges.plan(readings, F.col("seq"))
    return dedup_in_ranges(ranges.assign(readings, F.col("seq")), ranges=ranges), ranges


def _max_summary(readings: DataFrame, ranges: ArrivalRanges, time_col: str = "time_ms") -> DataFrame:
    """Range and event time of every row, copies included: enough for per-range maxima."""
    return ranges.assign(readings.select("seq", F.col("event_ms").alias(time_col)), F.col("seq"))


def accepted_readings(readings: DataFrame, size_ms: int) -> tuple[DataFrame, ArrivalRanges]:
    """Readings with their ascending watermark, window start and acceptance flag."""
    rows, ranges = ranged_readings(readings)
    marked = with_replay_watermark(rows.withColumn("time_ms", F.col("event_ms")), "time_ms",
                                   ["seq"], 0, ranges, ascending=True,
                                   summary_source=_max_summary(readings, ranges))
    start = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(size_ms))
    framed = marked.withColumn("window_start", start)
    return framed.withColumn("accepted", is_on_time(F.col("window_start"), size_ms,
                                                    F.col("watermark_ms"))), ranges


# ----------------------------------------------------------------- queries


def ascending_watermark_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with its zero-delay watermark and whether it is behind it."""
    readings = load_readings(spark, tables_dir)
    rows, ranges = ranged_readings(readings)
    marked = with_replay_watermark(rows, "event_ms", ["seq"], 0, ranges, ascending=True,
                                   summary_source=_max_summary(readings, ranges, "event_ms"))
    behind = F.coalesce(F.col("event_ms") <= F.col("watermark_ms"), F.lit(False))
    return marked.select("seq", "event_ms", "watermark_ms", behind.alias("out_of_order"))


def tumbling_window_assign(spark: SparkSession, tables_dir: str, size_ms: int = 10_000) -> DataFrame:
    """Each distinct reading with its epoch-aligned half-open window ``[start, end)``."""
    rows = load_readings(spark, tables_dir).select("seq", "event_ms").distinct()
    start = F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(size_ms))
    return rows.select("seq", "event_ms", start.alias("window_start"),
                       (start + F.lit(size_ms)).alias("window_end"))


def late_row_drop(spark: SparkSession, tables_dir: str, size: str = "10 seconds") -> DataFrame:
    """Readings whose window is still open under the zero-delay watermark."""
    framed, _ = accepted_readings(load_readings(spark, tables_dir), interval_ms(size))
    return framed.where("accepted").select("seq", "event_ms", "value", "window_start")


def window_row_count(spark: SparkSession, tables_dir: str, size: str = "10 seconds") -> DataFrame:
    """Accepted rows per global tumbling window."""
    framed, _ = accepted_readings(load_readings(spark, tables_dir), interval_ms(size))
    return framed.where("accepted").groupBy("window_start").agg(F.count(F.lit(1)).alias("count"))


def _keyed_window(spark: SparkSession, tables_dir: str, size: str, agg) -> DataFrame:
    framed, _ = accepted_readings(load_readings(spark, tables_dir), interval_ms(size))
    return (framed.where("accepted").groupBy("channel", "window_start")
            .agg(agg, F.min("seq").alias("first_seq"),
                 F.min_by("event_ms", F.col("seq")).alias("first_event_ms")))


def keyed_window_max(spark: SparkSession, tables_dir: str, size: str = "2 seconds") -> DataFrame:
    """Greatest reading per channel and window, with the window's first row fields."""
    return _keyed_window(spark, tables_dir, size, F.max("value").alias("max_value")).select(
        "channel", "window_start", "max_value", "first_seq", "first_event_ms")


def keyed_window_sum(spark: SparkSession, tables_dir: str, size: str = "2 seconds") -> DataFrame:
    """Sum of readings per channel and window (64-bit), with the window's first row fields."""
    return _keyed_window(spark, tables_dir, size,
                         F.sum(F.col("value").cast("bigint")).alias("sum_value")).select(
        "channel", "window_start", "sum_value", "first_seq", "first_event_ms")


def early_firings(spark: SparkSession, tables_dir: str, size: str = "10 seconds",
                  interval: str | None = "7 seconds", max_count: int | None = 3) -> DataFrame:
    """Running row count per window, fired every ``max_count`` rows, every ``interval`` and at close."""
    size_ms = interval_ms(size)
    framed, ranges = accepted_readings(load_readings(spark, tables_dir), size_ms)
    fired = window_firings(framed.where("accepted"), size_ms, ranges=ranges, order=["seq"],
                           fire_col="seq", interval_ms=interval_ms(interval) if interval else None,
                           max_count=max_count)
    return fired.select(*FIRING_COLUMNS)


def early_firing_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return early_firings(spark, tables_dir, "10 seconds", "7 seconds", 3)


def fire_on_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    return early_firings(spark, tables_dir, "10 seconds", None, None)


def fire_on_count(spark: SparkSession, tables_dir: str, count: int = 3) -> DataFrame:
    return early_firings(spark, tables_dir, "10 seconds", None, count)


def fire_on_interval(spark: SparkSession, tables_dir: str, interval: str = "7 seconds") -> DataFrame:
    return early_firings(spark, tables_dir, "10 seconds", interval, None)


def _valued(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ArrivalRanges]:
    rows, ranges = ranged_readings(load_readings(spark, tables_dir))
    return rows.where(F.col("value").isNotNull()), ranges


def count_window_max_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Greatest reading of each complete run of ``n`` rows in arrival order."""
    rows, ranges = _valued(spark, tables_dir)
    return count_window_max(rows, "value", "seq", n, ranges)


def modulo_key(value: str = "value", divisor: int = 2) -> F.Column:
    """``value % divisor`` with the sign of the dividend (-1, 0 or 1 for 2)."""
    return (F.col(value) % F.lit(divisor)).cast("int")


def keyed_count_window_max(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Greatest reading of each complete run of ``n`` rows of one key (value mod 2)."""
    rows, ranges = _valued(spark, tables_dir)
    return count_window_max(rows.withColumn("key", modulo_key()), "value", "seq", n, ranges,
                            keys=["key"])


def two_level_count_window_max(spark: SparkSession, tables_dir: str, n: int = 10,
                               m: int = 10) -> DataFrame:
    """Keyed ``n``-row maxima, then a global count window of ``m`` of those results."""
    rows, ranges = _valued(spark, tables_dir)
    keyed = count_window_max(rows.withColumn("key", modulo_key()), "value", "seq", n, ranges,
                             keys=["key"])
    return count_windows.two_level_count_window_max(keyed, m, ranges)


# ------------------------------------------------------------ user fold

MOMENTS_ACC = T.StructType([
    T.StructField("n", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("m2", T.DoubleType()),
])
MOMENTS_OUT = T.StructType([
    T.StructField("readings", T.LongType()),
    T.StructField("mean_value", T.DoubleType()),
    T.StructField("stddev_value", T.DoubleType()),
])


def _moments_create() -> dict:
    return {"n": 0, "mean": 0.0, "m2": 0.0}


def _moments_add(rows) -> pd.DataFrame:
    """Count, mean and sum of squared deviations of the non-null values of each group."""
    values = rows["value"]
    n = values.count()
    mean = values.mean()
    m2 = values.var(ddof=0) * n
    return pd.DataFrame({"n": n.astype("int64"), "mean": mean.fillna(0.0),
                         "m2": m2.fillna(0.0)})


def _moments_merge(accs) -> pd.DataFrame:
    """Pairwise-exact merge of partial moments (Chan et al.), for any number of parts."""
    frame = accs.obj.assign(_nm=accs.obj["n"] * accs.obj["mean"])
    keys = accs.keys
    sums = frame.groupby(keys, dropna=False, sort=False).agg(n=("n", "sum"), nm=("_nm", "sum"),
                                                            m2=("m2", "sum"))
    mean = (sums["nm"] / sums["n"].where(sums["n"] > 0)).fillna(0.0)
    frame = frame.join(mean.rename("_mean_all"), on=keys)
    spread = frame["n"] * (frame["mean"] - frame["_mean_all"]) ** 2
    extra = spread.groupby([frame[k] for k in keys], dropna=False, sort=False).sum()
    return pd.DataFrame({"n": sums["n"].astype("int64"), "mean": mean,
                         "m2": sums["m2"] + extra.reindex(sums.index).fillna(0.0)})


def _moments_result(accs: pd.DataFrame) -> pd.DataFrame:
    known = accs["n"] > 0
    return pd.DataFrame({
        "readings": accs["n"].astype("int64"),
        "mean_value": accs["mean"].where(known),
        "stddev_value": (accs["m2"] / accs["n"].where(known)).pow(0.5),
    })


READING_MOMENTS = UserAggregate(_moments_create, _moments_add, _moments_merge, _moments_result,
                                MOMENTS_ACC, MOMENTS_OUT)


def window_moments(spark: SparkSession, tables_dir: str, size: str = "10 seconds") -> DataFrame:
    """Per channel and accepted window: reading count, mean and population standard deviation,
    folded by a user aggregate with create, add, merge and result steps."""
    framed, _ = accepted_readings(load_readings(spark, tables_dir), interval_ms(size))
    rows = framed.where("accepted").select("channel", "window_start", "seq", "value")
    return window_aggregate(rows, ["channel", "window_start"], READING_MOMENTS)
