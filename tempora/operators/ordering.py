"""Arrival-order primitives that stay distributed.

Event-time jobs need two things that depend on the global arrival order:
the greatest event time seen *before* each row (the watermark) and a row's
position within its key (count windows, firing counters).  A window ordered
over the whole table would run in one task, so both are computed by
splitting the order key into balanced ranges:

1. ``ArrivalRanges.plan`` finds at most ``COARSE_RANGES`` cut points with
   ``approxQuantile``.  If more ranges are needed, a sample of the order keys is sorted
   within each coarse range, and every ``KEYS_PER_RANGE``-th of them is a cut point too.
   So ranges follow the rows, also where they arrive in bursts.
2. Each row gets its range number by a JVM-side binary search.  Ranges are
   contiguous in arrival order, so copies of a record and ties land together.
3. A small per-range summary (greatest value, row count) is reduced with
   map-side partial aggregation, and a prefix over the ranges gives what lies
   before each range.  That table has one row per (key, range).
4. A window partitioned by (key, range) finishes the prefix inside a range.

A hot key is spread over many ranges, so no task holds more than about one
range of rows however the keys are skewed.  Exactness does not depend on the
cut points: any monotone split gives the same answer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BUCKET = "_range"

#: Rows of a range, and of a task that sorts ranges, about; a task takes some 400 bytes a row.
RANGE_ROWS = 500_000
COARSE_RANGES = 500
#: Sampled keys in a range.  Their number varies by about a tenth, and so does the size of ranges.
KEYS_PER_RANGE = 100
#: A range table of up to so many rows (a few dozen MB) is broadcast; a longer one is joined by a shuffle.
BROADCAST_RANGES = 1_000_000


def default_bucket_count(spark: SparkSession, rows: int) -> int:
    """Two ranges per shuffle partition, so hashing ranges onto partitions stays
    even, and at least one range per ``RANGE_ROWS`` rows, so a range fits one task's
    memory at any scale."""
    setting = str(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    by_partitions = 2 * (int(setting) if setting.isdigit() else 200)
    return max(1, by_partitions, -(-rows // RANGE_ROWS))


@dataclass(frozen=True)
class ArrivalRanges:
    """Balanced, contiguous ranges of an arrival-order key, given by the cut points between them.

    ``rows`` is the number of rows in all ranges, or 0 if it isn't known.
    """

    splits: tuple[float, ...]
    rows: int = 0

    @classmethod
    def plan(cls, df: DataFrame, key: Column, buckets: int | None = None,
             rel_error: float = 0.001) -> ArrivalRanges:
        """Find cut points of ``key`` (numeric, non-decreasing in arrival order).

        ``df`` should be a cheap, column-pruned scan: only ``key`` is read.
        Rows with an equal key share a range.
        """
        probe = df.select(key.cast("double").alias("_k")).where(F.col("_k").isNotNull())
        rows = 0 if buckets else probe.count()
        n = buckets or default_bucket_count(df.sparkSession, rows)
        if n <= 1:
            return cls((), rows)
        coarse = min(n, COARSE_RANGES)
        cuts = probe.approxQuantile("_k", [i / coarse for i in range(1, coarse)], rel_error)
        ranges = cls(tuple(sorted(set(cuts))), rows)
        return ranges if n <= COARSE_RANGES else ranges._refined(probe, n)

    def _refined(self, probe: DataFrame, n: int) -> ArrivalRanges:
        """Cut the ranges further, into about ``n`` in all."""
        rows = self.rows or probe.count()
        if not rows:
            return self
        share = min(1.0, n * KEYS_PER_RANGE / rows)
        sampled = self.assign(probe if share == 1 else probe.sample(share, seed=1), F.col("_k"))
        step = max(1, round(rows * share / n))
        place = F.row_number().over(Window.partitionBy(BUCKET).orderBy("_k"))
        found = (sampled.withColumn("_place", place).where(F.col("_place") % step == 0)
                 .select("_k").distinct().toPandas()["_k"])
        return ArrivalRanges(tuple(sorted({*self.splits, *found.tolist()})), rows)

    def assign(self, df: DataFrame, key: Column, name: str = BUCKET) -> DataFrame:
        """Add the range number of each row as an int column ``name``.  Null keys have a range of their own."""
        if not self.splits:
            return df.withColumn(name, F.lit(0))
        tmp = "_range_key"
        bucketizer = Bucketizer(splits=[float("-inf"), *self.splits, float("inf")],
                                inputCol=tmp, outputCol=name + "_d", handleInvalid="keep")
        keyed = bucketizer.transform(df.withColumn(tmp, key.cast("double")))
        return keyed.withColumn(name, F.col(name + "_d").cast("int")).drop(tmp, name + "_d")

    @property
    def count(self) -> int:
        return len(self.splits) + 1


def dedup_in_ranges(df: DataFrame, bucket: str = BUCKET, ranges: ArrivalRanges | None = None) -> DataFrame:
    """Drop identical rows with one shuffle that also serves later range windows.

    Spark merges the shuffle's partitions into about one per core.  If ``ranges`` has too many rows
    for that, the number of tasks follows the rows instead, so that a task's memory stays bounded.

    Copies share their order key and so their range; hashing by range puts
    them in one partition, and ``distinct`` then needs no further exchange.
    """
    tasks = -(-ranges.rows // RANGE_ROWS) if ranges else 0
    spread = df.repartition(tasks, bucket) if tasks > df.sparkSession.sparkContext.defaultParallelism else df.repartition(bucket)
    return spread.distinct()


def _prior_table(summary: DataFrame, keys: list[str], bucket: str, value: str, how: str,
                 out: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    agg = F.max(value) if how == "max" else F.sum(value)
    prior = agg.over(w)
    if how == "sum":
        prior = F.coalesce(prior, F.lit(0))
    return summary.select(*keys, bucket, prior.alias(out))


def _join_prior(df: DataFrame, prior: DataFrame, keys: list[str], bucket: str,
                ranges: ArrivalRanges | None) -> DataFrame:
    # Without keys the prior table has one row per range, so its size is known.
    if not keys and ranges is not None and ranges.count <= BROADCAST_RANGES:
        prior = F.broadcast(prior)
    return df.join(prior, [*keys, bucket], "left")


def running_max_before(df: DataFrame, value: str, order: list[Column | str], out: str,
                       keys: list[str] | None = None, bucket: str = BUCKET,
                       ranges: ArrivalRanges | None = None,
                       summary_source: DataFrame | None = None) -> DataFrame:
    """Greatest ``value`` over rows strictly earlier in ``order`` (within ``keys``).

    Null for the first row.  ``df`` must carry the range column ``bucket``.
    ``summary_source`` may give the same rows before copies were removed
    (copies do not change a maximum): the per-range maxima are then reduced
    map-side before any shuffle, instead of re-reading ``df``.
    """
    keys = list(keys or [])
    source = summary_source if summary_source is not None else df
    summary = source.groupBy(*keys, bucket).agg(F.max(value).alias("_bmax"))
    prior = _prior_table(summary, keys, bucket, "_bmax", "max", "_prior_max")
    w = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local_max", F.max(value).over(w))
    joined = _join_prior(local, prior, keys, bucket, ranges)
    return (joined.withColumn(out, F.greatest("_local_max", "_prior_max"))
            .drop("_local_max", "_prior_max"))


def ordinal(df: DataFrame, order: list[Column | str], out: str, keys: list[str] | None = None,
            bucket: str = BUCKET, ranges: ArrivalRanges | None = None) -> DataFrame:
    """0-based position of each row within ``keys`` in ``order``.

    Rows must be unique in ``order`` within a key for the numbering to be
    deterministic.
    """
    keys = list(keys or [])
    summary = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_bn"))
    prior = _prior_table(summary, keys, bucket, "_bn", "sum", "_before")
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    local = df.withColumn("_local_pos", F.row_number().over(w) - 1)
    joined = _join_prior(local, prior, keys, bucket, ranges)
    return (joined.withColumn(out, (F.col("_before") + F.col("_local_pos")).cast("bigint"))
            .drop("_before", "_local_pos"))
