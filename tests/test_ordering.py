"""The distributed arrival-order primitives against a brute-force model."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tempora.operators import ordering
from tempora.operators.ordering import COARSE_RANGES, ArrivalRanges, dedup_in_ranges, ordinal, running_max_before


def _frame(seed: int, n: int = 2000):
    rng = np.random.default_rng(seed)
    order = rng.permutation(n).astype("int64") * 3
    # A hot key holds about half of the rows; values may be negative.
    keys = rng.choice(["hot", "a", "b", "c"], size=n, p=[0.5, 0.2, 0.2, 0.1])
    values = rng.integers(-1000, 1000, n).astype("int64")
    return pd.DataFrame({"seq": order, "key": keys, "v": values})


@pytest.mark.parametrize("seed,buckets", [(1, 1), (2, 3), (3, 17), (4, 64)])
def test_running_max_and_ordinal(spark, seed, buckets):
    pdf = _frame(seed)
    df = spark.createDataFrame(pdf)
    ranges = ArrivalRanges.plan(df, F.col("seq"), buckets)
    ranged = ranges.assign(df, F.col("seq"))
    got = running_max_before(ranged, "v", ["seq"], "before", ranges=ranges)
    got = ordinal(got, ["seq"], "pos_key", keys=["key"], ranges=ranges)
    got = ordinal(got, ["seq"], "pos_all", ranges=ranges).toPandas().sort_values("seq")

    want = pdf.sort_values("seq").reset_index(drop=True)
    want["before"] = want["v"].cummax().shift(1)
    want["pos_key"] = want.groupby("key").cumcount()
    want["pos_all"] = np.arange(len(want))
    assert got["before"].astype("float").fillna(-1e18).tolist() == \
        want["before"].astype("float").fillna(-1e18).tolist()
    assert got["pos_key"].tolist() == want["pos_key"].tolist()
    assert got["pos_all"].tolist() == want["pos_all"].tolist()


def test_ranges_hold_copies_together(spark):
    pdf = _frame(5, 500)
    df = spark.createDataFrame(pd.concat([pdf, pdf.iloc[:100]]))
    ranges = ArrivalRanges.plan(df, F.col("seq"), 8)
    deduped = dedup_in_ranges(ranges.assign(df, F.col("seq")))
    assert deduped.count() == 500
    # Ranges are balanced: none holds more than a few times its share.
    sizes = [r["count"] for r in deduped.groupBy("_range").count().collect()]
    assert max(sizes) < 4 * 500 / 8


def test_more_rows_are_spread_over_more_tasks(spark, monkeypatch):
    """Partitions aren't merged into one per core once a core's share is too large for a task."""
    monkeypatch.setattr(ordering, "RANGE_ROWS", 100)
    df = spark.range(20_000).withColumnRenamed("id", "seq")
    ranges = ArrivalRanges.plan(df, F.col("seq"))
    deduped = ordering.dedup_in_ranges(ranges.assign(df, F.col("seq")), ranges=ranges)
    sizes = [r["count"] for r in deduped.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) <= 1000


def test_watermark_plan_has_no_single_partition_window_over_rows(spark):
    df = spark.createDataFrame(_frame(6))
    ranges = ArrivalRanges.plan(df, F.col("seq"), 8)
    out = running_max_before(ranges.assign(df, F.col("seq")), "v", ["seq"], "before", ranges=ranges)
    out.collect()
    lines = out._jdf.queryExecution().executedPlan().toString().splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    # Only the per-range summary, right after its aggregate, is gathered in one partition.
    assert singles
    for i in singles:
        child = next(line for line in lines[i + 1:] if line.strip(" :+-").strip())
        assert "HashAggregate" in child or "ShuffleQueryStage" in child, child


def test_many_ranges_stay_balanced(spark):
    df = spark.range(1_000_000).select((F.col("id") * 7).alias("seq"))
    ranges = ArrivalRanges.plan(df, F.col("seq"), 5000)
    ranged = ranges.assign(df, F.col("seq"))
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi")).orderBy("_range").collect()
    assert len(sizes) >= 4500 and max(r["n"] for r in sizes) <= 2 * 1_000_000 / 5000
    assert all(a["hi"] < b["lo"] for a, b in zip(sizes, sizes[1:]))
    assert sizes[-1]["_range"] < ranges.count


def test_bursts_stay_balanced(spark):
    # Bursts of 1,000 rows within a second, 11 days apart.
    df = spark.range(1_000_000).select((F.floor(F.col("id") / 1000) * 1_000_000_000 + F.col("id") % 1000).alias("at"))
    ranges = ArrivalRanges.plan(df, F.col("at"), 5000)
    sizes = [r["count"] for r in ranges.assign(df, F.col("at")).groupBy("_range").count().collect()]
    assert sum(sizes) == 1_000_000
    assert len(sizes) >= 4500 and max(sizes) <= 2 * 1_000_000 / 5000


@pytest.mark.parametrize("buckets", [700])
def test_split_ranges_keep_results(spark, buckets):
    pdf = _frame(7, 3000)
    df = spark.createDataFrame(pdf)
    ranges = ArrivalRanges.plan(df, F.col("seq"), buckets)
    assert ranges.count > COARSE_RANGES
    got = ordinal(ranges.assign(df, F.col("seq")), ["seq"], "pos", ranges=ranges).orderBy("seq")
    assert [r["pos"] for r in got.select("pos").collect()] == list(range(3000))
