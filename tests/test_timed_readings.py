"""Early firing, count windows and payload windows on small hand-made inputs."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import types as T
from tables import payload_table, profiles_table, readings_table

from tempora.operators.user_functions import UserAggregate, window_aggregate
from tempora.plans import payloads, profile_tables
from tempora.plans import timed_readings as tr

# 101 readings one second apart, from time 0: the paced early-firing demo.
DEMO = [(i, i * 1000, "ch-0", i % 7) for i in range(101)]

EXPECTED_FIRINGS = {
    0: "3c 6c 9c 9i 10f", 70: "3c 6c 9c 9i 10f",
    10: "3c 6c 6i 9c 10f", 80: "3c 6c 6i 9c 10f",
    20: "3c 3i 6c 9c 10i 10f", 90: "3c 3i 6c 9c 10i 10f",
    30: "3c 6c 7i 9c 10f", 40: "3c 4i 6c 9c 10i 10f",
    50: "3c 6c 8i 9c 10f", 60: "3c 5i 6c 9c 10f", 100: "1i 1f",
}


def _firing_text(rows) -> dict[int, str]:
    order = {"count": 0, "interval": 0, "final": 1}
    per_window = defaultdict(list)
    for r in rows:
        per_window[r["window_start"] // 1000].append(r)
    out = {}
    for start, fired in per_window.items():
        fired.sort(key=lambda r: (order[r["reason"]], r["value"], r["reason"] != "count"))
        out[start] = " ".join(f"{r['value']}{r['reason'][0]}" for r in fired)
    return out


def test_early_firing_demo(spark):
    folder = readings_table(spark, DEMO)
    rows = tr.early_firing_window_job(spark, folder).collect()
    assert Counter(r["reason"] for r in rows) == {"count": 30, "interval": 14, "final": 11}
    assert _firing_text(rows) == {k * 1: v for k, v in EXPECTED_FIRINGS.items()}
    assert tr.fire_on_close(spark, folder).count() == 11
    assert tr.fire_on_count(spark, folder).count() == 41
    assert tr.fire_on_interval(spark, folder).count() == 25


def test_early_firing_ignores_copies(spark):
    folder = readings_table(spark, DEMO + DEMO[:20])
    assert tr.early_firing_window_job(spark, folder).count() == 55


@pytest.mark.parametrize("n_rows,expected", [(10_000, 1000), (25, 2)])
def test_count_window_max(spark, n_rows, expected):
    folder = readings_table(spark, [(i, 1_000_000 + i, "ch-0", i) for i in range(n_rows)])
    rows = sorted(tr.count_window_max_job(spark, folder).collect())
    assert len(rows) == expected
    assert [r["max_value"] for r in rows[:2]] == [9, 19]
    assert all(r["last_seq"] == r["max_value"] for r in rows)


def test_keyed_and_two_level_count_windows(spark):
    folder = readings_table(spark, [(i, 1_000_000 + i, "ch-0", i) for i in range(10_000)])
    keyed = tr.keyed_count_window_max(spark, folder).collect()
    by_key = defaultdict(list)
    for r in keyed:
        by_key[r["key"]].append(r["max_value"])
    assert sorted(by_key) == [0, 1]
    assert sorted(by_key[0])[:2] == [18, 38] and len(by_key[0]) == 500
    assert sorted(by_key[1])[:2] == [19, 39] and len(by_key[1]) == 500
    two = sorted(r["max_value"] for r in tr.two_level_count_window_max(spark, folder).collect())
    assert len(two) == 100 and two[:2] == [99, 199] and two[-1] == 9999


def test_count_windows_skip_nulls_and_keep_sign(spark):
    rows = [(i, 1000 + i, "ch-0", None if i % 5 == 0 else -i) for i in range(60)]
    folder = readings_table(spark, rows)
    keys = {r["key"] for r in tr.keyed_count_window_max(spark, folder).collect()}
    assert keys <= {-1, 0}
    assert tr.count_window_max_job(spark, folder).count() == 48 // 10


def test_payload_windows_count_utf16_units(spark):
    lines = [(1, "1000,ab"), (2, "1000,cde"), (3, "1500,x,ignored"), (4, "2000,a\U0001F600"),
             (5, " 12,x"), (6, "12.5,x"), (7, "-5,x"), (8, ""), (9, "77"), (10, "3000,")]
    folder = payload_table(spark, lines)
    got = sorted(tuple(r) for r in payloads.payload_window_job(spark, folder).collect())
    assert got == [(1000, 0, 5, 2), (1500, 0, 1, 1), (2000, 2000, 3, 1)]
    reasons = {r["seq"]: r["reason"] for r in payloads.payload_parse_quarantine(spark, folder).collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: None, 5: "number", 6: "number", 7: None,
                       8: "blank", 9: "fields", 10: "fields"}


def test_line_field_explode(spark):
    folder = payload_table(spark, [(1, "a,,b,,"), (2, ",,,"), (3, ""), (4, "x")])
    got = sorted(tuple(r) for r in payloads.line_field_explode(spark, folder).collect())
    assert got == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (4, 0, "x")]


def test_table_sql_job_and_scans(spark):
    folder = profiles_table(spark, [("2020", "Mira", 33)] * 3 + [(" tier-a ", None, -1)])
    rows = profile_tables.table_sql_job(spark, folder).collect()
    assert [tuple(r) for r in rows].count(("Mira", 33, "2020")) == 3
    assert rows[0].__fields__ == ["name", "age", "info"]
    assert profile_tables.scan_record_count(spark, folder).first()["records_consumed"] == 4
    projected = profile_tables.projected_scan_job(spark, folder)
    assert projected.columns == ["age", "name"]
    assert projected.count() == 4
    scan = projected._jdf.queryExecution().executedPlan().toString()
    assert "struct<name:string,age:bigint>" in scan or "struct<age:bigint,name:string>" in scan, scan
    assert "info" not in scan.split("ReadSchema")[1]
    assert profile_tables.projected_scan_job(spark, folder, ()).columns == ["info", "name", "age"]
    with pytest.raises(ValueError, match="height"):
        profile_tables.projected_scan_job(spark, folder, ("age", "height"))


def test_window_moments_match_numpy(spark):
    import numpy as np
    rows = [(i, 1_000_000 + i * 300, f"ch-{i % 3}", int(v)) for i, v in
            enumerate(np.random.default_rng(7).integers(-50, 50, 400))]
    folder = readings_table(spark, rows)
    got = {(r["channel"], r["window_start"]): r for r in tr.window_moments(spark, folder).collect()}
    groups = defaultdict(list)
    for _seq, ms, ch, v in rows:
        groups[(ch, ms - ms % 10_000)].append(v)
    assert set(got) == set(groups)
    for key, values in groups.items():
        assert got[key]["readings"] == len(values)
        assert got[key]["mean_value"] == pytest.approx(np.mean(values))
        assert got[key]["stddev_value"] == pytest.approx(np.std(values))


def test_user_aggregate_starts_from_create(spark):
    """A sum that starts at 100 counts the start once per group, however many tasks hold its rows."""
    total = UserAggregate(lambda: {"total": 100}, lambda rows: rows[["v"]].sum().rename(columns={"v": "total"}),
                          lambda accs: accs[["total"]].sum(), lambda accs: accs,
                          T.StructType([T.StructField("total", T.LongType())]), T.StructType([T.StructField("total", T.LongType())]))
    rows = spark.range(1000).selectExpr("id % 3 as k", "id as v").repartition(7)
    assert {r["k"]: r["total"] for r in window_aggregate(rows, ["k"], total).collect()} == {
        k: 100 + sum(range(k, 1000, 3)) for k in range(3)}
