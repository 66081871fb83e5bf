"""Reports over one topic, worked out by hand."""

from __future__ import annotations

import datetime as dt

from tables import timed_records, topic_table

from tempora.operators import islands
from tempora.plans import topic_monitoring as tm
from tempora.sinks import documents

START = dt.datetime(2026, 3, 2)


def _seconds(time: dt.datetime) -> int:
    return int((time - START).total_seconds())


def test_neighbouring_alert_windows_are_one_incident(spark):
    # Windows 0, 5 and 15 alert at two errors or more; window 10 has one error only.
    rows = [(0, 0, "error", "b"), (1, 1, "error", "b"), (5, 5, "ERROR", "a"), (6, 6, "error", "a"), (7, 7, "error", None),
            (10, 10, "error", "c"), (15, 15, "error", None), (16, 16, "error", None), (17, 17, " error", "c"), (18, 18, "info", "c")]
    got = tm.error_incidents(spark, topic_table(spark, timed_records(rows)), threshold=1).orderBy("start_time").collect()
    assert [(_seconds(r[0]), _seconds(r[1]), *r[2:]) for r in got] == [(0, 10, 2, 5, 3, "a"), (15, 20, 1, 2, 2, None)]


def test_an_incident_may_last_for_many_spans(spark, monkeypatch):
    monkeypatch.setattr(islands, "SPAN", 2)
    starts = [5, 10, 15, 20, 25, 30, 35, 45, 50, 100]
    windows = spark.createDataFrame([(s,) for s in starts], "start long").repartition(4)
    got = {r["start"]: r["island_start"] for r in islands.with_island_start(windows, "start", 5).collect()}
    assert got == {s: 5 if s < 40 else 45 if s < 60 else 100 for s in starts}


def test_delay_report_counts_what_each_delay_loses(spark):
    # After second 100, the rows of second 88 (window 85-90) and 60 (window 60-65) are 10 and 35 s too late.
    rows = [(100, 100, "info"), (101, 88, "error"), (102, 60, "error"), (103, 101, "error"), (104, 60, "info")]
    got = tm.watermark_delay_report(spark, topic_table(spark, timed_records(rows)), delays=(60, 0, 30, 11, 0))
    assert sorted(tuple(r) for r in got.collect()) == [(0, 3, 2, 2, 0.6), (11, 2, 1, 1, 0.4), (30, 2, 1, 1, 0.4), (60, 0, 0, 0, 0.0)]


def test_delay_report_of_an_empty_topic(spark):
    got = tm.watermark_delay_report(spark, topic_table(spark, []), delays=(5,))
    assert [tuple(r) for r in got.collect()] == [(5, 0, 0, 0, None)]


def test_only_request_lines_count(spark):
    good = ["GET / 200 5ms", "PUT /a 204 70ms node extra", "GET /b 503 999999999ms"]
    bad = ["get / 200 5ms", "GET  / 200 5ms", "GET / 5ms", "GET / 200 5 ms", "GET / 200 1.5ms", "GET / 600 5ms", "GET / 200 1234567890ms", "GET x 200 5ms"]
    rows = [(n, n, "access", None if n else "web", content) for n, content in enumerate(good + bad)]
    got = tm.access_status_windows(spark, topic_table(spark, timed_records(rows))).collect()
    assert sorted((r[0] or "", r[2], r[3], r[4]) for r in got) == [("", "2xx", 1, 70), ("", "5xx", 1, 999999999), ("web", "2xx", 1, 5)]


def test_a_fast_topic_makes_no_other_late(spark, tmp_path):
    # The audit clock runs 100 s ahead.  The last access row is behind both clocks.
    access = timed_records([(0, 0, "info"), (2, 2, "error"), (40, 40, "info"), (43, 3, "error")])
    audit = [(*r[:2], "audit_log", *r[3:]) for r in timed_records([(1, 101, "error"), (3, 103, "error"), (41, 141, "error")])]
    folder = topic_table(spark, [*access, *audit, access[1]])
    got = tm.multi_topic_log_monitor(spark, folder, threshold=1, folder=str(tmp_path))
    assert sorted((r[0], _seconds(r[1]), r[2]) for r in got.collect()) == [("access_log", 0, 1), ("audit_log", 100, 2), ("audit_log", 140, 1)]
    assert [r["count"] for r in spark.read.parquet(f"{tmp_path}/alerts").collect()] == [2]
    assert documents.read_documents(spark, f"{tmp_path}/detail", documents.DETAIL_INDEX).count() == 7
    alone = tm.multi_topic_log_monitor(spark, folder, topics=("access_log",)).collect()
    assert [(r[0], _seconds(r[1]), r[2]) for r in alone] == [("access_log", 0, 1)]
