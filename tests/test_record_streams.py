"""Exact record streams, worked out by hand; every batch is a new run that restarts the stream."""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd
import pytest
from tables import timed_records

from tempora.operators.log_lines import parse_events
from tempora.plans import log_monitoring
from tempora.sources.broker import LONG_PARTITION_SCHEMA, decode_records, read_record_stream
from tempora.streaming.corrections import CorrectedWindows
from tempora.streaming.record_stream import RecordStream, fresh
from tempora.streaming.silent_services import SilentServices
from tempora.streaming.stream_reports import ArrivalLag, LateRowTotals
from tempora.streaming.window_functions import WindowFunction

START = dt.datetime(2026, 3, 2)

#: Made-up events: arrival second, event second, type.  The offset of each is its place in the list.
EVENTS = timed_records([(1, 1, "error"), (2, 2, "error"), (20, 20, "info"), (21, 3, "error"), (22, 21, "error"), (23, 4, "error"),
                        (90, 90, "info"), (91, 1, "error")], START)


@pytest.fixture
def run(spark):
    """Run a stream, made anew for each batch.  Later batches deliver the events 1 and 3 a second time."""
    def each(make, batches=(EVENTS[:3], [EVENTS[3], EVENTS[1], EVENTS[4]], [EVENTS[5], EVENTS[3], *EVENTS[6:]])):
        folder = tempfile.mkdtemp(prefix="tempora-records-")
        for batch in batches:
            spark.createDataFrame(batch, LONG_PARTITION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
            stream = make(folder)
            stream.start(read_record_stream(spark, f"{folder}/in", schema=LONG_PARTITION_SCHEMA), f"{folder}/checkpoint",
                         {"availableNow": True}).awaitTermination()
            yield folder, stream
    return each


def _second(time: dt.datetime) -> int:
    return int((time - START).total_seconds())


def test_windows_are_corrected_in_grace_only(spark, run):
    *_, (folder, windows) = run(lambda folder: CorrectedWindows(spark, f"{folder}/metrics", f"{folder}/results", f"{folder}/state"))
    got = {(_second(r[0]), *r[1:]) for r in windows.results().collect()}
    # The last event is more than a minute behind the end of its window.
    assert got == {(0, "final", None, None, 2), (0, "late", 0, 3, 3), (0, "late", 0, 5, 4), (20, "final", None, None, 1)}
    assert windows.results().count() == 4
    stored = log_monitoring.stored_metrics(spark, f"{folder}/metrics").collect()
    assert {r["time"][-8:]: r["count"] for r in stored} == {"00:00:00": 4, "00:00:20": 1}


def test_late_rows_add_up_across_restarts(spark, run):
    totals = [[(_second(r[0]), *r[1:]) for r in stream.results().collect()]
              for _, stream in run(lambda folder: LateRowTotals(spark, f"{folder}/state", merge_every=2))]
    assert totals == [[], [(0, 1, 1, 7)], [(0, 3, 3, 79)]]


def test_each_arrival_interval_is_reported_once(spark, run):
    reports = []
    for _, lag in run(lambda folder: ArrivalLag(spark, f"{folder}/lag", f"{folder}/state")):
        reports.append({(_second(r[0]), r[1], r[2], _second(r[3]), r[4]) for r in lag.results().collect()})
    lag.close_all()
    lag.close_all()
    first, second, third = (0, 2, 0, -8, 10_000), (20, 6, 2, 11, 12_000), (90, 2, 1, 80, 11_000)
    assert reports == [{first}, {first}, {first, second}]
    assert sorted((_second(r[0]), r[1], r[2], _second(r[3]), r[4]) for r in lag.results().collect()) == [first, second, third]


def test_a_user_function_sees_each_closed_window_once(spark, run):
    def seen(bounds, rows):
        return pd.DataFrame([{"start": bounds["start"] // 1000 - 1772409600, "service": bounds["service"], "offsets": rows["record_offset"].tolist()}])

    *_, (_, windows) = run(lambda folder: WindowFunction(spark, seen, "start long, service string, offsets array<long>", f"{folder}/out",
                                                         f"{folder}/state", keys=["service"]))
    # The window from second 90 is still open.
    assert sorted(tuple(r) for r in windows.results().collect()) == [(0, "svc", [0, 1]), (20, "svc", [2, 4])]


def test_a_silent_service_alerts_once(spark, run):
    rows = timed_records([(0, 0, "info", "a"), (1, 1, "info", "b"), (45, 45, "info", "b"), (80, 80, "info", "b"), (81, 50, "info", "a"),
                          (82, 49, "info", "a"), (100, 100, "info", None)], START)
    found = []
    for _, silence in run(lambda folder: SilentServices(spark, folder, f"{folder}/state", gap_ms=30_000), (rows[:2], rows[2:3], rows[3:])):
        found.append({(r[0], _second(r[1]), r[2] and _second(r[2])) for r in silence.results().collect()})
    assert found == [set(), {("a", 0, None)}, {("a", 0, 50), ("a", 50, None)}]
    assert silence.alerts().count() == 2


def test_a_batch_is_parsed_once(spark):
    """Later steps read the stored time of a line; on long streams, parsing it for each of them takes most of the time."""
    plans = []

    class Times(RecordStream):
        def handle(self, records, clock, batch_id):
            times = parse_events(decode_records(fresh(records))).select("time")
            plans.append(times._jdf.queryExecution().executedPlan().toString())
            assert times.count() == 2

    made_up = timed_records([(0, 0, "info"), (1, 5, "error")])
    Times(spark, tempfile.mkdtemp(prefix="tempora-times-")).process(spark.createDataFrame(made_up, LONG_PARTITION_SCHEMA), 0)
    assert "record_value" not in plans[0].split("InMemoryRelation")[0]
