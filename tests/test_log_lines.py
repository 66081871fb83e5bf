"""Log-line parsing, error windows and sinks on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from tables import records_table

from tempora.plans import log_monitoring as lm

T = "2020-04-23 15:03:11"

# Made-up lines in arrival order: six errors in one window, one on each edge of the next, a late one and other types.
SAMPLE = [
    *(f"2026-03-02 08:00:0{second},error,disk {second} is full" for second in (0, 1, 2, 3, 4, 4)),
    "2026-03-02 08:00:05,error,first second of a window",
    "2026-03-02 08:00:09,ERROR,last second of a window",
    "2026-03-02 08:00:10,info,no error",
    "2026-03-02 08:00:30,warn,moves the watermark to 08:00:20",
    "2026-03-02 08:00:12,error,too late for its window",
    "2026-03-02 08:00:21,error,behind the newest line but in time",
]


def test_error_windows_and_alerts(spark):
    folder = records_table(spark, SAMPLE, start=dt.datetime(2026, 3, 2, 8, 0, 40))
    got = sorted((r["time"], r["interval"], r["count"]) for r in lm.log_monitor_job(spark, folder).collect())
    assert got == [("2026-03-02 08:00:00", 5000, 6), ("2026-03-02 08:00:05", 5000, 2), ("2026-03-02 08:00:20", 5000, 1)]
    assert lm.error_alert(spark, folder).count() == lm.service_error_alert(spark, folder).count() == 1
    assert lm.log_detail_index_job(spark, folder).count() == 12
    # Five errors in a window are not more than five.
    fewer = records_table(spark, SAMPLE[1:], start=dt.datetime(2026, 3, 2, 8, 0, 40))
    assert lm.error_alert(spark, fewer).count() == lm.service_error_alert(spark, fewer).count() == 0


def test_monitor_job_reports_utc_and_checks_options(spark):
    folder = records_table(spark, ["2026-03-08 02:30:00,error,an hour that New York skips"])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r["time"] for r in lm.log_monitor_job(spark, folder).collect()] == ["2026-03-08 02:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    with pytest.raises(ValueError, match="on_error"):
        lm.log_monitor_job(spark, folder, on_error="ignore")


EDGE_LINES = [
    None,                      # tombstone
    "",                        # empty
    " \t ",                    # white space only
    f"{T},error",              # two fields
    f"{T},error,",             # trailing empty field does not count
    f"{T},error,a,b",          # four fields
    f"{T},error,a,,",          # trailing commas dropped: content 'a'
    f"{T},,a",                 # empty type
    f"{T},ERROR,a",            # counts as an error, type kept as written
    f"{T}, error,a",           # padded type: not an error
    "junk,error,a",            # three fields, bad time
    "2020-04-31 15:03:11,error,a",   # impossible date
    "2020-04-23T15:03:11,error,a",   # T separator
    "2020-04-23  15:03:11,error,a",  # two spaces
    f"{T},info,naïve façade 東京 🚀",  # Unicode content
]


def test_quarantine_reasons(spark):
    folder = records_table(spark, EDGE_LINES)
    reasons = {r["record_offset"]: r["reason"] for r in lm.log_parse_quarantine(spark, folder).collect()}
    assert [reasons[i] for i in range(len(EDGE_LINES))] == [
        "null", "blank", "blank", "fields", "fields", "fields", None, None, None, None,
        "time", "time", "time", "time", None]


def test_parsed_events_keep_fields_unchanged(spark):
    folder = records_table(spark, EDGE_LINES)
    events = {r["record_offset"]: r for r in lm.log_event_parse(spark, folder).collect()}
    assert sorted(events) == [6, 7, 8, 9, 14]
    assert events[6]["content"] == "a" and events[6]["type"] == "error"
    assert events[7]["type"] == ""
    assert events[8]["type"] == "ERROR"
    assert events[9]["type"] == " error"
    assert events[14]["content"] == "naïve façade 東京 🚀"
    assert events[6]["time"] == dt.datetime(2020, 4, 23, 15, 3, 11)
    assert len({e["uuid"] for e in events.values()}) == 5
    again = {r["record_offset"]: r["uuid"] for r in lm.log_event_parse(spark, folder).collect()}
    assert again == {k: v["uuid"] for k, v in events.items()}


def test_error_test_ignores_case_but_not_padding(spark):
    lines = [f"{T},error,a", f"{T},ERROR,b", f"{T},Error,c", f"{T}, error,d", f"{T},error ,e",
             f"{T},warn,f"]
    folder = records_table(spark, lines)
    [row] = lm.error_count_window(spark, folder).collect()
    assert row["count"] == 3


def test_line_filter_keeps_lines_unchanged(spark):
    folder = records_table(spark, EDGE_LINES)
    kept = {r["record_offset"]: r["value"] for r in lm.log_line_filter(spark, folder).collect()}
    assert sorted(kept) == [6, 7, 8, 9, 10, 11, 12, 13, 14]
    assert kept[6] == f"{T},error,a,,"


def test_copies_count_once(spark):
    folder = records_table(spark, [f"{T},error,a", f"{T},error,b"])
    records = spark.read.parquet(f"{folder}/log_records.parquet")
    doubled = records.unionByName(records)
    assert lm.error_window_counts(doubled).first()["count"] == 2
    dedup = lm.broker.distinct_records(doubled).collect()
    assert sorted(r["copies"] for r in dedup) == [2, 2]


def test_non_error_row_closes_window_and_late_rows_drop(spark):
    # Arrival order: an error at 100 s, an info row at 200 s that moves the
    # watermark to 190 s, then a late error at 101 s.
    base = dt.datetime(2026, 3, 2)
    lines = [f"{(base + dt.timedelta(seconds=s)):%Y-%m-%d %H:%M:%S},{t},x"
             for s, t in [(100, "error"), (200, "info"), (101, "error")]]
    folder = records_table(spark, lines, start=base + dt.timedelta(seconds=100))
    rows = lm.error_count_window(spark, folder).collect()
    assert [(r["window_start"], r["count"]) for r in rows] == [(base + dt.timedelta(seconds=100), 1)]
    late = lm.late_row_report(spark, folder).collect()
    assert [(r["late_rows"], r["late_errors"], r["max_lag_seconds"]) for r in late] == [(1, 1, 89)]
    trace = {r["record_offset"]: r["status"] for r in lm.bounded_watermark_trace(spark, folder).collect()}
    assert trace == {0: "on_time", 1: "on_time", 2: "late"}


def test_lateness_grace_and_upsert(spark):
    base = dt.datetime(2026, 3, 2)
    # error at 100 s (on time), info at 120 s closes [100, 105), error at 101 s
    # arrives in grace (watermark 110 s < 104.999 s + 60 s), error at 102 s too.
    seq = [(100, "error"), (120, "info"), (101, "error"), (102, "error"), (500, "info"), (103, "error")]
    lines = [f"{(base + dt.timedelta(seconds=s)):%Y-%m-%d %H:%M:%S},{t},x" for s, t in seq]
    folder = records_table(spark, lines, start=base + dt.timedelta(seconds=100))
    rows = sorted((r["reason"], r["record_offset"], r["count"])
                  for r in lm.error_window_lateness(spark, folder).collect())
    assert rows == [("final", None, 1), ("late", 2, 2), ("late", 3, 3)]
    [doc] = lm.metric_doc_upsert(spark, folder).collect()
    assert (doc["doc_id"], doc["count"]) == ("2026-03-02 00:01:40", 3)


def test_documents_are_idempotent(spark, scratch):
    folder = records_table(spark, SAMPLE)
    target = f"{scratch}/idempotent-index"
    first = lm.log_detail_index_job(spark, folder, target=target)
    assert first.count() == 12
    second = lm.log_detail_index_job(spark, folder, target=target)
    assert second.count() == 12
    doc = json.loads(second.first()["source"])
    assert sorted(doc) == ["content", "time", "type", "uuid"]
    assert doc["uuid"] == second.first()["doc_id"]


def test_text_export_overwrites(spark, scratch):
    folder = records_table(spark, SAMPLE[:3])
    target = f"{scratch}/text-export"
    lm.log_text_export(spark, folder, target=target)
    lines = [r["line"] for r in lm.log_text_export(spark, folder, target=target).collect()]
    assert len(lines) == 3
    assert all("] [2026-03-02 08:00:0" in line and ".0] [error] [disk " in line for line in lines)


def test_bad_time_fails_when_asked(spark):
    folder = records_table(spark, [f"{T},error,a", "2020-04-31 00:00:00,error,b"])
    records = lm.load_records(spark, folder)
    with pytest.raises(Exception, match="unparseable log time"):
        lm.parsed_events(records, on_error="fail").collect()


def test_fan_out_reads_input_once(spark):
    folder = records_table(spark, SAMPLE)
    out = lm.event_type_fan_out(spark, folder)
    assert out.groupBy("tag").count().orderBy("tag").collect()[0]["count"] == 12
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_service_windows_keep_null_key(spark):
    folder = records_table(spark, [f"{T},error,a"], key=None)
    [row] = lm.service_error_windows(spark, folder).collect()
    assert row["service"] is None and row["count"] == 1


def test_window_jobs_read_only_needed_columns(spark):
    folder = records_table(spark, SAMPLE)
    plan = lm.error_count_window(spark, folder)._jdf.queryExecution().executedPlan().toString()
    schemas = [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and all("record_key" not in s for s in schemas), schemas


def test_stored_metric_ids_are_window_starts(spark):
    folder = records_table(spark, SAMPLE)
    docs = lm.error_metric_index_job(spark, folder)
    assert docs.where(F.col("doc_id") != F.col("time")).count() == 0
    assert docs.count() == 3


def test_kafka_shaped_records_decode(spark):
    import datetime as _dt

    from tempora.sources import broker
    # Rows shaped like Spark's Kafka source output, made up for the test.
    kafka = spark.createDataFrame(
        [(b"edge-gateway", f"{T},error,a".encode(), "access_log", 3, 7, _dt.datetime(2020, 4, 23, 15, 3, 12), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestampType int")
    records = broker.kafka_records(kafka)
    assert records.columns == broker.RECORD_SCHEMA.fieldNames()
    [event] = lm.parsed_events(records).collect()
    assert (event["partition_id"], event["record_offset"], event["key"], event["type"]) == \
        (3, 7, "edge-gateway", "error")
