"""Each job against its checking SQL, on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest
from frames import diff, duck_for, duck_rows, spark_rows

from tempora.plans import (index_exports, index_exports_sql, log_monitoring, log_monitoring_sql,
                           log_user_functions, log_user_functions_sql, payloads, payloads_sql,
                           profile_tables, profile_tables_sql, stream_replays, timed_readings, timed_readings_sql,
                           topic_monitoring, topic_monitoring_sql)

lm, lms = log_monitoring, log_monitoring_sql
tr, trs = timed_readings, timed_readings_sql
tm, tms = topic_monitoring, topic_monitoring_sql

CASES = [
    (lm.kafka_record_decode, lms.KAFKA_RECORD_DECODE_SQL),
    (lm.redelivery_dedup, lms.REDELIVERY_DEDUP_SQL),
    (lm.committed_offsets, lms.COMMITTED_OFFSETS_SQL),
    (lm.log_line_filter, lms.LOG_LINE_FILTER_SQL),
    (lm.log_parse_quarantine, lms.LOG_PARSE_QUARANTINE_SQL),
    (lm.event_type_fan_out, lms.EVENT_TYPE_FAN_OUT_SQL),
    (lm.bounded_watermark_trace, lms.BOUNDED_WATERMARK_TRACE_SQL),
    (lm.error_count_window, lms.ERROR_COUNT_WINDOW_SQL),
    (lm.error_alert, lms.ERROR_ALERT_SQL),
    (lm.late_row_report, lms.LATE_ROW_REPORT_SQL),
    (lm.service_error_windows, lms.SERVICE_ERROR_WINDOWS_SQL),
    (lm.service_error_alert, lms.SERVICE_ERROR_ALERT_SQL),
    (lm.event_type_window_counts, lms.EVENT_TYPE_WINDOW_COUNTS_SQL),
    (lm.error_window_lateness, lms.ERROR_WINDOW_LATENESS_SQL),
    (lm.daily_error_early_results, lms.DAILY_ERROR_EARLY_RESULTS_SQL),
    (lm.error_metric_index_job, lms.ERROR_METRIC_INDEX_SQL),
    (lm.metric_doc_upsert, lms.METRIC_DOC_UPSERT_SQL),
    (lm.log_monitor_job, lms.LOG_MONITOR_SQL),
    (lm.error_message_patterns, lms.ERROR_MESSAGE_PATTERNS_SQL),
    (tm.multi_topic_log_monitor, tms.MULTI_TOPIC_ERRORS_SQL),
    (stream_replays.silent_service_stream, tms.SILENT_SERVICES_SQL),
    (tm.error_incidents, tms.ERROR_INCIDENTS_SQL),
    (tm.watermark_delay_report, tms.WATERMARK_DELAY_REPORT_SQL),
    (tm.access_status_windows, tms.ACCESS_STATUS_WINDOWS_SQL),
    (stream_replays.log_monitor_job, lms.LOG_MONITOR_SQL),
    (stream_replays.error_window_lateness_stream, tms.WINDOW_CORRECTIONS_SQL),
    (stream_replays.late_row_report_stream, tms.LATE_ROWS_SQL),
    (stream_replays.alert_evidence_stream, tms.ALERT_EVIDENCE_SQL),
    (stream_replays.monitor_stream_lag, tms.ARRIVAL_LAG_SQL),
    (log_user_functions.row_function, log_user_functions_sql.ACCESS_REQUESTS_SQL),
    (log_user_functions.window_apply, log_user_functions_sql.SERVICE_WINDOW_SUMMARY_SQL),
    (tr.ascending_watermark_trace, trs.ASCENDING_WATERMARK_TRACE_SQL),
    (tr.tumbling_window_assign, trs.TUMBLING_WINDOW_ASSIGN_SQL),
    (tr.late_row_drop, trs.LATE_ROW_DROP_SQL),
    (tr.window_row_count, trs.WINDOW_ROW_COUNT_SQL),
    (tr.keyed_window_max, trs.KEYED_WINDOW_MAX_SQL),
    (tr.keyed_window_sum, trs.KEYED_WINDOW_SUM_SQL),
    (tr.early_firing_window_job, trs.EARLY_FIRING_WINDOW_SQL),
    (tr.fire_on_close, trs.FIRE_ON_CLOSE_SQL),
    (tr.fire_on_count, trs.FIRE_ON_COUNT_SQL),
    (tr.fire_on_interval, trs.FIRE_ON_INTERVAL_SQL),
    (tr.count_window_max_job, trs.COUNT_WINDOW_MAX_SQL),
    (tr.keyed_count_window_max, trs.KEYED_COUNT_WINDOW_MAX_SQL),
    (tr.two_level_count_window_max, trs.TWO_LEVEL_COUNT_WINDOW_MAX_SQL),
    (tr.window_moments, trs.WINDOW_MOMENTS_SQL),
    (payloads.payload_pair_parse, payloads_sql.PAYLOAD_PAIR_PARSE_SQL),
    (payloads.payload_parse_quarantine, payloads_sql.PAYLOAD_PARSE_QUARANTINE_SQL),
    (payloads.payload_window_job, payloads_sql.PAYLOAD_WINDOW_SQL),
    (payloads.line_field_explode, payloads_sql.LINE_FIELD_EXPLODE_SQL),
    (profile_tables.table_sql_job, profile_tables_sql.TABLE_SQL_JOB_SQL),
    (profile_tables.projected_scan_job, profile_tables_sql.PROJECTED_SCAN_SQL),
    (profile_tables.scan_record_count, profile_tables_sql.SCAN_RECORD_COUNT_SQL),
    (profile_tables.sql_select, profile_tables_sql.COHORT_SUMMARY_SQL),
    (index_exports.index_mapping_schema, index_exports_sql.INDEX_MAPPING_SCHEMA_SQL),
    (index_exports.index_export_validation, index_exports_sql.INDEX_EXPORT_VALIDATION_SQL),
    (index_exports.index_export_scan, index_exports_sql.INDEX_EXPORT_SCAN_SQL),
    (index_exports.export_field_audit, index_exports_sql.EXPORT_FIELD_AUDIT_SQL),
    (index_exports.index_export_sql_job, index_exports_sql.INDEX_EXPORT_SQL_JOB_SQL),
]


def _check(spark, folder, job, sql):
    cols, got = spark_rows(job(spark, folder))
    want = duck_rows(duck_for(folder), sql, cols)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sf001(spark, sf001, job, sql):
    _check(spark, sf001, job, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    _check(spark, odd, job, sql)


def test_log_event_parse_without_ids(spark, sf001):
    events = lm.log_event_parse(spark, sf001)
    cols, got = spark_rows(events.drop("uuid"))
    want = duck_rows(duck_for(sf001), lms.LOG_EVENT_PARSE_SQL, cols)
    assert got == want, diff(got, want)
    assert events.select("uuid").distinct().count() == events.count()


def test_log_text_export_with_ids_masked(spark, sf001, scratch):
    from pyspark.sql import functions as F

    lines = lm.log_text_export(spark, sf001, target=f"{scratch}/text-export-sf001")
    masked = lines.select(F.regexp_replace("line", r"^\[[0-9a-f-]{36}\]", "[?]").alias("line"))
    cols, got = spark_rows(masked)
    want = duck_rows(duck_for(sf001), lms.LOG_TEXT_EXPORT_SQL, cols)
    assert got == want, diff(got, want)
