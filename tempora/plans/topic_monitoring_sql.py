"""Checking SQL (DuckDB dialect) for the reports over one topic's records."""

from tempora.plans.log_monitoring_sql import ERROR_WINDOW_LATENESS_SQL, LATE_ROW_REPORT_SQL, LOG_EVENTS_SQL

#: Parsed events of the topic ``access_log`` with watermark and 5 s window.
TOPIC_EVENTS_SQL = LOG_EVENTS_SQL.replace("FROM log_records", "FROM topic_records WHERE topic = 'access_log'")

ERROR_INCIDENTS_SQL = TOPIC_EVENTS_SQL + """
, keyed AS (
  SELECT ws, service, count(*) AS n FROM judged WHERE on_time AND is_error GROUP BY ALL
), alerts AS (
  SELECT ws, sum(n) AS n FROM keyed GROUP BY ws HAVING sum(n) > 5
), numbered AS (
  SELECT *, ws - 5000 * row_number() OVER (ORDER BY ws) AS island FROM alerts
), ranked AS (
  SELECT island, service, row_number() OVER (PARTITION BY island ORDER BY sum(k.n) DESC, encode(service)) AS place
  FROM numbered JOIN keyed k USING (ws) WHERE service IS NOT NULL GROUP BY island, service
)
SELECT epoch_ms(min(ws)::BIGINT) AS start_time, epoch_ms(max(ws)::BIGINT + 5000) AS end_time, count(*) AS windows,
       sum(n)::BIGINT AS errors, max(n)::BIGINT AS peak_count, any_value(r.service) AS top_service
FROM numbered LEFT JOIN (SELECT * FROM ranked WHERE place = 1) r USING (island) GROUP BY island
"""

WATERMARK_DELAY_REPORT_SQL = TOPIC_EVENTS_SQL + """
, delays AS (
  SELECT unnest([0, 5, 10, 30, 60, 600, 3600, 7200])::BIGINT AS d
), late AS (
  SELECT d, ws, is_error, coalesce(ws + 4999 <= wm + 10000 - d * 1000, false) AS is_late FROM judged, delays
), windows AS (
  SELECT d, ws, count(*) FILTER (is_late) AS late_rows, count(*) FILTER (is_late AND is_error) AS late_errors,
         count(*) FILTER (is_error) AS errors, count(*) AS all_rows
  FROM late GROUP BY d, ws
)
SELECT d AS delay_seconds, coalesce(sum(late_rows), 0)::BIGINT AS late_rows, coalesce(sum(late_errors), 0)::BIGINT AS late_errors,
       count(*) FILTER (errors > 0 AND errors = late_errors) AS lost_windows, sum(late_rows) / sum(all_rows) AS late_share
FROM delays LEFT JOIN windows USING (d) GROUP BY d
"""

ACCESS_STATUS_WINDOWS_SQL = TOPIC_EVENTS_SQL + r"""
, requests AS (
  SELECT service, time_ms - time_ms % 60000 AS start, wm, string_split(content, ' ') AS part FROM marked
)
SELECT service, epoch_ms(start) AS window_start, part[3][1] || 'xx' AS status_class, count(*) AS requests,
       max(replace(part[4], 'ms', '')::BIGINT) AS max_latency_ms
FROM requests
WHERE (wm IS NULL OR start + 59999 > wm) AND len(part) >= 4 AND regexp_full_match(part[1], '[A-Z]+') AND part[2][1] = '/'
  AND regexp_full_match(part[3], '[1-5][0-9]{2}') AND regexp_full_match(part[4], '[0-9]{1,9}ms')
GROUP BY ALL
"""

LATE_ROWS_SQL = TOPIC_EVENTS_SQL + LATE_ROW_REPORT_SQL.removeprefix(LOG_EVENTS_SQL)

#: A window's final result comes once the watermark of the whole input has reached its end.
WINDOW_CORRECTIONS_SQL = f"""
SELECT * FROM (
{TOPIC_EVENTS_SQL}
{ERROR_WINDOW_LATENESS_SQL.removeprefix(LOG_EVENTS_SQL)}
) WHERE reason = 'late' OR epoch_ms(window_start) + 4999 <= (
{TOPIC_EVENTS_SQL}
SELECT max(time_ms) - 10000 FROM judged)
"""

ARRIVAL_LAG_SQL = TOPIC_EVENTS_SQL + """
, delivered AS (
  SELECT epoch_ms(record_ts) - epoch_ms(record_ts) % 5000 AS start, count(*) AS records_read, max(epoch_us(record_ts)) // 1000 AS newest
  FROM topic_records WHERE topic = 'access_log' GROUP BY 1
), parsed_batches AS (
  SELECT epoch_ms(record_ts) - epoch_ms(record_ts) % 5000 AS start, count(*) FILTER (NOT on_time) AS late_rows, max(time_ms) AS time_ms
  FROM judged GROUP BY 1
), batches AS (
  SELECT start, records_read, coalesce(late_rows, 0) AS late_rows, newest, max(time_ms) OVER (ORDER BY start) - 10000 AS watermark
  FROM delivered LEFT JOIN parsed_batches USING (start)
)
SELECT epoch_ms(start) AS batch_start, records_read, late_rows, epoch_ms(watermark) AS watermark, newest - watermark AS lag_ms FROM batches
"""

ALERT_EVIDENCE_SQL = TOPIC_EVENTS_SQL + """
, errors AS (
  SELECT *, count(*) OVER (PARTITION BY ws) AS n,
         row_number() OVER (PARTITION BY ws ORDER BY record_ts, partition_id, record_offset) AS position
  FROM judged WHERE on_time AND is_error
)
SELECT epoch_ms(ws) AS window_start, position, partition_id, record_offset, service, content
FROM errors WHERE n > 5 AND ws + 4999 <= (SELECT max(time_ms) - 10000 FROM judged)
"""

MULTI_TOPIC_ERRORS_SQL = LOG_EVENTS_SQL.replace("FROM log_records", "FROM topic_records") + """
, clocks AS (
  SELECT *, max(time_ms) FILTER (topic = 'access_log') OVER earlier AS access, max(time_ms) FILTER (topic = 'audit_log') OVER earlier AS audit
  FROM judged WHERE topic IN ('access_log', 'audit_log')
  WINDOW earlier AS (ORDER BY record_ts, topic, partition_id, record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT topic, epoch_ms(ws) AS window_start, count(*) AS count
FROM clocks WHERE is_error AND (access IS NULL OR audit IS NULL OR ws + 4999 > least(access, audit) - 10000) GROUP BY ALL
"""

#: A service's last time holds until its next row with a later time; the watermark of the row before that one is the highest it meets.
SILENT_SERVICES_SQL = TOPIC_EVENTS_SQL + """
, placed AS (
  SELECT *, row_number() OVER arrival AS n, max(time_ms) OVER (arrival ROWS UNBOUNDED PRECEDING) - 10000 AS watermark
  FROM events WINDOW arrival AS (ORDER BY record_ts, partition_id, record_offset)
), seen AS (
  SELECT service, n, max(time_ms) OVER (PARTITION BY service ORDER BY n) AS last_seen FROM placed WHERE service IS NOT NULL
), spans AS (
  SELECT service, last_seen, min(n) AS first_n FROM seen GROUP BY ALL
), followed AS (
  SELECT *, lead(first_n) OVER later AS next_n, lead(last_seen) OVER later AS back_at
  FROM spans WINDOW later AS (PARTITION BY service ORDER BY first_n)
)
SELECT f.service, epoch_ms(last_seen) AS last_seen, epoch_ms(back_at) AS back_at
FROM followed f JOIN placed p ON p.n = coalesce(next_n - 1, (SELECT max(n) FROM placed))
WHERE p.watermark >= last_seen + 900000
"""
