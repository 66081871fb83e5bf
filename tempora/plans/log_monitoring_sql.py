"""Checking SQL (DuckDB dialect) for the log-monitoring jobs.

Each statement restates a job's result with whole-table window functions
over the ``log_records`` view.  They run single-node and serve as
independent checks of the distributed Spark plans in ``log_monitoring``.
"""

# Parsed, de-duplicated events with their bounded-delay watermark (10 s) and
# 5 s window start, all in epoch milliseconds.
LOG_EVENTS_SQL = r"""
WITH recs AS (
  SELECT DISTINCT topic, partition_id, record_offset, record_ts, record_key, record_value
  FROM log_records
), lines AS (
  SELECT topic, partition_id, record_offset, record_ts,
         decode(record_key) AS service, decode(record_value) AS line
  FROM recs
), split AS (
  SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS f
  FROM lines
  WHERE line IS NOT NULL AND regexp_matches(line, '\S')
), parsed AS (
  SELECT topic, partition_id, record_offset, record_ts, service, line,
         f[2] AS type, f[3] AS content,
         CASE WHEN regexp_full_match(f[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END AS time
  FROM split
  WHERE len(f) = 3
), events AS (
  SELECT *, epoch_ms(time) AS time_ms, lower(type) = 'error' AS is_error
  FROM parsed WHERE time IS NOT NULL
), marked AS (
  SELECT *,
         max(time_ms) OVER (ORDER BY record_ts, partition_id, record_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS wm,
         time_ms - (time_ms % 5000) AS ws
  FROM events
), judged AS (
  SELECT *, (wm IS NULL OR ws + 4999 > wm) AS on_time FROM marked
)
"""

ERROR_COUNT_WINDOW_SQL = LOG_EVENTS_SQL + """
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end, count(*)::BIGINT AS count
FROM judged WHERE on_time AND is_error GROUP BY ws
"""

LOG_MONITOR_SQL = LOG_EVENTS_SQL + """
SELECT strftime(epoch_ms(ws), '%Y-%m-%d %H:%M:%S') AS time, 5000::BIGINT AS interval,
       count(*)::BIGINT AS count
FROM judged WHERE on_time AND is_error GROUP BY ws
"""

ERROR_ALERT_SQL = LOG_EVENTS_SQL + """
SELECT strftime(epoch_ms(ws), '%Y-%m-%d %H:%M:%S') AS time, 5000::BIGINT AS interval,
       count(*)::BIGINT AS count
FROM judged WHERE on_time AND is_error GROUP BY ws HAVING count(*) > 5
"""

ERROR_METRIC_INDEX_SQL = LOG_EVENTS_SQL + """
SELECT strftime(epoch_ms(ws), '%Y-%m-%d %H:%M:%S') AS doc_id,
       strftime(epoch_ms(ws), '%Y-%m-%d %H:%M:%S') AS time, 5000::BIGINT AS interval,
       count(*)::BIGINT AS count
FROM judged WHERE on_time AND is_error GROUP BY ws
"""

SERVICE_ERROR_WINDOWS_SQL = LOG_EVENTS_SQL + """
SELECT service, epoch_ms(ws) AS window_start, count(*)::BIGINT AS count
FROM judged WHERE on_time AND is_error GROUP BY service, ws
"""

SERVICE_ERROR_ALERT_SQL = LOG_EVENTS_SQL + """
SELECT service, epoch_ms(ws) AS window_start, count(*)::BIGINT AS count
FROM judged WHERE on_time AND is_error GROUP BY service, ws HAVING count(*) > 5
"""

EVENT_TYPE_WINDOW_COUNTS_SQL = LOG_EVENTS_SQL + """
SELECT epoch_ms(ws) AS window_start, type, count(*)::BIGINT AS count
FROM judged WHERE on_time GROUP BY ws, type
"""

LATE_ROW_REPORT_SQL = LOG_EVENTS_SQL + """
SELECT epoch_ms(ws) AS window_start, count(*)::BIGINT AS late_rows,
       count(*) FILTER (WHERE is_error)::BIGINT AS late_errors,
       max((wm - time_ms) // 1000)::BIGINT AS max_lag_seconds
FROM judged WHERE NOT on_time GROUP BY ws
"""

BOUNDED_WATERMARK_TRACE_SQL = LOG_EVENTS_SQL + """
SELECT partition_id, record_offset, time AS event_time, epoch_ms(wm) AS watermark,
       CASE WHEN on_time THEN 'on_time' ELSE 'late' END AS status
FROM judged
"""

ERROR_WINDOW_LATENESS_SQL = LOG_EVENTS_SQL + """
, graded AS (
  SELECT *, CASE WHEN on_time THEN 'on_time'
                 WHEN wm < ws + 4999 + 60000 THEN 'grace' ELSE 'late' END AS status
  FROM judged WHERE is_error
), finals AS (
  SELECT ws, count(*) AS n FROM graded WHERE status = 'on_time' GROUP BY ws
)
SELECT epoch_ms(ws) AS window_start, 'final' AS reason, NULL::INTEGER AS partition_id,
       NULL::BIGINT AS record_offset, n::BIGINT AS count
FROM finals
UNION ALL
SELECT epoch_ms(g.ws), 'late', g.partition_id, g.record_offset,
       (coalesce(f.n, 0) + row_number() OVER (PARTITION BY g.ws
            ORDER BY g.record_ts, g.partition_id, g.record_offset))::BIGINT
FROM graded g LEFT JOIN finals f USING (ws)
WHERE g.status = 'grace'
"""

METRIC_DOC_UPSERT_SQL = LOG_EVENTS_SQL + """
SELECT strftime(epoch_ms(ws), '%Y-%m-%d %H:%M:%S') AS doc_id, 5000::BIGINT AS interval,
       count(*)::BIGINT AS count
FROM judged
WHERE is_error AND (on_time OR wm < ws + 4999 + 60000)
GROUP BY ws
"""

# Daily windows with hourly ticks: the watermark and acceptance are recomputed
# for 1-day windows.
DAILY_ERROR_EARLY_RESULTS_SQL = LOG_EVENTS_SQL + """
, daily AS (
  SELECT *, time_ms - (time_ms % 86400000) AS ds FROM marked
), accepted AS (
  SELECT *, row_number() OVER (PARTITION BY ds
              ORDER BY record_ts, partition_id, record_offset) AS n
  FROM daily WHERE is_error AND (wm IS NULL OR ds + 86399999 > wm)
), firsts AS (
  SELECT ds, time_ms AS t1 FROM accepted WHERE n = 1
), ticks AS (
  SELECT ds, unnest(generate_series(t1 - (t1 % 3600000) + 3600000, ds + 86399998, 3600000)) AS tick
  FROM firsts
)
SELECT epoch_ms(t.ds) AS window_start, 'interval' AS reason, epoch_ms(t.tick) AS fire_at,
       count(*)::BIGINT AS value
FROM ticks t JOIN accepted a ON a.ds = t.ds AND (a.n = 1 OR a.wm < t.tick)
GROUP BY t.ds, t.tick
UNION ALL
SELECT epoch_ms(ds), 'final', epoch_ms(ds + 86399999), count(*)::BIGINT
FROM accepted GROUP BY ds
"""

LOG_EVENT_PARSE_SQL = LOG_EVENTS_SQL + """
SELECT partition_id, record_offset, time, type, content FROM events
"""

LOG_LINE_FILTER_SQL = r"""
SELECT DISTINCT partition_id, record_offset, decode(record_value) AS value
FROM log_records
WHERE record_value IS NOT NULL AND regexp_matches(decode(record_value), '\S')
  AND len(string_split(regexp_replace(decode(record_value), ',+$', ''), ',')) = 3
"""

LOG_PARSE_QUARANTINE_SQL = r"""
WITH recs AS (
  SELECT DISTINCT partition_id, record_offset, decode(record_value) AS raw FROM log_records
), split AS (
  SELECT *, string_split(regexp_replace(raw, ',+$', ''), ',') AS f FROM recs
)
SELECT partition_id, record_offset, raw,
       CASE WHEN raw IS NULL THEN 'null'
            WHEN NOT regexp_matches(raw, '\S') THEN 'blank'
            WHEN len(f) <> 3 THEN 'fields'
            WHEN NOT regexp_full_match(f[1], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 OR try_strptime(f[1], '%Y-%m-%d %H:%M:%S') IS NULL THEN 'time'
       END AS reason
FROM split
"""

KAFKA_RECORD_DECODE_SQL = """
SELECT DISTINCT topic, partition_id, record_offset, record_ts AS arrival_ts,
       decode(record_key) AS key, decode(record_value) AS value
FROM log_records
"""

REDELIVERY_DEDUP_SQL = """
SELECT topic, partition_id, record_offset, any_value(record_key) AS record_key,
       any_value(record_value) AS record_value, any_value(record_ts) AS record_ts,
       count(*)::BIGINT AS copies
FROM log_records GROUP BY topic, partition_id, record_offset
"""

COMMITTED_OFFSETS_SQL = """
SELECT topic, partition_id, max(record_offset) + 1 AS next_offset,
       count(DISTINCT record_offset)::BIGINT AS records, max(record_ts) AS last_ts
FROM log_records GROUP BY topic, partition_id
"""

EVENT_TYPE_FAN_OUT_SQL = LOG_EVENTS_SQL + """
SELECT tag, partition_id, record_offset, type
FROM events CROSS JOIN (VALUES ('main'), ('aggs')) AS tags(tag)
"""

LOG_TEXT_EXPORT_SQL = LOG_EVENTS_SQL + """
SELECT '[' || '?' || '] [' || strftime(time, '%Y-%m-%d %H:%M:%S') || '.0] [' || type || '] ['
       || content || ']' AS line
FROM events
"""

ERROR_MESSAGE_PATTERNS_SQL = LOG_EVENTS_SQL + """
SELECT regexp_replace(content, '[0-9]+', '#', 'g') AS pattern, count(*) AS errors, count(DISTINCT service) AS services,
       min(time) AS first_time, max(time) AS last_time
FROM events WHERE is_error GROUP BY ALL
"""
