"""Checking SQL (DuckDB dialect) for the user-function jobs over log events."""

from tempora.plans.log_monitoring_sql import LOG_EVENTS_SQL

ACCESS_REQUESTS_SQL = LOG_EVENTS_SQL + r"""
, hits AS (
  SELECT partition_id, record_offset,
         regexp_extract(content, '^(GET|POST|PUT|PATCH|DELETE|HEAD) (/\S*) (\d{3}) (\d+)ms (\S+)$',
                        ['method', 'path', 'status', 'latency', 'node']) AS m
  FROM events
  WHERE regexp_full_match(content, '(GET|POST|PUT|PATCH|DELETE|HEAD) (/\S*) (\d{3}) (\d+)ms (\S+)')
)
SELECT partition_id, record_offset, m.method AS method, m.path AS path,
       m.status::INTEGER AS status, m.latency::BIGINT AS latency_ms, m.node AS node
FROM hits
"""

SERVICE_WINDOW_SUMMARY_SQL = LOG_EVENTS_SQL + """
SELECT service, epoch_ms(ws) AS window_start, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE is_error)::BIGINT AS errors, count(DISTINCT type)::BIGINT AS distinct_types
FROM judged WHERE on_time GROUP BY service, ws
"""
