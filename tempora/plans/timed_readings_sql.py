"""Checking SQL (DuckDB dialect) for the timed-readings jobs.

Whole-table window functions restate each result over the ``timed_values``
view, as independent checks of the distributed plans in ``timed_readings``.
"""


def _accepted(size_ms: int) -> str:
    """Distinct readings with the ascending watermark and window acceptance for ``size_ms``."""
    return f"""
WITH readings AS (
  SELECT DISTINCT seq, event_ms, channel, value FROM timed_values
), marked AS (
  SELECT *,
         max(event_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm,
         event_ms - (((event_ms % {size_ms}) + {size_ms}) % {size_ms}) AS ws
  FROM readings
), judged AS (
  SELECT *, (wm IS NULL OR ws + {size_ms - 1} > wm) AS accepted FROM marked
)
"""


def _firings(count: bool, interval: bool) -> str:
    parts = [_accepted(10000) + """
, acc AS (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY seq) AS n FROM judged WHERE accepted
), firsts AS (
  SELECT ws, event_ms AS t1 FROM acc WHERE n = 1
), ticks AS (
  SELECT ws, unnest(generate_series(t1 - (t1 % 7000) + 7000, ws + 9998, 7000)) AS tick FROM firsts
)
SELECT ws AS window_start, 'final' AS reason, ws + 9999 AS fire_at, count(*)::BIGINT AS value
FROM acc GROUP BY ws
"""]
    if count:
        parts.append("""
UNION ALL
SELECT ws, 'count', seq, n::BIGINT FROM acc WHERE n % 3 = 0
""")
    if interval:
        parts.append("""
UNION ALL
SELECT t.ws, 'interval', t.tick, count(*)::BIGINT
FROM ticks t JOIN acc a ON a.ws = t.ws AND (a.n = 1 OR a.wm < t.tick)
GROUP BY t.ws, t.tick
""")
    return "".join(parts)


ASCENDING_WATERMARK_TRACE_SQL = _accepted(10000) + """
SELECT seq, event_ms, wm AS watermark_ms, coalesce(event_ms <= wm, false) AS out_of_order FROM judged
"""

TUMBLING_WINDOW_ASSIGN_SQL = """
SELECT DISTINCT seq, event_ms, event_ms - (((event_ms % 10000) + 10000) % 10000) AS window_start,
       event_ms - (((event_ms % 10000) + 10000) % 10000) + 10000 AS window_end
FROM timed_values
"""

LATE_ROW_DROP_SQL = _accepted(10000) + """
SELECT seq, event_ms, value, ws AS window_start FROM judged WHERE accepted
"""

WINDOW_ROW_COUNT_SQL = _accepted(10000) + """
SELECT ws AS window_start, count(*)::BIGINT AS count FROM judged WHERE accepted GROUP BY ws
"""

KEYED_WINDOW_MAX_SQL = _accepted(2000) + """
SELECT channel, ws AS window_start, max(value) AS max_value, min(seq) AS first_seq,
       arg_min(event_ms, seq) AS first_event_ms
FROM judged WHERE accepted GROUP BY channel, ws
"""

KEYED_WINDOW_SUM_SQL = _accepted(2000) + """
SELECT channel, ws AS window_start, sum(value)::BIGINT AS sum_value, min(seq) AS first_seq,
       arg_min(event_ms, seq) AS first_event_ms
FROM judged WHERE accepted GROUP BY channel, ws
"""

EARLY_FIRING_WINDOW_SQL = _firings(count=True, interval=True)
FIRE_ON_CLOSE_SQL = _firings(count=False, interval=False)
FIRE_ON_COUNT_SQL = _firings(count=True, interval=False)
FIRE_ON_INTERVAL_SQL = _firings(count=False, interval=True)

COUNT_WINDOW_MAX_SQL = """
WITH readings AS (SELECT DISTINCT seq, value FROM timed_values WHERE value IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (ORDER BY seq) - 1 AS pos FROM readings)
SELECT (pos // 10)::BIGINT AS window_no, max(value) AS max_value, max(seq) AS last_seq
FROM numbered GROUP BY pos // 10 HAVING count(*) = 10
"""

_KEYED = """
WITH readings AS (SELECT DISTINCT seq, value FROM timed_values WHERE value IS NOT NULL),
numbered AS (
  SELECT *, (value % 2)::INTEGER AS key,
         row_number() OVER (PARTITION BY value % 2 ORDER BY seq) - 1 AS pos
  FROM readings
), keyed AS (
  SELECT key, (pos // 10)::BIGINT AS window_no, max(value) AS max_value, max(seq) AS last_seq
  FROM numbered GROUP BY key, pos // 10 HAVING count(*) = 10
)
"""

KEYED_COUNT_WINDOW_MAX_SQL = _KEYED + "SELECT * FROM keyed"

TWO_LEVEL_COUNT_WINDOW_MAX_SQL = _KEYED + """
, ranked AS (SELECT *, row_number() OVER (ORDER BY last_seq) - 1 AS pos2 FROM keyed)
SELECT (pos2 // 10)::BIGINT AS window_no, max(max_value) AS max_value, max(last_seq) AS last_seq
FROM ranked GROUP BY pos2 // 10 HAVING count(*) = 10
"""

WINDOW_MOMENTS_SQL = _accepted(10000) + """
SELECT channel, ws AS window_start, count(value)::BIGINT AS readings,
       avg(value)::DOUBLE AS mean_value, stddev_pop(value)::DOUBLE AS stddev_value
FROM judged WHERE accepted GROUP BY channel, ws
"""
