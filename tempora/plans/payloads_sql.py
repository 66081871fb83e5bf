"""Checking SQL (DuckDB dialect) for the payload-line jobs."""

# Every line classified: reason null when it parses.
_CLASSIFIED = r"""
WITH lines AS (
  SELECT seq, value, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM payload_lines
), classified AS (
  SELECT seq, value,
         CASE WHEN value IS NULL OR NOT regexp_matches(value, '\S') THEN 'blank'
              WHEN len(f) < 2 THEN 'fields'
              WHEN NOT regexp_full_match(f[1], '-?[0-9]+') OR try_cast(f[1] AS BIGINT) IS NULL
                   THEN 'number'
         END AS reason,
         try_cast(f[1] AS BIGINT) AS ts_ms, f[2] AS payload
  FROM lines
)
"""

PAYLOAD_PAIR_PARSE_SQL = _CLASSIFIED + """
SELECT seq, ts_ms, payload FROM classified WHERE reason IS NULL
"""

PAYLOAD_PARSE_QUARANTINE_SQL = _CLASSIFIED + """
SELECT seq, value AS raw, reason FROM classified
"""

# Payload length in UTF-16 code units: characters plus one per character
# outside the Basic Multilingual Plane.
PAYLOAD_WINDOW_SQL = _CLASSIFIED + r"""
, pairs AS (
  SELECT seq, ts_ms, payload,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm,
         ts_ms - (((ts_ms % 2000) + 2000) % 2000) AS ws
  FROM classified WHERE reason IS NULL
)
SELECT ts_ms AS key_ms, ws AS window_start,
       sum(length(payload) + length(regexp_replace(payload, '[^\x{10000}-\x{10FFFF}]', '', 'g')))::BIGINT
           AS size,
       count(*)::BIGINT AS count
FROM pairs WHERE wm IS NULL OR ws + 1999 > wm
GROUP BY ts_ms, ws
"""

LINE_FIELD_EXPLODE_SQL = """
WITH lines AS (
  SELECT seq, string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM payload_lines WHERE regexp_replace(value, ',+$', '') <> ''
)
SELECT seq, (generate_subscripts(f, 1) - 1)::INTEGER AS pos, unnest(f) AS field FROM lines
"""
