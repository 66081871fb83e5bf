"""Checking SQL (DuckDB dialect) for the jobs over the ``profiles`` table."""

TABLE_SQL_JOB_SQL = "SELECT name, age, info FROM profiles"

PROJECTED_SCAN_SQL = "SELECT age, name FROM profiles"

SCAN_RECORD_COUNT_SQL = "SELECT count(*)::BIGINT AS records_consumed FROM profiles"

COHORT_SUMMARY_SQL = """
SELECT nullif(trim(info), '') AS cohort,
       count(*)::BIGINT AS rows_seen,
       count(DISTINCT name)::BIGINT AS distinct_names,
       count(age) FILTER (WHERE age >= 0)::BIGINT AS known_ages,
       min(age) FILTER (WHERE age >= 0) AS min_age,
       max(age) FILTER (WHERE age >= 0) AS max_age
FROM profiles
GROUP BY nullif(trim(info), '')
"""
