"""SQL over a registered three-column table.

The ``profiles`` table ``(info, name, age)`` is registered as ``t1`` with a
declared schema and queried with Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tempora.session import prepare
from tempora.sources.tables import observed_scan, projected_scan, register_table

T1_SCHEMA = T.StructType([
    T.StructField("info", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.LongType()),
])

T1_QUERY = "select name, age, info from t1"

# Cohort summary: people per trimmed cohort label, with the age statistics of
# known ages (unknown is null or -1).
COHORT_SUMMARY_SQL = """
SELECT nullif(trim(info), '') AS cohort,
       count(*) AS rows_seen,
       count(DISTINCT name) AS distinct_names,
       count(age) FILTER (WHERE age >= 0) AS known_ages,
       min(age) FILTER (WHERE age >= 0) AS min_age,
       max(age) FILTER (WHERE age >= 0) AS max_age
FROM t1
GROUP BY nullif(trim(info), '')
"""


def profiles_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/profiles.parquet"


def register_t1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register_table(prepare(spark), "t1", profiles_path(tables_dir), T1_SCHEMA)


def table_sql_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register ``t1`` with its fixed schema and run ``select name, age, info from t1``."""
    register_t1(spark, tables_dir)
    return spark.sql(T1_QUERY)


def projected_scan_job(spark: SparkSession, tables_dir: str,
                       fields: tuple[str, ...] = ("age", "name")) -> DataFrame:
    """Only the named columns of ``t1``, in the named order."""
    return projected_scan(register_t1(spark, tables_dir), list(fields))


def scan_record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the table once and report the records the scan returned, counted by a scan metric."""
    scan, obs = observed_scan(register_t1(spark, tables_dir), "t1_scan")
    scan.write.format("noop").mode("overwrite").save()
    consumed = obs.get["records_consumed"]
    return spark.createDataFrame([(int(consumed),)], "records_consumed bigint")


def sql_select(spark: SparkSession, tables_dir: str, sql: str = COHORT_SUMMARY_SQL) -> DataFrame:
    """Any SQL over ``t1``; by default a per-cohort summary."""
    register_t1(spark, tables_dir)
    return spark.sql(sql)
