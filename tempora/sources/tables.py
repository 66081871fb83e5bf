"""Named tables with fixed schemas, projected scans and scan metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType | str,
                   fmt: str = "parquet") -> DataFrame:
    """Register the files at ``path`` under a SQL name with a declared schema (never inferred)."""
    df = spark.read.schema(schema).format(fmt).load(path)
    df.createOrReplaceTempView(name)
    return df


def projected_scan(df: DataFrame, fields: list[str] | tuple[str, ...] | None) -> DataFrame:
    """Only the named columns, in the named order; an empty list means all.

    An unknown name raises before any data is read.  Column pruning makes
    the Parquet scan read only the named columns.
    """
    if not fields:
        return df
    known = set(df.columns)
    for name in fields:
        if name not in known:
            raise ValueError(f"unknown field {name!r}; the table has {df.columns}")
    return df.select(*fields)


def observed_scan(df: DataFrame, scan: str | Observation = "scan") -> tuple[DataFrame, Observation]:
    """Attach a ``records_consumed`` metric to a scan.

    The count is collected by the executors while the scan runs, as part of
    whatever action consumes the DataFrame; read it from the observation
    afterwards.
    """
    obs = Observation(scan) if isinstance(scan, str) else scan
    return df.observe(obs, F.count(F.lit(1)).alias("records_consumed")), obs


def sql_select(spark: SparkSession, sql: str) -> DataFrame:
    """Run SQL over the registered tables."""
    return spark.sql(sql)
