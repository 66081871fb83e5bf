"""Small state tables carried between micro-batches of a ``foreachBatch`` stream.

A stream that must reproduce replay results exactly (per-row watermarks,
count windows across batch boundaries) keeps a little state between
batches: the greatest event time seen, the last offset per source
partition, the open windows.  Each batch reads the version written by the
batch before it and writes its own version, ``<root>/<name>/v=<batch id>``.
A retried batch rewrites the same version from the same input, so retries
and restarts from the query checkpoint are idempotent.  The tables hold one
row per open window or per key, never per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.session import file_system


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return bool(fs.exists(jpath))


class BatchState:
    """Versioned state tables under ``root``, one version per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v={version}"

    def read(self, name: str, before: int, schema: T.StructType) -> DataFrame:
        """The version written by batch ``before - 1``; empty for the first batch.

        A missing version fails the batch, as going on without it would give wrong results.
        """
        version = before - 1
        path = self._path(name, version)
        if version < 0:
            return self.spark.createDataFrame([], schema)
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            raise RuntimeError(f"state {path} is missing; restart the stream from an earlier checkpoint")
        return self.spark.read.schema(schema).parquet(path)

    def read_range(self, name: str, first: int, last: int, schema: T.StructType) -> DataFrame:
        """The rows of all versions from ``first`` to ``last``."""
        stored = T.StructType([*schema.fields, T.StructField("v", T.LongType())])
        return (self.spark.read.schema(stored).parquet(f"{self.root}/{name}")
                .where(F.col("v").between(first, last)).drop("v"))

    def write(self, name: str, version: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self._path(name, version))

    def latest_version(self, name: str) -> int | None:
        """The newest complete version, by listing the state folder."""
        base = f"{self.root}/{name}"
        if not path_exists(self.spark, base):
            return None
        fs, jpath = file_system(self.spark, base)
        versions = []
        for status in fs.listStatus(jpath):
            leaf = status.getPath().getName()
            if leaf.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                versions.append(int(leaf[2:]))
        return max(versions) if versions else None
