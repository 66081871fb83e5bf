"""Text files as one ordered sequence of lines.

Only a line feed ends a line, and a carriage return right before it belongs to the line end.  Spark's
default also breaks lines at a lone carriage return, which payloads may hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.session import prepare, work_folder


def _without_carriage_return() -> Column:
    return F.regexp_replace("value", r"\r\z", "")


def read_folder_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines under ``path`` with ``line_no``, their gapless position from 0.

    Files come in the order of their names, and their lines in file order.  Lines stay as they are:
    not trimmed, empty ones included.  Spark reads a long file in splits by several tasks, so a
    line's number is the number of lines in all earlier splits plus its place in its own.  How files are split
    may change with the cluster, so the lines are written once, with their splits, before the splits are counted.
    """
    lines = (prepare(spark).read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
             .select(_without_carriage_return().alias("value"), F.monotonically_increasing_id().alias("place"),
                     # The path is URL-encoded, in which a plus sign stands for itself.
                     F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file"),
                     F.col("_metadata.file_block_start").alias("start")))
    folder = work_folder(spark, "text-lines")
    lines.write.parquet(folder)
    lines = spark.read.schema(lines.schema).parquet(folder)
    splits = lines.groupBy("file", "start").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    # One row a split of many megabytes.
    before = F.sum("lines").over(Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("file", "start", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("offset"))
    return lines.join(offsets, ["file", "start"]).select((F.col("place") + F.col("offset")).alias("line_no"), "value")


def stream_folder_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of files as they arrive under ``path``; ``seq`` is null, as a file that comes later may sort earlier."""
    return (prepare(spark).readStream.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
            .select(F.lit(None).cast("bigint").alias("seq"), _without_carriage_return().alias("value")))
