"""Broker records: read, decode, de-duplicate and summarise offsets.

A table of broker records has one row per delivered record.  A record's
identity is (topic, partition_id, record_offset); a redelivered copy is
byte-for-byte equal, so de-duplication groups on whole rows, which keeps the
aggregation hash-based with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.operators.log_lines import LINE_TIME

RECORD_SCHEMA = T.StructType([
    T.StructField("record_key", T.BinaryType()),
    T.StructField("record_value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
])

#: The same for brokers whose partition numbers are longs.
LONG_PARTITION_SCHEMA = T.StructType([
    T.StructField(f.name, T.LongType() if f.name == "partition_id" else f.dataType) for f in RECORD_SCHEMA.fields])

IDENTITY = ["topic", "partition_id", "record_offset"]
ARRIVAL_ORDER = ["record_ts", "partition_id", "record_offset"]


def read_records(spark: SparkSession, path: str, topic: str | None = None,
                 schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Read a table of broker records with its fixed schema, optionally one topic.

    The topic filter reaches the Parquet scan as a pushed filter.
    """
    df = spark.read.schema(schema).parquet(path)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df


def read_record_stream(spark: SparkSession, path: str, topic: str | None = None,
                       max_files_per_trigger: int | None = None,
                       schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Read a folder of broker-record Parquet files as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(path)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df


def kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to the record layout used here.

    ``spark.readStream.format("kafka")`` yields key, value, topic, partition,
    offset and timestamp; the connector jar must be on the classpath.
    """
    return kafka_df.select(
        F.col("key").alias("record_key"), F.col("value").alias("record_value"), "topic",
        F.col("partition").alias("partition_id"), F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_ts"))


def decode_records(records: DataFrame) -> DataFrame:
    """Decode key and value as UTF-8 text; keep the source identity and arrival time.

    Tombstones keep a null value; no trimming happens.  The time of a line stays if it's known already.
    """
    return records.select(
        "topic", "partition_id", "record_offset",
        F.col("record_ts").alias("arrival_ts"),
        F.col("record_key").cast("string").alias("key"),
        F.col("record_value").cast("string").alias("value"),
        *(c for c in records.columns if c == LINE_TIME),
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record identity, with ``copies`` = how often it was delivered."""
    cols = [c for c in RECORD_SCHEMA.fieldNames()]
    return records.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def committed_offsets(records: DataFrame) -> DataFrame:
    """Next offset to commit per topic partition, with distinct records and last arrival."""
    return records.groupBy("topic", "partition_id").agg(
        (F.max("record_offset") + 1).alias("next_offset"),
        F.count_distinct("record_offset").alias("records"),
        F.max("record_ts").alias("last_ts"),
    )
