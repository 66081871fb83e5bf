"""Timed payload lines ``<epoch ms>,<payload>``: parse, quarantine, window by size.

A line is parsed after dropping trailing commas and splitting on ``,``: it
needs two or more fields, and the first must be an optional ``-`` followed by
digits only.  Further fields are ignored.  The windowed job keys each line by
its own timestamp and sums payload lengths in UTF-16 code units per key and
2 s event-time window under a zero-delay watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.functions.text import field, has_visible_char, signed_integer_text, split_fields, \
    strip_trailing, utf16_length
from tempora.functions.time import interval_ms
from tempora.operators.ordering import ArrivalRanges
from tempora.operators.watermark import is_on_time, with_replay_watermark
from tempora.session import prepare, work_folder
from tempora.sinks.text import write_run
from tempora.sources.text_files import read_folder_lines

LINE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
])

REJECT_BLANK = "blank"
REJECT_FIELDS = "fields"
REJECT_NUMBER = "number"


def load_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare(spark).read.schema(LINE_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/payload_lines.parquet")


def classify_payload_lines(lines: DataFrame) -> DataFrame:
    """Add ``ts_ms``, ``payload`` and ``reason`` (null when the line parses)."""
    fields = split_fields(F.col("value"))
    first = field(fields, 0)
    ts = F.when(signed_integer_text(first), first.try_cast("bigint"))
    reason = (F.when(F.col("value").isNull() | ~has_visible_char(F.col("value")), F.lit(REJECT_BLANK))
              .when(F.size(fields) < 2, F.lit(REJECT_FIELDS))
              .when(ts.isNull(), F.lit(REJECT_NUMBER)))
    return lines.select("seq", "value", ts.alias("ts_ms"), field(fields, 1).alias("payload"),
                        reason.alias("reason"))


def parse_payload_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """``(seq, ts_ms, payload)`` for lines that parse.

    ``on_error``: ``drop`` skips bad lines, ``fail`` raises on the first one.
    Blank lines are always skipped.
    """
    classified = classify_payload_lines(lines)
    if on_error == "fail":
        bad = (F.col("reason").isNotNull() & (F.col("reason") != REJECT_BLANK))
        classified = classified.withColumn("ts_ms", F.when(bad, F.raise_error(
            F.concat(F.lit("bad payload line at seq "), F.col("seq").cast("string"))))
            .otherwise(F.col("ts_ms")))
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return classified.where(F.col("reason").isNull()).select("seq", "ts_ms", "payload")


def payload_window_sizes(pairs: DataFrame, size_ms: int, ranges: ArrivalRanges) -> DataFrame:
    """Sum of UTF-16 payload length and line count per (ts_ms key, window) of on-time lines."""
    ranged = ranges.assign(pairs, F.col("seq"))
    marked = with_replay_watermark(ranged, "ts_ms", ["seq"], 0, ranges, ascending=True)
    start = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(size_ms))
    on_time = marked.withColumn("window_start", start).where(
        is_on_time(F.col("window_start"), size_ms, F.col("watermark_ms")))
    return (on_time.groupBy(F.col("ts_ms").alias("key_ms"), "window_start")
            .agg(F.sum(utf16_length(F.col("payload"))).cast("bigint").alias("size"),
                 F.count(F.lit(1)).alias("count")))


def explode_fields(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Rows ``(seq, pos, field)`` per line; a line empty after dropping trailing separators gives none."""
    stripped = strip_trailing(F.col("value"), sep)
    kept = lines.where(stripped != "")
    return kept.select("seq", F.posexplode(split_fields(F.col("value"), sep)).alias("pos", "field"))


# ----------------------------------------------------------------- queries


def payload_pair_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed ``(seq, ts_ms, payload)`` pairs; bad and blank lines left out."""
    return parse_payload_lines(load_lines(spark, tables_dir))


def write_quarantine(lines: DataFrame, path: str) -> None:
    """Write the rejected lines ``(seq, raw, reason)`` to their own table."""
    rejected = classify_payload_lines(lines).where(F.col("reason").isNotNull())
    write_run(rejected.select("seq", F.col("value").alias("raw"), "reason"), path)


def payload_parse_quarantine(spark: SparkSession, tables_dir: str,
                             quarantine_path: str | None = None) -> DataFrame:
    """Every line with the reason it was rejected (null when it parses).

    Rejected lines are also written to their own table at ``quarantine_path``
    (a fresh work folder when not given); the job goes on past them.
    """
    lines = load_lines(spark, tables_dir)
    write_quarantine(lines, quarantine_path or work_folder(spark, "payload-quarantine"))
    return classify_payload_lines(lines).select("seq", F.col("value").alias("raw"), "reason")


def payload_window_job(spark: SparkSession, tables_dir: str, size: str = "2 seconds",
                       on_error: str = "drop", quarantine_path: str | None = None,
                       text_path: str | None = None) -> DataFrame:
    """Payload size (UTF-16 units) and line count per timestamp key and 2 s window.

    The lines come from the table, or from the folder of text files ``text_path``.

    ``on_error``: ``drop`` skips bad lines, ``fail`` stops at the first one,
    ``quarantine`` skips them and writes them to ``quarantine_path``.
    """
    lines = read_folder_lines(spark, text_path).withColumnRenamed("line_no", "seq") if text_path else load_lines(spark, tables_dir)
    if on_error == "quarantine":
        write_quarantine(lines, quarantine_path or work_folder(spark, "payload-quarantine"))
        on_error = "drop"
    ranges = ArrivalRanges.plan(lines, F.col("seq"))
    pairs = parse_payload_lines(lines, on_error=on_error)
    return payload_window_sizes(pairs, interval_ms(size), ranges)


def line_field_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comma-separated field of every line."""
    return explode_fields(load_lines(spark, tables_dir))
