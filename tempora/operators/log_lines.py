"""Log lines of the form ``yyyy-MM-dd HH:mm:ss,<type>,<content>``.

A line is well formed when it is not blank and splits into exactly three
fields once trailing empty fields are dropped.  It parses when its first field
is a strict ``yyyy-MM-dd HH:mm:ss`` time.  Type and content are never
trimmed; an event is an error when its type equals ``error`` ignoring case.

Every step is a column expression, so parsing runs inside generated code and
adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.functions.ids import name_based_uuid
from tempora.functions.text import equals_ignore_case, field, has_visible_char, split_fields
from tempora.functions.time import parse_log_time

ERROR_TYPE = "error"

#: Column of records that are parsed several times: the result of ``line_time``, computed beforehand.
LINE_TIME = "_line_time"

# Reasons a record is rejected, in the order the checks run.
REJECT_NULL = "null"
REJECT_BLANK = "blank"
REJECT_FIELDS = "fields"
REJECT_TIME = "time"


def with_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_fields``: the line split on commas with trailing empty fields dropped."""
    return lines.withColumn("_fields", split_fields(F.col(value)))


def wellformed(value: Column, fields: Column) -> Column:
    """Not null, not blank and exactly three fields."""
    return value.isNotNull() & has_visible_char(value) & (F.size(fields) == 3)


def reject_reason(value: Column, fields: Column, time: Column) -> Column:
    """The first failing check, or null for a line that parses."""
    return (F.when(value.isNull(), F.lit(REJECT_NULL))
            .when(~has_visible_char(value), F.lit(REJECT_BLANK))
            .when(F.size(fields) != 3, F.lit(REJECT_FIELDS))
            .when(time.isNull(), F.lit(REJECT_TIME)))


def filter_wellformed(decoded: DataFrame) -> DataFrame:
    """Keep well-formed lines; times are not checked here."""
    return (with_fields(decoded)
            .where(wellformed(F.col("value"), F.col("_fields")))
            .drop("_fields"))


def classify_lines(decoded: DataFrame) -> DataFrame:
    """Add parsed columns and ``reason`` (null when the line parses) to decoded records."""
    fields = F.col("_fields")
    out = (with_fields(decoded)
           .withColumn("time", parse_log_time(field(fields, 0)))
           .withColumn("type", field(fields, 1))
           .withColumn("content", field(fields, 2)))
    return (out.withColumn("reason", reject_reason(F.col("value"), fields, F.col("time")))
            .drop("_fields"))


def line_time(value: Column) -> Column:
    """Event time of a line that parses, else null.  A line with a time isn't blank."""
    return F.when(F.size(split_fields(value)) == 3, parse_log_time(F.substring_index(value, ",", 1)))


def parse_events(decoded: DataFrame, on_error: str = "drop") -> DataFrame:
    """Parse decoded records into log events, with a stable ``uuid`` per record identity.

    ``on_error``: ``"drop"`` leaves out lines whose time does not parse (the
    default for replay), ``"fail"`` raises on the first one.  Malformed lines
    (blank, wrong field count) are always filtered out, never an error.
    Use ``classify_lines`` to keep rejected records with their reason.
    Records that carry ``LINE_TIME`` aren't checked again.
    """
    value = F.col("value")
    fields = split_fields(value)
    if on_error == "drop":
        # The filter reads nothing but the time, so lines aren't split for each of several checks.
        time = F.col(LINE_TIME) if LINE_TIME in decoded.columns else line_time(value)
        timed = decoded.withColumn("time", time)
    elif on_error == "fail":
        time = parse_log_time(field(fields, 0))
        timed = decoded.where(wellformed(value, fields)).withColumn("time", F.when(time.isNull(), F.raise_error(F.concat(
            F.lit("unparseable log time in record "), F.col("topic"), F.lit("/"),
            F.col("partition_id").cast("string"), F.lit("/"),
            F.col("record_offset").cast("string")))).otherwise(time))
    else:
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    events = (timed.where(F.col("time").isNotNull())
              .withColumn("type", field(fields, 1))
              .withColumn("content", field(fields, 2))
              .drop(LINE_TIME))
    return events.withColumn("uuid", record_uuid())


def record_uuid() -> Column:
    """Stable event id from the record identity (topic, partition, offset)."""
    return name_based_uuid(F.col("topic"), F.col("partition_id"), F.col("record_offset"))


def is_error(type_col: Column | str = "type") -> Column:
    col = F.col(type_col) if isinstance(type_col, str) else type_col
    return F.coalesce(equals_ignore_case(col, ERROR_TYPE), F.lit(False))
