"""Column expressions for event time, windows and rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of the time field of a log line and of rendered window starts.
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_log_time(text: Column) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` parse in the session zone (UTC).

    Impossible calendar dates, a ``T`` separator, doubled spaces and any
    leading or trailing text give null instead of failing the job.
    """
    return F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT))


def render_seconds(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(ts, LOG_TIME_FORMAT)


def render_java_timestamp(ts: Column) -> Column:
    """Render like ``java.sql.Timestamp.toString``: seconds, a dot, then the
    fraction without trailing zeros, at least one digit (``... 12:00:01.0``)."""
    micros = F.unix_micros(ts) % 1_000_000
    frac = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    return F.concat(render_seconds(ts), F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))


def to_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def from_millis(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def window_start_ms(t_ms: Column, size_ms: int) -> Column:
    """Epoch-aligned start of the tumbling window holding ``t_ms`` (non-negative remainder)."""
    return t_ms - F.pmod(t_ms, F.lit(size_ms))


def interval_ms(text_or_ms) -> int:
    """Turn ``'5 seconds'``, ``'1 minute'``, ``'2 hours'``, ``'1 day'`` or a number into milliseconds."""
    if isinstance(text_or_ms, (int, float)):
        return int(text_or_ms)
    amount, unit = str(text_or_ms).strip().split()
    unit = unit.lower().rstrip("s")
    scale = {"millisecond": 1, "ms": 1, "second": 1000, "sec": 1000, "minute": 60_000,
             "min": 60_000, "hour": 3_600_000, "day": 86_400_000}[unit]
    return int(float(amount) * scale)
