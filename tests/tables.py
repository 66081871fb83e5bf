"""Write small hand-made tables into a fresh folder, laid out like the real tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tempora.plans.payloads import LINE_SCHEMA
from tempora.plans.profile_tables import T1_SCHEMA
from tempora.plans.timed_readings import READING_SCHEMA
from tempora.sources.broker import LONG_PARTITION_SCHEMA, RECORD_SCHEMA


def table_folder(spark, **tables) -> str:
    """``tables`` maps a table name to ``(rows, schema)``; returns the folder."""
    folder = tempfile.mkdtemp(prefix="tempora-tables-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def log_record_rows(lines: list[str | None], start: dt.datetime | None = None,
                    step_ms: int = 500, topic: str = "access_log", partition: int = 0,
                    key: str | None = "svc") -> list[tuple]:
    """Broker records for ``lines`` in arrival order, one offset and ``step_ms`` apart."""
    start = start or dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = []
    for i, line in enumerate(lines):
        rows.append((key.encode() if key is not None else None,
                     line.encode("utf-8") if line is not None else None,
                     topic, partition, i, start + dt.timedelta(milliseconds=step_ms * i)))
    return rows


def records_table(spark, lines, **kw) -> str:
    return table_folder(spark, log_records=(log_record_rows(lines, **kw), RECORD_SCHEMA))


def timed_records(rows: list[tuple], start: dt.datetime = dt.datetime(2026, 3, 2)) -> list[tuple]:
    """Records of one partition for made-up events ``(arrival second, event second, type[, key[, content]])``."""
    out = []
    for offset, (arrival, event, kind, *more) in enumerate(rows):
        key, content = (*more, *("svc", "x")[len(more):])
        line = f"{start + dt.timedelta(seconds=event):%Y-%m-%d %H:%M:%S},{kind},{content}"
        out.append((None if key is None else key.encode(), line.encode(), "access_log", 0, offset, start + dt.timedelta(seconds=arrival)))
    return out


def topic_table(spark, rows: list[tuple]) -> str:
    return table_folder(spark, topic_records=(rows, LONG_PARTITION_SCHEMA))


def readings_table(spark, rows) -> str:
    return table_folder(spark, timed_values=(rows, READING_SCHEMA))


def payload_table(spark, rows) -> str:
    return table_folder(spark, payload_lines=(rows, LINE_SCHEMA))


def profiles_table(spark, rows) -> str:
    return table_folder(spark, profiles=(rows, T1_SCHEMA))


def stage_files(df, order: list[str], folder: str, files: int) -> list[str]:
    """Write ``df`` as ``files`` Parquet files cut by ``order``, modification times in that order."""
    import glob
    import time

    (df.repartitionByRange(files, *order).sortWithinPartitions(*order)
     .write.mode("overwrite").parquet(folder))
    parts = sorted(glob.glob(os.path.join(folder, "part-*.parquet")))
    base = time.time() - 10 * len(parts)
    for i, path in enumerate(parts):
        os.utime(path, (base + 10 * i, base + 10 * i))
    return parts


def stage_batches(spark, batches: list[list[tuple]], schema, folder: str) -> None:
    """One Parquet file per batch of rows, modification times in batch order."""
    import time

    base = time.time() - 10 * len(batches)
    for i, rows in enumerate(batches):
        out = os.path.join(folder, f"batch-{i:03d}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(out)
        for path in os.listdir(out):
            full = os.path.join(out, path)
            if path.endswith(".parquet"):
                target = os.path.join(folder, f"part-{i:05d}.parquet")
                os.link(full, target)
                os.utime(target, (base + 10 * i, base + 10 * i))
