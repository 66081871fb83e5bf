"""Plain text sinks and folder writes that replace the folder's last result.

A rerun must replace a result without deleting anything in a folder that a caller
named.  Each write goes to a sub-folder of its own, hidden by an underscore until it is
complete.  Then the run before it is hidden in turn, so any reader of the folder sees
the newest run only, and earlier runs stay on disk until their owner removes them.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.time import render_java_timestamp
from tempora.session import file_system


def bracketed_event_lines(events: DataFrame) -> DataFrame:
    """``[uuid] [time] [type] [content]`` per event, time as ``yyyy-MM-dd HH:mm:ss.0``."""
    line = F.format_string("[%s] [%s] [%s] [%s]", F.col("uuid"), render_java_timestamp(F.col("time")),
                           F.col("type"), F.col("content"))
    return events.select(line.alias("line"))


def write_run(rows: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``rows`` to a new ``run=<n>`` sub-folder of ``path`` and hide the runs before it."""
    number = time.time_ns()
    rows.write.format(fmt).save(f"{path.rstrip('/')}/_run-{number}")
    fs, folder = file_system(rows.sparkSession, path)
    earlier = [status.getPath().getName() for status in fs.listStatus(folder)]
    moves = [(name, f"_run-{name[4:]}") for name in earlier if re.fullmatch(r"run=\d+", name)]
    for old, new in [*moves, (f"_run-{number}", f"run={number}")]:
        if not fs.rename(folder.suffix(f"/{old}"), folder.suffix(f"/{new}")):
            raise RuntimeError(f"could not rename {old} to {new} in {path}")


def overwrite_text(lines: DataFrame, path: str, column: str = "line") -> None:
    """Replace the folder's result with one text line per row (one file per task)."""
    write_run(lines.select(column), path, "text")


def read_text(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """The lines of the newest write to ``path``."""
    return spark.read.text(path).select(F.col("value").alias(column))
