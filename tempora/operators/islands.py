"""Merge tumbling windows that follow one another without a gap.

Merging in order would take one task for the whole time line.  Here a window begins an
island if no window ends where it starts, which an ordinary join finds.  Every
other window belongs to the last beginning before it: a running maximum, taken within
spans of time and carried over between them by one row a span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.operators.ordering import BUCKET, running_max_before

#: Windows in one span of time.
SPAN = 10_000


def with_island_start(windows: DataFrame, start: str, size_ms: int, out: str = "island_start") -> DataFrame:
    """Add ``out``: where the island of each window starts.  ``start`` is in ms and unique."""
    ended = windows.select((F.col(start) + size_ms).alias(start), F.lit(True).alias("_follows"))
    begun = (windows.join(ended, start, "left")
             .withColumn("_begin", F.when(F.col("_follows").isNull(), F.col(start)))
             .withColumn(BUCKET, F.floor(F.col(start) / (size_ms * SPAN))))
    return (running_max_before(begun, "_begin", [start], "_earlier")
            .withColumn(out, F.coalesce("_begin", "_earlier")).drop("_follows", "_begin", "_earlier", BUCKET))
