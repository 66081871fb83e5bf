"""User functions over rows and windows, run as Arrow-batched pandas code.

Built-in column expressions come first everywhere else; these operators are
for logic a user writes in Python.  Each one hands pandas DataFrames to the
function, never single rows, so Python runs once per Arrow batch or group.

* ``map_rows``: a map, filter or flat-map over batches (``mapInPandas``).
* ``key_by``: a computed grouping key.
* ``window_apply``: all rows of one (key, window), with the window bounds.
* ``window_aggregate``: a fold with create/add/merge/result steps, folded
  map-side per task and merged per group after one shuffle of the small
  accumulators, so a hot window is spread over every task that holds it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
             schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to every batch; it may change, drop or multiply rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)


def key_by(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    return df.withColumn(name, key)


def window_apply(df: DataFrame, time_ms: str, size_ms: int, keys: list[str],
                 fn: Callable[[dict, pd.DataFrame], pd.DataFrame],
                 schema: T.StructType | str) -> DataFrame:
    """Call ``fn(bounds, rows)`` once per (keys, tumbling window).

    ``bounds`` holds ``start`` and ``end`` in epoch ms and the key values.
    Every row of a group is in memory at once, so use it where one key's
    window is bounded by its ingest rate; use ``window_aggregate`` otherwise.
    """
    start = F.col(time_ms) - F.pmod(F.col(time_ms), F.lit(size_ms))
    framed = df.withColumn("_window_start", start)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        first = pdf.iloc[0]
        bounds = {"start": int(first["_window_start"]), "end": int(first["_window_start"]) + size_ms}
        for k in keys:
            bounds[k] = first[k]
        return fn(bounds, pdf.drop(columns=["_window_start"]))

    return framed.groupBy(*keys, "_window_start").applyInPandas(run, schema)


@dataclass(frozen=True)
class UserAggregate:
    """A user aggregate with create, add, merge and result steps, vectorised over groups.

    * ``create()`` gives the accumulator that each group starts from, as a dict.
    * ``add(rows)`` folds rows into accumulators: it takes a pandas
      ``DataFrameGroupBy`` of rows and returns one accumulator row per group.
    * ``merge(accs)`` combines accumulators: it takes a ``DataFrameGroupBy``
      of accumulator rows and returns one accumulator row per group.
    * ``result(accs)`` turns accumulator rows into output rows.

    ``accumulator`` and ``output`` are the Spark schemas of those rows
    (without the group columns).  Every step runs once per Arrow batch, not
    once per row or group.
    """

    create: Callable[[], dict]
    add: Callable
    merge: Callable
    result: Callable[[pd.DataFrame], pd.DataFrame]
    accumulator: T.StructType
    output: T.StructType


def window_aggregate(df: DataFrame, group: list[str], agg: UserAggregate) -> DataFrame:
    """Fold the rows of each ``group`` (for example keys plus window start) with ``agg``.

    Like Spark's own partial aggregation: each task folds the rows it holds
    into one accumulator per group (``add``, then ``merge`` across its
    batches), the accumulators are shuffled by group, and each group's few
    accumulators are merged before ``result``.  A hot group is folded by
    every task that holds its rows, so no task receives all of its rows.
    """
    acc_fields = [f.name for f in agg.accumulator.fields]
    out_fields = [f.name for f in agg.output.fields]
    group_fields = [df.schema[name] for name in group]
    partial_schema = T.StructType([*group_fields, *agg.accumulator.fields])
    out_schema = T.StructType([*group_fields, *agg.output.fields])

    def merged(parts: list[pd.DataFrame]) -> pd.DataFrame:
        accs = pd.concat(parts, ignore_index=True)
        return agg.merge(accs.groupby(group, dropna=False, sort=False)).reset_index()

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [agg.add(batch.groupby(group, dropna=False, sort=False)).reset_index()
                 for batch in batches if len(batch)]
        if parts:
            yield merged(parts)[[*group, *acc_fields]]

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if parts:
            # Every group starts from one fresh accumulator.
            groups = pd.concat([p[group] for p in parts], ignore_index=True).drop_duplicates()
            accs = merged([groups.assign(**agg.create()), *parts])
            out = agg.result(accs[acc_fields])
            yield pd.concat([accs[group].reset_index(drop=True), out.reset_index(drop=True)],
                            axis=1)[[*group, *out_fields]]

    partial = df.mapInPandas(fold, partial_schema)
    return partial.repartition(*group).mapInPandas(combine, out_schema)
