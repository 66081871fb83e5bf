"""Column expressions that several operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str | Column) -> Column:
    """All matches of ``pattern`` in order: start and end in characters (end exclusive) and value.

    The text between the matches gives their places, as Spark's regular
    expressions return values only.
    """
    def place(found: Column) -> Column:
        between = F.split(text, pattern, -1)
        pairs = F.arrays_zip(found.alias("value"), F.slice(between, 1, F.size(found)).alias("before"))
        empty = F.struct(F.lit(0).alias("at"), F.lit(None).cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

        def step(state: Column, pair: Column) -> Column:
            start = state["at"] + F.length(pair["before"])
            end = start + F.length(pair["value"])
            span = F.array(F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")))
            return F.struct(end.alias("at"), F.concat(F.coalesce(state["spans"], F.slice(span, 1, 0)), span).alias("spans"))

        return F.when(F.size(found) > 0, F.aggregate(pairs, empty, step)["spans"])

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.coalesce(let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place), none)
