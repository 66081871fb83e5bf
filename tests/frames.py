"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["log_records", "payload_lines", "timed_values", "profiles", "export_lines",
          "index_mappings", "topic_records"]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from '{folder}/{t}.parquet'")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return json.dumps({k: _norm(v) for k, v in value.items()}, sort_keys=True)
    if isinstance(value, (list, tuple)):
        return json.dumps([_norm(v) for v in value])
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def rows_of(records: list[dict], columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r.get(c)) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=False) for r in df.collect()], cols)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    records = [dict(zip(names, row)) for row in rel.fetchall()]
    return rows_of(records, columns)


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    a, b = Counter(left), Counter(right)
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    return f"{len(left)} vs {len(right)} rows; only spark: {only_left}; only sql: {only_right}"
