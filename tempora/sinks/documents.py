"""Document-index sinks: detail documents per event and metric documents per window.

Documents are ``(doc_id, source)`` pairs, ``source`` being JSON text.  Writes
are idempotent: the id comes from the record identity or the window start,
so a retried batch or a rerun replaces documents instead of adding copies.

Two transports share that contract:

* ``folder`` (default): each write appends one Parquet folder
  ``<target>/<index>/write=<n>``, in files of up to ``batch_size`` documents (one
  file per task if it isn't set); reading keeps the newest version of every id.  It serves offline replays and tests, and any
  shared file system.
* ``http``: each task sends its rows in bulk requests of ``batch_size``
  documents (1000 if it isn't set) to a search cluster's ``_bulk`` endpoint.  Requests run on the
  executors, never on the driver.
"""

from __future__ import annotations

import json
import time
import urllib.request

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DETAIL_INDEX = "access_log"
METRIC_INDEX = "access_log_aggs"
DOC_TYPE = "logs"


def detail_documents(events: DataFrame) -> DataFrame:
    """One detail document per log event: ``{content, time, type, uuid}``, id = uuid."""
    source = F.to_json(F.struct(
        F.col("content"),
        F.date_format("time", "yyyy-MM-dd HH:mm:ss").alias("time"),
        F.col("type"),
        F.col("uuid"),
    ))
    return events.select(F.col("uuid").alias("doc_id"), source.alias("source"))


def metric_documents(metrics: DataFrame) -> DataFrame:
    """One metric document per window: ``{time, interval, count}``, id = window start text."""
    source = F.to_json(F.struct("time", "interval", "count"))
    return metrics.select(F.col("time").alias("doc_id"), source.alias("source"))


def latest_per_id(docs: DataFrame, order: Column | str) -> DataFrame:
    """Keep the last document per id in ``order``, as a bulk request applied in order would."""
    order_col = F.col(order) if isinstance(order, str) else order
    return docs.groupBy("doc_id").agg(F.max_by("source", order_col).alias("source"))


def _post_bulk(url: str, body: str, timeout: float) -> None:
    req = urllib.request.Request(url, data=body.encode("utf-8"),
                                 headers={"Content-Type": "application/x-ndjson"}, method="POST")
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        reply = json.loads(resp.read().decode("utf-8"))
    if reply.get("errors"):
        raise RuntimeError(f"bulk request rejected documents: {str(reply)[:500]}")


def _http_partition_writer(url: str, index: str, doc_type: str | None, batch_size: int,
                           timeout: float):
    def write(rows):
        lines: list[str] = []
        for row in rows:
            action = {"_index": index, "_id": row["doc_id"]}
            if doc_type:
                action["_type"] = doc_type
            lines.append(json.dumps({"index": action}))
            lines.append(row["source"])
            if len(lines) >= 2 * batch_size:
                _post_bulk(url, "\n".join(lines) + "\n", timeout)
                lines = []
        if lines:
            _post_bulk(url, "\n".join(lines) + "\n", timeout)
    return write


def write_documents(docs: DataFrame, target: str, index: str, batch_size: int | None = None,
                    transport: str = "folder", doc_type: str | None = None,
                    timeout: float = 30.0) -> None:
    """Write ``(doc_id, source)`` rows to ``index``; one document per id survives.

    ``target`` is a folder for the ``folder`` transport, or the base URL of a
    search cluster for ``http``.  Rows sharing an id must carry the same
    document (redelivered copies); when several different results share an
    id, reduce them with ``latest_per_id`` first.
    """
    if transport == "folder":
        write_id = time.time_ns()
        (docs.select("doc_id", "source").write
         .mode("append").option("maxRecordsPerFile", batch_size or 0)
         .parquet(f"{target.rstrip('/')}/{index}/write={write_id}"))
    elif transport == "http":
        url = f"{target.rstrip('/')}/_bulk"
        docs.select("doc_id", "source").foreachPartition(
            _http_partition_writer(url, index, doc_type, batch_size or 1000, timeout))
    else:
        raise ValueError(f"unknown transport {transport!r}")


def read_documents(spark: SparkSession, target: str, index: str) -> DataFrame:
    """The documents of a folder-backed index: the newest version of each id."""
    written = spark.read.parquet(f"{target.rstrip('/')}/{index}")
    return latest_per_id(written, "write")
