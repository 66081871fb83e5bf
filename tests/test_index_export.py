"""Index exports read from nested folders of JSON Lines files, typed by their mapping."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tables import table_folder

from tempora.plans import index_exports
from tempora.sources import index_export as ix

MAPPING = {"properties": {
    "uuid": {"type": "keyword"}, "time": {"type": "date"}, "bytes": {"type": "long"},
    "ratio": {"type": "double"}, "ok": {"type": "boolean"},
    "host": {"properties": {"name": {"type": "keyword"}, "zone": {"type": "keyword"}}},
}}

# Made-up export documents, including bad lines, for the test.
LINES = {
    "exports/weblog/2026-03-02/a.jsonl": [
        {"_id": "1", "_index": "weblog", "_source": {"uuid": "u1", "time": "2026-03-02T09:18:31Z",
                                                     "bytes": 10, "ratio": 0.5, "ok": True,
                                                     "host": {"name": "n1", "zone": "z1"}}},
        {"_id": "2", "_index": "weblog", "_source": {"uuid": "u2", "bytes": "12k"}},
        "",
    ],
    "exports/weblog/2026-03-03/deeper/b.jsonl": [
        {"_id": "3", "_index": "weblog", "_source": {"uuid": "u3", "time": "03/02/2026"}},
        {"_id": "4", "_index": "weblog", "_source": {"uuid": None, "extra": 1, "host": "flat"}},
        {"_id": "5", "_index": "weblog", "_source": {"uuid": "u5", "ratio": 3, "host": None}},
        '{"_id": "6", "_index": "weblog", "_source": {"uuid": "u6"',
        {"_id": "7", "_index": "audit", "_source": {"who": "x"}},
    ],
}


def _write_tree(root: str) -> None:
    for rel, docs in LINES.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            for doc in docs:
                fh.write((doc if isinstance(doc, str) else json.dumps(doc)) + "\n")


def test_mapping_schema_in_mapping_order():
    schema = ix.mapping_schema(MAPPING)
    assert [f.name for f in schema.fields] == ["uuid", "time", "bytes", "ratio", "ok", "host"]
    assert schema["host"].dataType.simpleString() == "struct<name:string,zone:string>"
    assert schema["time"].dataType.simpleString() == "timestamp"
    with pytest.raises(ValueError):
        ix.mapping_schema({"properties": {"x": {"type": "geo_point"}}})


def test_files_in_nested_folders_are_validated_and_typed(spark):
    root = tempfile.mkdtemp(prefix="tempora-export-")
    _write_tree(root)
    lines = ix.read_export_files(spark, root)
    schemas = {"weblog": ix.mapping_schema(MAPPING)}
    checked = ix.validate_lines(lines, schemas)
    status = {}
    for row in checked.select("line", "status").collect():
        key = json.loads(row["line"])["_id"] if row["status"] != "bad_json" else row["line"][:12]
        status[key] = row["status"]
    assert status["1"] == "ok" and status["5"] == "ok" and status["4"] == "type_mismatch"
    assert status["2"] == "type_mismatch" and status["3"] == "type_mismatch"
    assert status["7"] == "no_mapping"
    assert sorted(v for v in status.values() if v == "bad_json") == ["bad_json", "bad_json"]

    valid = checked.where(F.col("status") == "ok")
    typed = {r["_id"]: r for r in ix.typed_documents(valid, schemas["weblog"]).collect()}
    assert typed["1"]["time"] == dt.datetime(2026, 3, 2, 9, 18, 31)
    assert typed["1"]["host"]["zone"] == "z1" and typed["1"]["bytes"] == 10
    assert typed["5"]["ratio"] == 3.0 and typed["5"]["host"] is None
    only = ix.typed_documents(valid, schemas["weblog"], ["uuid", "bytes"])
    assert only.columns == ["_id", "uuid", "bytes"]
    with pytest.raises(ValueError, match="nope"):
        ix.typed_documents(valid, schemas["weblog"], ["nope"])


def test_empty_path_and_missing_mapping_fail(spark):
    with pytest.raises(ValueError):
        ix.read_export_files(spark, "")
    lines = spark.createDataFrame([("exports/x/a.jsonl", 0, "{}")], "file_path string, line_no int, line string")
    mappings = spark.createDataFrame([("weblog", json.dumps(MAPPING))], "index_name string, mapping string")
    with pytest.raises(ValueError, match="no mapping"):
        index_exports.export_table(lines, mappings, "missing_index", "exports/x")
    with pytest.raises(ValueError):
        index_exports.export_table(lines, mappings, "weblog", "")


def test_lines_that_are_not_one_object_are_bad(spark):
    good = '{"_id": "1", "_index": "weblog", "_source": {"uuid": "u"}}'
    lines = [good, f" {good} ", f"{good} garbage", good + good, good + "}", f"{good}, 1", f"[{good}]", "null", "", None]
    rows = [("exports/weblog/a.jsonl", i, line) for i, line in enumerate(lines)]
    table = spark.createDataFrame(rows, "file_path string, line_no int, line string")
    schemas = ix.load_mappings(spark.createDataFrame([("weblog", json.dumps(MAPPING))], "index_name string, mapping string"))
    checked = ix.validate_lines(table, schemas)
    status = [r["status"] for r in checked.orderBy("line_no").collect()]
    assert status == ["ok", "ok", *["bad_json"] * 8]
    plan = checked.where("status = 'ok'")._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("parsejson") + plan.count("parse_json") <= 2


def _table(spark) -> str:
    lines = [(path, number, doc if isinstance(doc, str) else json.dumps(doc)) for path, docs in LINES.items() for number, doc in enumerate(docs)]
    mappings = [("weblog", json.dumps(MAPPING)), ("unused", json.dumps({"properties": {"a": {"type": "long"}}}))]
    return table_folder(spark, export_lines=(lines, "file_path string, line_no int, line string"),
                        index_mappings=(mappings, "index_name string, mapping string"))


def test_field_audit_counts_every_document_once_a_field(spark):
    got = {(r["index_name"], r["field"]): tuple(r)[2:] for r in index_exports.export_field_audit(spark, _table(spark)).collect()}
    # Mapped, filled, nulls, missing, wrong type; the index has five readable documents.
    assert got == {
        ("weblog", "uuid"): (True, 4, 1, 0, 0), ("weblog", "time"): (True, 1, 0, 3, 1), ("weblog", "bytes"): (True, 1, 0, 3, 1),
        ("weblog", "ratio"): (True, 2, 0, 3, 0), ("weblog", "ok"): (True, 1, 0, 4, 0), ("weblog", "host"): (True, 1, 1, 2, 1),
        ("weblog", "extra"): (False, 1, 0, 4, 0), ("unused", "a"): (True, 0, 0, 0, 0)}


def test_sql_job_counts_the_records_of_its_scan(spark):
    scan = Observation("scan")
    result = index_exports.index_export_sql_job(spark, _table(spark), "weblog", "select uuid from weblog", scan)
    assert sorted(r["uuid"] for r in result.collect()) == ["u1", "u5"]
    assert scan.get["records_consumed"] == 2
