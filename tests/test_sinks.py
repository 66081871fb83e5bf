"""Sinks: what any reader of their folders finds after reruns."""

from __future__ import annotations

import glob
import os
import tempfile

from tempora.sinks import documents, text


def test_a_rerun_replaces_the_text_for_any_reader(spark):
    folder = tempfile.mkdtemp(prefix="tempora-text-sink-")
    with open(f"{folder}/_notes", "w", encoding="utf-8") as out:
        out.write("not ours")
    for lines in (["a", "b"], ["b", "c", "c"]):
        text.overwrite_text(spark.createDataFrame([(line,) for line in lines], "line string"), folder)
        assert sorted(r["value"] for r in spark.read.text(folder).collect()) == lines
    assert text.read_text(spark, folder).columns == ["line"]
    assert os.path.exists(f"{folder}/_notes")


def test_documents_are_written_in_batches(spark):
    folder = tempfile.mkdtemp(prefix="tempora-bulk-")
    docs = spark.range(25).selectExpr("cast(id as string) as doc_id", "'{}' as source").coalesce(1)
    documents.write_documents(docs, folder, "index", batch_size=10)
    assert len(glob.glob(f"{folder}/index/write=*/*.parquet")) == 3
    assert documents.read_documents(spark, folder, "index").count() == 25
