"""The stages of the corpus pipeline, one after the other on small tables."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tempora.llm.tables import DOCUMENT_COLUMNS, read_table
from tempora.session import prepare


def test_stages_keep_whole_documents_and_pack_all_of_them(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, known = read_table(spark, folder, "documents"), None
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        ids = [r["doc_id"] for r in docs.select("doc_id").collect()]
        assert docs.columns == DOCUMENT_COLUMNS and len(ids) == len(set(ids)), name
        assert known is None or set(ids) <= known, name
        known = set(ids)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == known
    assert len(known) > 50


def test_texts_reach_python_in_small_batches(spark):
    """Each task holds a batch several times over, so large texts come a few at a time."""
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    texts = prepare(spark).range(300, numPartitions=1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    found = [r["size"] for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 30_000_000 and max(found) < 8_000_000
