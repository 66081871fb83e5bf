"""Quality rules against plain counts, and both quality models on texts with known labels."""

from __future__ import annotations

import os
import re
from collections import Counter

from pyspark.sql import functions as F

from tempora.llm.quality_classifier import keep_good_documents, score_documents
from tempora.llm.quality_rules import judge_documents, log_ratios
from tempora.llm.tables import read_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def expected(text: str) -> tuple:
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.encode().split()]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered.update(range(i, i + 5))
    return len(words), sum(len(w.decode()) for w in words), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def labels_of(spark, scale: str = "sf0.001"):
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale), "labels")


def test_rule_counts(spark, documents):
    docs, texts = documents
    odd = {-1: "a b c d e a b c d e a b c d e", -2: "x " * 40, -3: "a b c d e f a b c d", -4: "#\n#\n \n\n#", -5: ""}
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(list(odd.items()), "doc_id long, text string"))
    rows = judge_documents(docs, labels_of(spark).where("quality = 1")).collect()
    texts = texts | odd
    assert len(rows) == len(texts)
    for r in rows:
        counts = expected(texts[r["doc_id"]])
        assert tuple(r[c] for c in COUNTS) == counts
        assert r["base_failed"] == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert r["kept"] == (not r["base_failed"] and r["score"] >= -0.08)


def test_rules_prefer_trusted_wording(spark):
    good = [f"the careful report number {i} explains how rivers shape broad valleys over time" for i in range(2000)]
    bad = [f"win free casino bonus {i} click now buy cheap pills best price hot deal" for i in range(2000)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 2000, 2)], "doc_id long")
    kept = {r["doc_id"] for r in judge_documents(docs, trusted).where("kept").collect()}
    assert kept == set(range(2000))


def test_every_trusted_document_is_learnt(spark):
    """More trusted ids than are handled at once change nothing; rows repeat or lack an id."""
    docs = spark.createDataFrame([(i % 50 or None, f"word{i} word{i % 7} and some more text") for i in range(120)], "doc_id long, text string")
    trusted = spark.createDataFrame([(i,) for i in range(0, 60, 2)] + [(None,), (4,)], "doc_id long")
    whole = log_ratios(docs, trusted)
    assert any(whole) and log_ratios(docs, trusted, 10.0, 8) == whole


def test_classifier_on_held_out_labels(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    labels = labels_of(spark, "sf0.01")
    scored = score_documents(docs, labels)
    assert scored.count() == docs.count()
    judged = scored.where("held_out").join(labels, "doc_id")
    right = judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right >= 0.85
    assert scored.where("score not between 0 and 1 or score is null or predicted <> int(score >= 0.3)").count() == 0


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None), (3, 0), (4, 0), (5, 1), (6, 1)], "doc_id long, quality int")
    assert score_documents(odd_docs, labels).count() == odd_docs.count()
    assert keep_good_documents(odd_docs, labels.where("false")).count() == odd_docs.count()
    assert score_documents(no_docs, labels).count() == keep_good_documents(no_docs, labels).count() == 0
    assert judge_documents(odd_docs, labels.where("quality = 1")).count() == odd_docs.count()
    assert judge_documents(no_docs, labels.where("false")).count() == 0
