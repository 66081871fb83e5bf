from __future__ import annotations

import os

import pytest

from tempora.llm.tables import read_table

LONG = "the quick brown fox jumps over the lazy dog while nine old men watch from a green hill " * 3000


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with nulls in every column, empty, repeated and very long texts, and columns named like internal ones."""
    rows = [(1, "one two three four five six seven", "en", "a", 33), (1, "one two three four five six seven", "en", "a", 33),
            (2, None, None, None, None), (3, "", "en", "a", 0), (4, " \t\n ", "en", "a", 4), (5, LONG, "en", "b", len(LONG)),
            (6, LONG, "en", "b", len(LONG)), (None, "a row without an id", "en", "b", 19), (7, "é 日本語 🎉\x00\x85", None, "b", 9)]
    return (spark.createDataFrame([(*r, 7, 8, "x", 9) for r in rows],
                                  "doc_id long, text string, lang string, source string, n_chars long, "
                                  "bucket int, n int, component string, score int"))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def documents(spark):
    """The documents of the smallest tables, and their texts by doc_id."""
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents")
    return docs, {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
