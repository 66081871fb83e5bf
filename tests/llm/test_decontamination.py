"""Benchmark passages with random word edits are found; other texts are left alone."""

from __future__ import annotations

import random

from tempora.llm.decontamination import drop_contaminated, find_benchmark_passages

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def edited(words: list[str], share: float, rnd: random.Random) -> list[str]:
    words = list(words)
    for _ in range(int(share * len(words))):
        place = rnd.randrange(len(words))
        change = rnd.choice(["replace", "insert", "delete"])
        words[place:place + (change != "insert")] = [] if change == "delete" else [f"new{rnd.randrange(1000)}"]
    return words


def test_edited_items_are_found(spark):
    rnd = random.Random(5)
    common = [f"w{i}" for i in range(3000)]
    items = {i: rnd.choices(common, k=rnd.randrange(12, 60)) for i in range(100)}
    docs = []
    for i, words in items.items():
        around = rnd.choices(common, k=100)
        docs.append((i, " ".join([*around[:50], *edited(words, 0.1, rnd), *around[50:]]).upper()))
        docs.append((1000 + i, " ".join(rnd.choices(common, k=200))))
    docs = spark.createDataFrame([(*d, None, None, None) for d in docs], COLUMNS)
    benchmark = spark.createDataFrame([(i, " ".join(w) + "?") for i, w in items.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_passages(docs, benchmark).collect()}
    assert all(d == i for d, i in found)
    assert len(found) >= 98
    assert find_benchmark_passages(docs, benchmark, slice_bytes=5000).distinct().count() == len(found)
    clean = {r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()}
    assert clean == set(range(1000, 1100)) | (set(items) - {d for d, _ in found})


def test_short_items_and_scripts_without_spaces(spark):
    texts = ["Is it so? Add two AND three, then stop", "add two and then three", "two and", "three add", "他说：今天天气很好，我们去公园散步吧。然后回家", "今天下雨"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], COLUMNS)
    items = spark.createDataFrame([(1, "Add two and three."), (2, "three"), (3, "今天天气很好我们去公园走走吧"), (4, "下雨"), (5, "?!")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["edits"]) for r in find_benchmark_passages(docs, items).collect()}
    assert found == {(0, 1, 0), (0, 2, 0), (1, 2, 0), (3, 2, 0), (4, 3, 2), (5, 4, 0)}
    assert {r["doc_id"] for r in drop_contaminated(docs, items).collect()} == {1, 2, 3, 5}


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    odd_items = spark.createDataFrame([(1, None), (2, ""), (None, "the lazy dog while nine old men watch from a hill"), (3, "too short")],
                                      "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_benchmark_passages(odd_docs, odd_items).collect()} == {(5, None), (6, None)}
    assert drop_contaminated(odd_docs, odd_items.where("false")).count() == odd_docs.count()
    assert drop_contaminated(no_docs, odd_items).count() == 0
