"""Token counts and packed sequences against the tokenizer library itself."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tempora.llm.packing import Bm25Index, pack_documents, pack_shard
from tempora.llm.token_counts import count_tokens

ODD = ["", "<|endoftext|>", "a <|endoftext|> b", "it's  we'll  x   y '!s don't.'s", "\n\n  a \t b  ", "x" * 3000, "a　 b", "1234 5.6,7 " * 20,
       "“quoted” 日本語 text 🎉🎉 ok", " lead", "trail   ", "I'll'LL!'s (it's) a'b", "\x1c a \x1d", "é à  ñ ", "\x85 x\u0085 y"]


def test_token_counts(spark, documents, tokenizer):
    docs, texts = documents
    odd = {-1 - i: t for i, t in enumerate(ODD)}
    rows = count_tokens(docs.select("doc_id", "text").union(spark.createDataFrame(list(odd.items()), "doc_id long, text string")), tokenizer).collect()
    model, texts = Tokenizer.from_file(tokenizer), texts | odd
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in rows} == {
        d: (len(t.encode()), len(model.encode(t, add_special_tokens=False).ids)) for d, t in texts.items()}


def test_packing_is_a_round_trip(documents, tokenizer):
    docs, texts = documents
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, tokenizer, shard_tokens=30_000).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    model = Tokenizer.from_file(tokenizer)
    assert set(pieces) == set(texts)
    for doc_id, text in texts.items():
        ids, at = np.array([*model.encode(text, add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[doc_id], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids) and r["length"] > 0
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:at])
        assert at == len(ids)
    short = 0
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 2048
        short += at < 2048
    assert short <= docs.rdd.getNumPartitions()


def test_similar_documents_share_a_window(spark, tokenizer):
    topics = ["tide harbour anchor sailor reef lagoon", "violin sonata cello tempo chord aria"]
    texts = [" ".join(f"{w} {i}" for w in topics[i % 2].split() * 4) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    windows = defaultdict(set)
    for r in pack_documents(docs, tokenizer, window=256).collect():
        windows[r["sequence_id"]].add(r["doc_id"] % 2)
    assert sum(len(found) == 1 for found in windows.values()) >= 0.7 * len(windows)


def test_a_document_taken_within_a_window_brings_its_neighbours():
    words = np.array([1, 2, 3, 2], np.uint64) << np.uint64(24)
    order = [doc for doc, *_ in pack_shard(Bm25Index(words, np.arange(5)), np.full(4, 3), 12, 0)]
    assert order == [0, 1, 3, 2]


def test_odd_and_empty_tables(odd_docs, no_docs, tokenizer):
    assert count_tokens(odd_docs, tokenizer).count() == odd_docs.count()
    packed = pack_documents(odd_docs, tokenizer)
    assert packed.where("doc_id in (2, 3)").selectExpr("sum(length)").first()[0] == 2
    assert packed.where("start = 0").count() == odd_docs.count()
    assert count_tokens(no_docs, tokenizer).count() == pack_documents(no_docs, tokenizer).count() == 0
