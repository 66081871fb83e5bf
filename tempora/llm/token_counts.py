"""Count the tokens of every document without keeping the tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm import token_ids
from tempora.llm.tables import read_table, texts_of
from tempora.llm.text_arrays import text_batches


def count_tokens(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of each whole text: doc_id, n_bytes, n_tokens.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file or a SentencePiece
    model, readable on every executor.  Special tokens spelled out in a text
    count as the tokenizer's default has it; none are added.  Each Arrow batch
    is cut into runs of about equal bytes, and long texts are encoded in the
    pieces between which the tokenizer never merges.  A null text counts as
    empty and has 0 tokens.  Repeated rows give repeated results.
    """
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = token_ids.load(tokenizer)
        for batch in batches:
            sizes, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, data, offsets in text_batches(batch.column(1)):
                sizes.append(np.diff(offsets))
                tokens.append(model.count(data, offsets))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(sizes), pa.int64()), pa.array(np.concatenate(tokens), pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    return texts_of(docs, doc_id, text).mapInArrow(lengths, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of ``limit`` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, sf_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
