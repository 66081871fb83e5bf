"""Delete runs of lines that already occurred in an earlier document or further up.

A text is a sequence of line ids.  Prefix doubling names the runs of 1, 2, 4, ...
lines that start at each line: the name of a run of 2n lines comes from the names
of its halves.  Any run is then identified by the two named runs that cover it,
and the positions that share an identity are the suffixes whose common prefix is
at least that long.  Of these positions, all but the first are later copies.

Looking at the shortest runs of ``least_words`` words that start or end at each
line is enough: together they cover every longer repeated run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.llm.tables import DOCUMENT_COLUMNS, read_table, texts_of
from tempora.llm.text_arrays import mix, span_hashes, text_batches, word_spans

_LINE_FEED = np.arange(256) == 10


def line_runs(data: np.ndarray, offsets: np.ndarray, least_words: int) -> tuple[np.ndarray, ...]:
    """The shortest runs of ``least_words`` words in a batch: text, first line, last line, identity.

    Lines without words are left out of the sequence; line numbers count them.
    """
    starts, ends, firsts = word_spans(data, offsets, _LINE_FEED)
    words, _, _ = word_spans(data, offsets)
    counts = np.searchsorted(words, ends) - np.searchsorted(words, starts)
    text = np.searchsorted(firsts, np.arange(len(starts)), side="right") - 1
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    number = breaks[starts] - breaks[offsets[text]]
    told = counts > 0
    text, number, counts, names = text[told], number[told], counts[told], span_hashes(data, starts, ends)[told]
    n = len(names)
    if not n:
        return text, number, number, names
    total = np.concatenate([[0], np.cumsum(counts)])
    # Runs by their first line and, from the last line backwards, by their last line.
    last = np.searchsorted(total, total[:-1] + least_words) - 1
    first = np.searchsorted(total, total[1:] - least_words, side="right") - 1
    begin = np.concatenate([np.arange(n), first])
    end = np.concatenate([last, np.arange(n)])
    whole = (begin >= 0) & (end < n)
    begin, end = begin[whole], end[whole]
    whole = text[begin] == text[end]
    begin, end = np.unique(np.stack([begin[whole], end[whole]]), axis=1)
    length = end - begin + 1
    identity = np.zeros(len(begin), np.uint64)
    size = 1
    while size <= length.max(initial=0):
        covered = (length >= size) & (length < 2 * size)
        identity[covered] = mix(names[begin[covered]] * np.uint64(3) + names[end[covered] + 1 - size]
                                + length[covered].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        longer = np.zeros(n, np.uint64)
        longer[:n - size] = mix(names[:n - size] * np.uint64(5) + names[size:])
        names, size = longer, 2 * size
    return text[begin], number[begin], number[end], identity


def repeated_runs(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Later copies of runs of lines with ``least_words`` words or more: doc_id, first_line, last_line.

    The earliest copy by doc_id and line isn't returned.  Copies may overlap.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_batches(batch.column(1)):
                text, first, last, identity = line_runs(data, offsets, least_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at + text)), pa.array(first.astype(np.int64)), pa.array(last.astype(np.int64)),
                     pa.array(identity.view(np.int64))], names=["doc_id", "first_line", "last_line", "run"])

    found = texts_of(docs).mapInArrow(runs, "doc_id long, first_line long, last_line long, run long")
    earliest = (found.groupBy("run").agg(F.min(F.struct("doc_id", "first_line")).alias("earliest"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").drop("n"))
    return found.join(earliest, "run").where(F.struct("doc_id", "first_line") > F.col("earliest")).drop("run", "earliest")


def without_lines(text: pd.Series, runs: pd.Series) -> pd.Series:
    """Each text without the lines of its runs, given as pairs of first and last line."""
    def left(whole: str, gone: list | None) -> str:
        if gone is None or not len(gone):
            return whole
        lines = whole.split("\n")
        edge = np.zeros(len(lines) + 1, np.int64)
        for run in gone:
            # Another text with the same doc_id may be longer.
            edge[min(run["first_line"], len(lines))] += 1
            edge[min(run["last_line"] + 1, len(lines))] -= 1
        return "\n".join(line for line, depth in zip(lines, np.cumsum(edge)) if not depth)

    return pd.Series([left(t, r) for t, r in zip(text, runs)], dtype=object)


def runs_by_document(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """The later copies of line runs as one list for each doc_id that has any."""
    return repeated_runs(docs, least_words).distinct().groupBy("doc_id").agg(F.collect_list(F.struct("first_line", "last_line")).alias("runs"))


def delete_repeated_lines(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Every document without its later copies of line runs: doc_id, text, runs_deleted.

    A run counts from ``least_words`` words on, so short lines that many
    documents share stay.  A null text becomes an empty one.  Of rows with the
    same doc_id and text, all are treated as one document, which keeps its text
    if it is the earliest.  Documents without a doc_id are left as they are.
    """
    return (texts_of(docs).join(runs_by_document(docs, least_words), "doc_id", "left")
            .select("doc_id", F.pandas_udf(without_lines, T.StringType())("text", "runs").alias("text"), F.coalesce(F.size("runs"), F.lit(0)).alias("runs_deleted")))


def document_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without repeated passages of 50 words or more."""
    return delete_repeated_lines(read_table(spark, sf_dir, "documents"))


def keep_first_passages(docs: DataFrame) -> DataFrame:
    """Documents without repeated passages, with the columns of a document table.

    A document that consists of such passages alone is a copy and is dropped;
    documents that were empty before stay.
    """
    runs = runs_by_document(docs).select(F.col("doc_id").alias("_with_runs"), "runs")
    changed = F.col("runs").isNotNull()
    # The filter and the result both use the rest.  Spark would compute it for each, in a Python worker of its own,
    # if the function weren't marked as nondeterministic.  Texts without runs needn't go to Python at all.
    cut = F.pandas_udf(without_lines, T.StringType()).asNondeterministic()
    rest = cut(F.when(changed, F.coalesce(F.col("text").cast("string"), F.lit(""))), "runs")
    rows = docs.select(*DOCUMENT_COLUMNS).join(runs, F.col("doc_id") == F.col("_with_runs"), "left").withColumn("rest", rest)
    return (rows.where(~changed | F.col("rest").rlike(r"[^\x20\x09-\x0D]"))
            .select("doc_id", F.when(changed, F.col("rest")).otherwise(F.col("text")).alias("text"), "lang", "source",
                    F.when(changed, F.length("rest").cast("long")).otherwise(F.col("n_chars")).alias("n_chars")))
