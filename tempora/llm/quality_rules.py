"""Judge documents by simple counts and by how much their wording resembles trusted texts.

Words and word pairs are hashed into buckets.  Two multinomials over the buckets
are estimated, one from trusted documents and one from the whole corpus.  A
document's score is the mean log-likelihood ratio of its words and pairs, so it
doesn't depend on the document's length.  Everything runs as SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm.columns import let
from tempora.llm.tables import SPACE, read_table, stored, texts_of

BUCKETS = 1 << 14


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.filter(F.split(text, SPACE + "+"), lambda w: w != "")


def hashed_grams(hashes: Column) -> Column:
    """Buckets of all words and of all pairs of neighbouring words, from the words' hashes."""
    pairs = F.zip_with(hashes, F.slice(hashes, 2, F.greatest(F.size(hashes), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    pairs = F.filter(pairs, lambda p: p.isNotNull())
    return F.transform(F.concat(hashes, F.slice(pairs, 1, F.greatest(F.size(hashes) - 1, F.lit(0)))), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def repeated_words(hashes: Column) -> Column:
    """Number of words inside five-word windows that occur twice or more in the text."""
    starts = F.sequence(F.lit(0), F.size(hashes) - 5)
    windows = F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(5))))

    def covered(found: Column) -> Column:
        # Equal windows are neighbours once sorted; their positions, sorted again, give the words covered.
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        n = F.size(placed)
        same = lambda p, i, j: F.coalesce(F.get(p, j)["h"] == F.get(p, i)["h"], F.lit(False))
        twice = let(placed, lambda p: F.filter(F.transform(p, lambda x, i: F.when(same(p, i, i - 1) | same(p, i, i + 1), x["i"])), lambda i: i.isNotNull()))
        return let(F.sort_array(twice), lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(5), F.coalesce(F.get(p, i + 1) - x, F.lit(5)))), F.lit(0), lambda a, b: a + b))

    count = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))
    return F.when(F.size(hashes) >= 6, count).otherwise(F.lit(0)).cast("long")


def word_hashes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the hash of each word."""
    return texts_of(docs).withColumn("hashes", F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)))


def log_ratios(docs: DataFrame, trusted: DataFrame, smoothing: float = 10.0, ids_at_once: int = 4_000_000) -> list[float]:
    """Log ratio of each bucket's share in the trusted documents to its share in all of them.

    ``trusted`` has the doc_ids of trusted documents.  Only counts per bucket
    reach the driver.  Without trusted documents all ratios are 0.  Every document is counted
    once.  Trusted ids are broadcast, so no text is shuffled; if there are more than about
    ``ids_at_once``, ids and documents are dealt into parts by a hash of the id and counted part by part.
    """
    ids = stored(trusted.select("doc_id").distinct())
    parts = max(1, math.ceil(ids.count() / ids_at_once))
    in_trusted, in_all = [0] * BUCKETS, [0] * BUCKETS
    for part in range(parts):
        chosen = F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == part
        marked = (word_hashes(docs).where(chosen)
                  .join(F.broadcast(ids.where(chosen).withColumn("trusted", F.lit(1))), "doc_id", "left"))
        counts = (marked.select("trusted", F.explode(hashed_grams(F.col("hashes"))).alias("bucket"))
                  .groupBy("bucket").agg(F.count("trusted").alias("t"), F.count(F.lit(1)).alias("n")))
        for c in counts.collect():
            in_trusted[c["bucket"]] += c["t"]
            in_all[c["bucket"]] += c["n"]
    target, raw = sum(in_trusted), sum(in_all)
    ratios = [0.0] * BUCKETS
    if target:
        for bucket, (t, n) in enumerate(zip(in_trusted, in_all)):
            if n:
                share = n / raw
                ratios[bucket] = math.log((t + smoothing * BUCKETS * share) / (target + smoothing * BUCKETS) / share)
    return ratios


def judge_documents(docs: DataFrame, trusted: DataFrame, least_score: float = -0.08) -> DataFrame:
    """Counts, score and verdict for every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and score.  ``base_failed`` marks documents of fewer than
    10 words or with more than a fifth of their words in repeated five-word
    windows.  Others are kept if their score reaches ``least_score``.  A null
    text has no words and fails.  Repeated rows give repeated results.
    """
    ratios = log_ratios(docs, trusted)
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    length_without = lambda marks: F.length(F.translate("text", marks, ""))
    scored = F.aggregate(hashed_grams(F.col("hashes")), F.lit(0.0), lambda total, b: total + F.get(F.lit(ratios), b))
    counted = word_hashes(docs).select(
        "doc_id",
        F.size("hashes").cast("long").alias("n_words"),
        length_without(" \t\n\x0b\f\r").cast("long").alias("word_chars"),
        (F.length("text") - length_without("#*$%&|<>")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("hashes")).alias("n_repeat_words"),
        (scored / F.greatest(2 * F.size("hashes") - 1, F.lit(1))).alias("score"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= least_score))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"))


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every document; documents labelled as good are the trusted ones."""
    trusted = read_table(spark, sf_dir, "labels").where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id"))
    return judge_documents(read_table(spark, sf_dir, "documents"), trusted)
