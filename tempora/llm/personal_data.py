"""Find personal data, and the words that give it away.

Addresses, card numbers and phone numbers are found by pattern.  A word in the same
document can reveal such a value even when the value is removed.  How much a word
reveals is estimated from the documents of the whole corpus: the information content
of a value is -log p(value), and a word beside it leaves -log p(value | word).  Most
values are too rare for that, so words are also weighed against the kind of value.
Words that disclose more than the allowed share of the information are spans of
their own.  All steps are SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm.columns import let, matches
from tempora.llm.tables import read_table, small_side, stored, texts_of

# Possessive repeats and a look at the character before keep long runs of one kind of character linear.
_LOCAL = r"A-Za-z0-9._%+\-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9\-]++(?:\.[A-Za-z0-9\-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20\-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9\-]+[0-9]"
_PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Words of three letters or more with any punctuation around them, but no parts of addresses.
_EDGES = r"(?<![\p{L}\p{N}@._%+\-])", r"(?![\p{L}\p{N}@_%+]|[.\-][\p{L}\p{N}])"
WORD = r"(?=[\p{L}'\-]{3})\p{L}++(?:['\-]\p{L}++)*+".join(_EDGES)
KINDS = ["email", "ip", "card", "phone"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the Luhn formula."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.coalesce(d.try_cast("int"), F.lit(0)) * (1 + i % 2))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def found_values(text: Column) -> dict[str, Column]:
    """The spans of each kind of personal data, in order of their start."""
    length = lambda s: F.length(_digits(s["value"]))
    return {
        "email": matches(text, EMAIL),
        "ip": F.filter(matches(text, IP), lambda s: s["value"].rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
        "card": F.filter(matches(text, CARD), lambda s: length(s).between(13, 19) & _passes_luhn(_digits(s["value"]))),
        "phone": F.filter(matches(text, PHONE), lambda s: length(s).between(9, 15)),
    }


def _listed(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))


def _word_ids(text: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)))


def revealing_words(found: DataFrame, texts: DataFrame, disclosure: float = 0.8, support: int = 3, chance: float = 1e-3) -> DataFrame:
    """Words that disclose a personal value of their document: doc_id and words, with start and end of every occurrence.

    ``found`` has doc_id and values (kind, value and place).  A word discloses the share
    1 - log p(value | word) / log p(value) of the value's information; p counts documents.  A word
    that shares fewer than ``support`` documents with a value is judged by the value's kind alone.
    Words that would meet a value or kind that often by a ``chance`` this high say nothing.
    """
    values = found.select("doc_id", F.explode("values").alias("v")).select("doc_id", "v.kind", F.xxhash64(F.lower("v.value")).alias("value")).distinct()
    repeated = small_side(values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= support).select("value"))
    keys = stored(values.select("doc_id", F.xxhash64("kind").alias("key")).union(values.join(repeated, "value").select("doc_id", F.col("value").alias("key"))).distinct())
    held = small_side(keys.groupBy("doc_id").agg(F.collect_list("key").alias("keys")))
    pairs = texts.join(held, "doc_id").select("doc_id", "keys", F.explode(_word_ids(F.col("text"))).alias("word")).select("doc_id", F.explode("keys").alias("key"), "word")
    joint = pairs.groupBy("key", "word").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= support)
    words = texts.select(F.explode(_word_ids(F.col("text"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_word"))
    whole = -F.log(F.least(F.col("n_key") / F.lit(texts.count() + 1.0), F.lit(1.0)))
    left = -F.log(F.least(F.col("together") / F.col("n_word"), F.lit(1.0)))
    telling = (joint.join(words, "word").join(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n_key")), "key")
               .where((left <= (1 - disclosure) * whole) & (F.col("together") * whole >= -math.log(chance))).select("key", "word"))
    told = small_side(pairs.join(small_side(telling), ["key", "word"]).groupBy("doc_id").agg(F.collect_set("word").alias("told")))
    # Only the telling words are placed, as placing every word of a long text takes the square of its length.
    forms = F.array_distinct(F.filter(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda w: F.array_contains("told", F.xxhash64(F.lower(w)))))
    pattern = F.concat(F.lit(_EDGES[0] + "(?:(?!)"), F.array_join(F.transform(forms, lambda w: F.concat(F.lit("|"), w)), ""), F.lit(")" + _EDGES[1]))
    places = let(pattern, lambda p: F.transform(matches(F.col("text"), p), lambda w: F.struct(w["start"].alias("start"), w["end"].alias("end"))))
    return (texts.join(told, "doc_id").select("doc_id", places.alias("words"))
            .groupBy("doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("words")))).alias("words")))


def find_personal_data(docs: DataFrame, disclosure: float = 0.8) -> DataFrame:
    """Personal data in every whole text.

    Returns doc_id, the number of e-mail addresses, IP addresses, card numbers
    and phone numbers, ``base_sha256`` over their spans, and ``spans``: those and
    the revealing words, each as kind:start:end in characters.  A null text
    counts as empty.  Rows of one doc_id share the revealing words found in any.
    """
    texts = texts_of(docs)
    found = texts.select("doc_id", *(spans.alias(kind) for kind, spans in found_values(F.col("text")).items()))
    values = F.concat(*(F.transform(k, lambda s, kind=k: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
                        for k in KINDS))
    found = stored(found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS),
                                F.concat(*(_listed(k, F.col(k)) for k in KINDS)).alias("base"), values.alias("values")))
    words = revealing_words(found.where(F.size("values") > 0), texts, disclosure)
    outside = F.filter("words", lambda w: ~F.exists("values", lambda v: (w["start"] < v["end"]) & (v["start"] < w["end"])))
    more = F.coalesce(_listed("word", outside), F.array().cast("array<string>"))
    return (found.join(words, "doc_id", "left")
            .select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2(F.array_join("base", ","), 256).alias("base_sha256"),
                    F.array_join(F.concat("base", more), ",").alias("spans")))


def redact(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id`` and text with each span of ``found`` replaced by its kind in brackets; of overlapping spans the first counts."""
    spans = F.transform(F.filter(F.split("spans", ","), lambda s: s != ""), lambda s: let(F.split(s, ":"), lambda p: F.struct(
        F.get(p, F.lit(1)).cast("int").alias("start"), F.get(p, F.lit(2)).cast("int").alias("end"), F.get(p, F.lit(0)).alias("kind"))))
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    step = lambda a, s: F.when(s["start"] < a["at"], a).otherwise(F.struct(
        s["end"].alias("at"), F.concat(a["out"], F.col("text").substr(a["at"] + 1, s["start"] - a["at"]), F.lit("["), s["kind"], F.lit("]")).alias("out")))
    joined = texts_of(docs).join(found.select("doc_id", "spans").dropDuplicates(["doc_id"]), "doc_id", "left")
    done = F.aggregate(F.sort_array(F.coalesce(spans, F.array().cast("array<struct<start:int,end:int,kind:string>>"))), state, step)
    return joined.select("doc_id", let(done, lambda d: F.concat(d["out"], F.col("text").substr(d["at"] + 1, F.length("text")))).alias("text"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data and revealing words in every document."""
    return find_personal_data(read_table(spark, sf_dir, "documents"))
