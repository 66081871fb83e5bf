"""Tell leaked secrets from other long strings with a random forest.

Candidates are long runs of key characters.  A forest that was trained on
labelled findings removes the false ones by their length, their changes between
kinds of characters, how much of them a dictionary covers, the path of the text
and the words beside them.  Search, features and forest all run in the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.columns import matches
from tempora.llm.tables import SPACE, texts_of

CANDIDATE = r"(?<![A-Za-z0-9+/_=\-])[A-Za-z0-9+/_=\-]{16,}+"
#: The forms that common providers give their keys.
KNOWN_FORM = (r"^(?:A[KS]IA[A-Z0-9]{16}$|gh[oprsu]_[A-Za-z0-9]{36}|github_pat_[A-Za-z0-9]{22}_|glpat-[A-Za-z0-9_\-]{20}|xox[abeprs]-[A-Za-z0-9]{10}|"
              r"[rs]k_(?:live|test)_[A-Za-z0-9]{16}|AIza[A-Za-z0-9_\-]{35}$|npm_[A-Za-z0-9]{36}|hf_[A-Za-z]{34}$|eyJhbGciO)")
_NAME = r"(?:token|secret|passw|api.?key|credential|auth)"
FEATURES = ["length", "transitions", "digits", "capitals", "variety", "dictionary", "assigned", "quoted", "named", "sample", "test_path"]


def common_words(docs: DataFrame, size: int = 2000) -> list[str]:
    """The dictionary: the ``size`` most frequent lower-case words of three to twelve letters; ties by word."""
    words = texts_of(docs).select(F.explode(F.split(F.lower("text"), SPACE + "+")).alias("word"))
    counted = words.where(F.length("word").between(3, 12)).groupBy("word").count().where(F.col("word").rlike(r"^\p{L}+$"))
    return [r["word"] for r in counted.orderBy(F.desc("count"), "word").limit(size).collect()]


def candidates(docs: DataFrame, dictionary: list[str], path: str = "source") -> DataFrame:
    """Possible secrets of all texts with their features: doc_id, start, end, value, before and ``FEATURES``.

    ``path`` names the column that says where a text comes from.  Null texts have none.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"))
    found = texts.select("doc_id", "path", F.explode(F.transform(matches(F.col("text"), CANDIDATE), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        F.col("text").substr(F.greatest(s["start"] - 31, F.lit(1)), F.least(s["start"], F.lit(32))).alias("before"),
        F.col("text").substr(s["end"] + 1, F.lit(16)).alias("after")))).alias("f")).select("doc_id", "path", "f.*")
    share = lambda pattern: F.length(F.regexp_replace("value", pattern, "")) / F.length("value")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[a-z]+", "a"), "[A-Z]+", "B"), "[0-9]+", "1")
    known = F.filter(F.split(F.lower("value"), "[^a-z]+"), lambda w: F.array_contains(F.lit(dictionary or [""]), w))
    flag = lambda column, pattern: F.col(column).rlike(pattern).cast("double")
    return found.select(
        "doc_id", "start", "end", "value", "before",
        F.length("value").cast("double").alias("length"),
        (F.length(kinds) / F.length("value")).alias("transitions"),
        share("[^0-9]").alias("digits"), share("[^A-Z]").alias("capitals"),
        (F.size(F.array_distinct(F.split("value", ""))) / F.length("value")).alias("variety"),
        (F.aggregate(known, F.lit(0), lambda n, w: n + F.length(w)) / F.length("value")).alias("dictionary"),
        (F.col("before").rlike(r"[=:]\s*[\"']?$") | F.col("value").rlike("^[A-Za-z0-9_\\-]+=[^=]")).cast("double").alias("assigned"),
        flag("before", r"[\"']$").alias("quoted"),
        (F.col("before").rlike(f"(?i){_NAME}") | F.col("value").rlike(f"(?i)^[A-Za-z0-9_\\-]*{_NAME}[A-Za-z0-9_\\-]*=[^=]")).cast("double").alias("named"),
        (F.col("before").rlike("(?i)example|sample|dummy") | F.col("value").rlike("(?i)example|x{6}")).cast("double").alias("sample"),
        flag("path", r"(?i)(?:^|[/_.\-])(?:tests?|docs?|examples?|fixtures?)(?:[/_.\-]|$)").alias("test_path"))


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(rows)


def train_filter(findings: DataFrame, most_rows: int = 20_000, trees: int = 30, depth: int = 6) -> RandomForestClassificationModel | None:
    """A forest trained on labelled findings: ``FEATURES`` and ``label``, 1 for a real secret.

    At most ``most_rows`` findings of each label are used, picked by a hash of
    their values.  Without findings of both labels there's no forest.
    """
    picked = [findings.where(F.col("label") == label).orderBy(F.xxhash64("value", "doc_id", "start")).limit(most_rows) for label in (0, 1)]
    rows = picked[0].unionByName(picked[1]).select(*FEATURES, F.col("label").cast("double").alias("label"))
    if rows.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featuresCol="features", labelCol="label").fit(_assembled(rows))
    # The fitted model refers to its training data and would carry that into every scoring task; a copy doesn't.
    return forest.copy()


def real_secrets(found: DataFrame, forest: RandomForestClassificationModel | None, threshold: float = 0.5) -> DataFrame:
    """The candidates that the forest takes for secrets: doc_id, start, end, value_sha256, score; all, with score 1, without a forest.

    A value in the form of a provider's keys is a secret whatever the forest has learned, unless it's marked as a sample.
    """
    if forest is None:
        scored = found.withColumn("score", F.lit(1.0))
    else:
        known = F.col("value").rlike(KNOWN_FORM) & (F.col("sample") == 0)
        scored = forest.transform(_assembled(found)).withColumn("score", F.when(known, 1.0).otherwise(F.get(vector_to_array("probability"), F.lit(1))))
    return scored.where(F.col("score") >= threshold).select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), "score")
