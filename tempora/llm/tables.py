"""Reading corpus tables for the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.session import checkpoint_root, prepare

#: The columns of a document table; stages that keep documents return them in this order.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One table of the folder ``sf_dir``."""
    return prepare(spark).read.parquet(f"{sf_dir}/{name}.parquet")


def texts_of(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` alone, with an empty text for a null, whatever other columns ``docs`` has."""
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so lost executors don't undo it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def small_side(ids: DataFrame, most: int = 4_000_000) -> DataFrame:
    """``ids``, a few numbers a row, ready to be joined with a large table.

    Up to ``most`` rows are broadcast, so the large table isn't shuffled; more are joined by a shuffle.
    """
    ids = stored(ids)
    return F.broadcast(ids) if ids.count() <= most else ids
