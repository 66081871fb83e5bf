"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

A vector becomes integers and is cut into equal parts.  Each part position has a codebook,
which Lloyd's algorithm fits in a few rounds: assign every part to its nearest entry, then
move every entry to the mean of its parts.  All of it is integer arithmetic, so the
result doesn't depend on how Spark deals out the rows.

Every part keeps its entry and its exact distance.  If that entry didn't move, the
distance still holds, and no other entry that stayed can have become the nearest; the part is compared only with
the entries that moved.  Parts whose own entry moved are compared with the whole codebook.

A round is one pass over the rows.  Each task returns its rows with their new entries and,
as a last row, the sums that the means need, so Spark adds up a few numbers a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm.tables import read_table
from tempora.llm.vectors import matrix, usable
from tempora.session import work_folder

#: Distances that are computed at once.
DISTANCES = 1_000_000

ASSIGNED = "vec_id long, label {label}, vector array<int>, entries array<int>, distances array<long>, sums array<long>"


def integers(vectors: np.ndarray) -> np.ndarray:
    """1024 times each component, rounded down."""
    return np.floor(vectors * 1024)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` for each part, the first of equal ones, and the squared distance."""
    squares = np.einsum("ij,ij->i", entries, entries)
    best, distance = np.empty(len(parts), np.int64), np.empty(len(parts))
    step = max(1, DISTANCES // len(entries))
    for first in range(0, len(parts), step):
        some = parts[first:first + step]
        # Doubles hold these integers exactly.
        apart = squares - 2 * (some @ entries.T)
        best[first:first + step] = apart.argmin(axis=1)
        distance[first:first + step] = apart.min(axis=1) + np.einsum("ij,ij->i", some, some)
    return best, distance


def reassign(parts: np.ndarray, codebook: np.ndarray, moved: np.ndarray, entry: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """New entries and distances of parts that had ``entry`` at ``distance`` before the entries ``moved``."""
    entry, distance = entry.copy(), distance.copy()
    if not moved.any():
        return entry, distance
    again = moved[entry]
    entry[again], distance[again] = nearest(parts[again], codebook)
    fixed = np.flatnonzero(~again)
    active = np.flatnonzero(moved)
    best, apart = nearest(parts[fixed], codebook[active])
    best = active[best]
    closer = (apart < distance[fixed]) | (apart == distance[fixed]) & (best < entry[fixed])
    entry[fixed[closer]], distance[fixed[closer]] = best[closer], apart[closer]
    return entry, distance


def assignment(codebooks: np.ndarray, moved: np.ndarray, first: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Assign the parts of each row; the last row of a task holds its sums and counts by part and entry."""
    parts, count, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, count, width + 1), np.int64)
        labels = names = None
        for batch in batches:
            labels, names = batch.schema.field("label").type, batch.schema.names
            vectors = matrix(batch["vector"], parts * width)
            if first:
                vectors = integers(vectors)
            cut = vectors.reshape(-1, parts, width)
            known = None if first else (matrix(batch["entries"], parts, np.int64), matrix(batch["distances"], parts))
            entries, distances = np.empty((len(cut), parts), np.int64), np.empty((len(cut), parts))
            for n in range(parts):
                if first:
                    entries[:, n], distances[:, n] = nearest(cut[:, n], codebooks[n])
                else:
                    entries[:, n], distances[:, n] = reassign(cut[:, n], codebooks[n], moved[n], known[0][:, n], known[1][:, n])
                np.add.at(sums[n], entries[:, n], np.hstack([cut[:, n], np.ones((len(cut), 1))]).astype(np.int64))
            yield _rows(batch["vec_id"], batch["label"], vectors, entries, distances, pa.nulls(len(cut), pa.list_(pa.int64())))
        if names:
            none = np.empty((1, 0))
            yield _rows(pa.nulls(1, pa.int64()), pa.nulls(1, labels), none, none, none, _lists(sums.reshape(1, -1), pa.int64()))
    return run


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel().astype(kind.to_pandas_dtype())))


def _rows(vec_id: pa.Array, label: pa.Array, vectors: np.ndarray, entries: np.ndarray, distances: np.ndarray, sums: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [vec_id, label, _lists(vectors, pa.int32()), _lists(entries, pa.int32()), _lists(distances, pa.int64()), sums],
        ["vec_id", "label", "vector", "entries", "distances", "sums"])


def moved_entries(codebooks: np.ndarray, assigned: DataFrame) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; entries without parts stay.

    The driver gets one number for each component of the codebooks, whatever the table's size.
    """
    totals = (assigned.where(F.col("sums").isNotNull()).select(F.posexplode("sums").alias("place", "value"))
              .groupBy("place").agg(F.sum("value").alias("total")).toPandas())
    parts, count, width = codebooks.shape
    sums = np.zeros(parts * count * (width + 1), np.int64)
    sums[totals["place"]] = totals["total"]
    sums = sums.reshape(parts, count, width + 1)
    used = sums[..., -1:] > 0
    return np.where(used, sums[..., :-1] // np.maximum(sums[..., -1:], 1), codebooks)


def compress(embeddings: DataFrame, label: str = "label", vector: str = "embedding", parts: int = 4, entries: int = 256,
             rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Each row's ``entries`` and squared ``distances`` by part, and the codebooks (part, entry, component).

    The codebooks start as the parts of the rows with the least ids.  Rows whose vector is missing or
    not finite are left out.  Shorter vectors count as if zeros followed, up to a length that the parts
    divide.  Fewer rows than ``entries`` give fewer entries, an empty table none.  Components may be up to about 10,000.
    """
    rows = (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
            .where(usable("vector")))
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-size // parts)
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).toArrow()
    codebooks = integers(matrix(first["vector"], parts * width)).reshape(-1, parts, width).swapaxes(0, 1)

    schema = ASSIGNED.format(label=rows.schema["label"].dataType.simpleString())
    folder = work_folder(rows.sparkSession, "vector-codes")
    moved = np.ones(codebooks.shape[:2], bool)
    for number in range(rounds + 1):
        # Written to the shared folder: the next round starts there, also after an executor is lost.
        rows.mapInArrow(assignment(codebooks, moved, number == 0), schema).write.parquet(f"{folder}/{number}")
        assigned = rows.sparkSession.read.schema(schema).parquet(f"{folder}/{number}")
        rows = assigned.where(F.col("sums").isNull())
        if number < rounds:
            after = moved_entries(codebooks, assigned)
            moved, codebooks = (after != codebooks).any(axis=2), after
    return rows.select("vec_id", "label", "entries", "distances"), codebooks


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The code and error of every embedding, with the errors summed by label and a digest of the codebooks."""
    coded, codebooks = compress(read_table(spark, sf_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.astype(np.int64).ravel())).encode()).hexdigest()
    rows = coded.select("vec_id", "label", F.lower(F.concat_ws("", F.transform("entries", lambda e: F.lpad(F.hex(e), 2, "0")))).alias("code"),
                        F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d).alias("error"))
    by_label = rows.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return (rows.join(by_label, F.col("label").eqNullSafe(F.col("same_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
