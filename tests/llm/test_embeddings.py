"""Operators on embeddings against plain searches over the same small rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tempora.llm import vector_codes
from tempora.llm.hard_negatives import Codes, hard_negatives, products, scaled
from tempora.llm.hash_forest import nearest_neighbours
from tempora.llm.vectors import rotation

SIZE = 12
SCHEMA = "vec_id long, embedding array<double>, label int, vector int, anchor string, entries int, sums int, rank int"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors around five centres, with repeated ones, a short one and a zero vector."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((5, SIZE))
    rows = {i: centres[i % 5] + rng.standard_normal(SIZE) * 0.7 for i in range(300)}
    rows |= {i: rows[20] for i in range(300, 330)}
    rows[330] = np.zeros(SIZE)
    rows[331] = np.concatenate([rows[7][:9], np.zeros(3)])
    return rows, {i: int(rng.integers(4)) for i in rows}


@pytest.fixture(scope="module")
def embeddings(spark, vectors):
    """The vectors as a table with columns named like internal ones, and rows that can't take part."""
    rows, labels = vectors
    table = [(i, [float(x) for x in (v[:9] if i == 331 else v)], labels[i]) for i, v in rows.items()]
    one = [1.0] * SIZE
    odd = [(400, None, 1), (410, [None] + one[1:], 1), (420, [float("nan")] + one[1:], 2), (430, [float("inf")] + one[1:], 2)]
    return spark.createDataFrame([(*r, 1, "x", 2, 3, 4) for r in table + odd], SCHEMA).repartition(3)


def test_hard_negatives_equal_a_plain_search(embeddings, vectors):
    rows, labels = vectors
    ids = np.array(list(rows))
    whole = np.floor(np.array(list(rows.values())) * 256).astype(np.int64)
    want = []
    for anchor in ids[ids % 10 == 0]:
        score = dict(zip(ids.tolist(), (whole @ whole[list(ids).index(anchor)]).tolist()))
        best = sorted((i for i in score if i != anchor), key=lambda i: (-score[i], i))
        for positive in [i for i in best if labels[i] == labels[anchor]][:5]:
            fit = [i for i in best if labels[i] != labels[anchor] and 50 * score[positive] <= 100 * score[i] <= 95 * score[positive]]
            want += [(anchor, positive, n, i, score[positive], score[i]) for n, i in enumerate(fit[:3], 1)]
    got = [tuple(r) for r in hard_negatives(embeddings, F.col("vec_id") % 10 == 0).collect()]
    assert len(want) > 200
    assert sorted(got) == sorted(want)


def test_intervals_hold_every_score():
    rng = np.random.default_rng(1)
    rows = scaled(np.vstack([rng.standard_normal((200, SIZE)), np.zeros((1, SIZE)), np.eye(SIZE) * 900, rng.standard_normal((5, SIZE)) * 1e-3]))
    middle, half = Codes(rows, np.hstack([rotation(SIZE, 0), rotation(SIZE, 1)])).interval(rows)
    assert (np.abs(products(rows, rows) - middle) <= half).all()


def test_scores_beyond_doubles_are_exact():
    big = np.array([[2.0 ** 30, 1.0]])
    assert products(big, big)[0, 0] == 2 ** 60 + 1


def test_neighbours_have_exact_scores_and_are_mostly_the_nearest(embeddings, vectors):
    rows, _ = vectors
    found = {}
    for r in nearest_neighbours(embeddings, F.col("vec_id") % 5 == 0, count=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == {i for i in rows if i % 5 == 0 and rows[i].any()}
    hits = 0
    for query, near in found.items():
        scores = {i: float(v @ rows[query]) for i, v in rows.items() if i != query and v.any()}
        assert len(near) == 10 and near == sorted(near, key=lambda pair: (-pair[1], pair[0]))
        assert all(abs(score - scores[i]) < 1e-9 for i, score in near)
        tenth = sorted(scores.values())[-10]
        hits += sum(score >= tenth - 1e-9 for _, score in near)
    assert hits >= 0.9 * 10 * len(found)


def test_few_rows_are_all_neighbours(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [0.5, 0.5], 1), (2, [0.5, 0.5], 2), (3, [-1.0, 0.0], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = [(r["vec_id"], r["score"]) for r in nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert got == [(1, 0.5), (2, 0.5), (3, -1.0)]


def test_codes_equal_plain_rounds(embeddings, vectors):
    rows, labels = vectors
    whole = np.floor(np.array([rows[i] for i in sorted(rows)]) * 1024).astype(np.int64).reshape(-1, 4, 3)
    books = whole[:16].swapaxes(0, 1).copy()
    for number in range(5):
        apart = ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
        entry = apart.argmin(axis=2)
        for part in range(4):
            for n in range(16):
                own = whole[entry[:, part] == n, part]
                if len(own) and number < 4:
                    books[part, n] = own.sum(axis=0) // len(own)
    coded, codebooks = vector_codes.compress(embeddings, entries=16)
    got = {r["vec_id"]: (r["label"], r["entries"], r["distances"]) for r in coded.collect()}
    assert (codebooks == books).all()
    assert got == {i: (labels[i], entry[n].tolist(), apart[n].min(axis=1).tolist()) for n, i in enumerate(sorted(rows))}


def test_only_moved_entries_are_compared_again():
    rng = np.random.default_rng(3)
    parts, before = rng.integers(-20, 20, (500, 3)).astype(float), rng.integers(-20, 20, (30, 3)).astype(float)
    after = before.copy()
    after[[2, 9, 17]] = before[[5, 11, 4]]  # equal entries: ties go to the lower number
    moved = (after != before).any(axis=1)
    got = vector_codes.reassign(parts, after, moved, *vector_codes.nearest(parts, before))
    for one, other in zip(got, vector_codes.nearest(parts, after)):
        assert (one == other).all()


def test_empty_tables(embeddings):
    none = embeddings.where("false")
    assert hard_negatives(none, F.lit(True)).count() == 0
    assert nearest_neighbours(none, F.lit(True)).count() == 0
    coded, codebooks = vector_codes.compress(none)
    assert coded.count() == 0 and codebooks.size == 0
