"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

from itertools import combinations

from tempora.llm import near_duplicates
from tempora.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def shingle_set(text: str) -> set:
    words = text.translate(LOWER).encode().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def expected(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    sets = {d: shingle_set(t) for d, t in texts.items()}
    component = {d: d for d in texts}
    for a, b in combinations(sorted(texts), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = {d: low if c == high else c for d, c in component.items()}
    return {d: (len(sets[d]), component[d]) for d in texts}


def groups(docs) -> dict[int, tuple[int, int]]:
    rows = near_duplicate_groups(docs).collect()
    assert all(r["kept"] == (r["doc_id"] is not None and r["doc_id"] == r["component_id"]) for r in rows)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}


def test_whole_table(documents):
    docs, texts = documents
    assert groups(docs) == expected(texts)


def test_chain_of_edits(spark):
    """Each text differs from the one before by some words, so only neighbours are similar and one group holds all."""
    words = [f"w{i}" for i in range(400)]
    texts = {}
    for i in range(30):
        texts[i] = " ".join(words)
        words = words[12:] + [f"n{i}x{k}" for k in range(12)]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = groups(docs)
    assert found == expected(texts)
    assert {c for _, c in found.values()} == {0}


def test_plan_of_remaining_comparisons_stays_small(spark, monkeypatch):
    """The driver holds every plan, so a step must not repeat the steps before it."""
    plans, compare = [], near_duplicates.remaining_links
    monkeypatch.setattr(near_duplicates, "remaining_links", lambda *args: plans.append(compare(*args)) or plans[-1])
    near_duplicate_groups(spark.createDataFrame([(i, "one text that occurs three times") for i in range(3)], "doc_id long, text string"))
    assert 0 < len(plans) and plans[0]._jdf.queryExecution().optimizedPlan().toString().count("Join ") <= 4


def test_odd_and_empty_tables(odd_docs, no_docs):
    found = groups(odd_docs)
    assert found[2] == (0, 2) and found[3] == (0, 3) and found[4] == (0, 4)
    assert found[1] == (3, 1) and found[6] == (found[5][0], 5) and found[None][1] is None
    kept = keep_one_of_each_group(odd_docs)
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    # A row without a doc_id can't be linked with others, so it stays.
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [1, 1, 2, 3, 4, 5, 7, None]
    assert near_duplicate_groups(no_docs).count() == 0
