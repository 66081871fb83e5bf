"""Secret scanning on made-up findings; none of the values is a real credential."""

from __future__ import annotations

import hashlib
import random

from tempora.llm.secrets import candidates, common_words, real_secrets, train_filter


def made_up(n: int, seed: int) -> list[tuple]:
    """Texts with a random key each, or with a long word that looks like one."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "".join(rnd.choices("abcdefABCDEF0123456789xyzXYZ", k=32))
        name = "-".join(rnd.choices(["config", "module", "server", "window", "reader"], k=4))
        text = f'the config of a server module: api_key = "{key}" end' if i % 2 else f"see the window reader at {name} for the module"
        rows.append((i, text, "src/main", i % 2, key if i % 2 else name))
    return rows


def test_forest_removes_false_findings(spark):
    schema = "doc_id long, text string, source string, label int, value string"
    known, unseen = (spark.createDataFrame(made_up(200, seed), schema) for seed in (1, 2))
    words = common_words(known)
    assert {"config", "module"} <= set(words)
    forest = train_filter(candidates(known, words).join(known.select("doc_id", "label"), "doc_id"))
    found = real_secrets(candidates(unseen, words), forest).collect()
    wanted = {(i, hashlib.sha256(value.encode()).hexdigest()) for i, _, _, label, value in made_up(200, 2) if label}
    got = {(r["doc_id"], r["value_sha256"]) for r in found}
    assert len(got & wanted) >= 0.95 * len(wanted) and len(got - wanted) <= 5


def test_odd_and_empty_tables(odd_docs, no_docs):
    none = candidates(no_docs, common_words(no_docs))
    assert none.count() == 0 and train_filter(none.selectExpr("*", "1 as label")) is None
    assert real_secrets(none, None).count() == 0
    assert real_secrets(candidates(odd_docs, []), None).count() == 0
