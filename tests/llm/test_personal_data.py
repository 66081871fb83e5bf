"""Personal data against plain regular expressions, and words that reveal it.  All values are made up for the test."""

from __future__ import annotations

import hashlib
import re

from tempora.llm.personal_data import find_personal_data, redact

KINDS = ["email", "ip", "card", "phone"]


def digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(number: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(number)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def expected(text: str) -> tuple:
    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and passes_luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    }
    spans = {k: [m.span() for m in re.finditer(p, text) if ok(m.group())] for k, (p, ok) in tests.items()}
    joined = ",".join(f"{k}:{a}:{b}" for k in KINDS for a, b in spans[k])
    return (*(len(spans[k]) for k in KINDS), hashlib.sha256(joined.encode()).hexdigest())


def found(rows) -> list[tuple]:
    return [(*(r[f"n_{k}"] for k in KINDS), r["base_sha256"]) for r in rows]


ODD = ["a@b.com.x@y.org a@b.com_x@y.org", "1.2.3.4.5.6.7.8 256.1.1.1 1.1.1.1", "4111 1111 1111 1111 4111-1111-1111-1111-2",
       "9" * 5000, "a" * 20000 + "@x.y", "+1 (706) 555-3138 +44 20 7946 0958.", "é🎉 x@y.zz 10.0.0.1 é", "@", "+12", ".a@b.c.",
       "1.2.3.4@x.y.z 00001.2.3.4", "12 4111111111111111", "+1234567890 4111111111111111 3", "", None]


def test_odd_values(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    rows = find_personal_data(docs).orderBy("doc_id").collect()
    assert found(rows) == [expected(t or "") for t in ODD]


def test_whole_table(documents):
    docs, texts = documents
    rows = find_personal_data(docs).collect()
    assert len(rows) == docs.count()
    assert found(rows) == [expected(texts[r["doc_id"]]) for r in rows]


def test_a_word_that_reveals_a_value_is_a_span(spark):
    texts = [f"contact zorblax at zed@example.org about item {i}" for i in range(5)] + [f"contact somebody about item {i}" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    result = find_personal_data(docs)
    first = result.where("doc_id = 0").first()
    assert first["spans"] == "email:19:34,word:8:15"
    assert redact(docs, result).where("doc_id = 0").first()["text"] == "contact [word] at [email] about item 0"
    assert redact(docs, result).where("doc_id = 9").first()["text"] == texts[9]


def test_a_word_far_from_rare_values_reveals_their_kind(spark):
    filler = "plain words about items of the shop " * 20
    texts = [f"Zorblax, hello. {filler}write to person{i}@example.org or (zorblax)." for i in range(5)] + [f"hello. {filler}write or call {i}" for i in range(200)]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        words = [tuple(map(int, s.split(":")[1:])) for s in row["spans"].split(",") if s.startswith("word")]
        assert [text[a:b].lower() for a, b in words] == ["zorblax"] * (2 if row["n_email"] else 0)


def test_odd_and_empty_tables(odd_docs, no_docs):
    assert find_personal_data(odd_docs).count() == odd_docs.count()
    assert find_personal_data(no_docs).count() == 0
