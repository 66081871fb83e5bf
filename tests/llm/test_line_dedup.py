"""Repeated runs of lines on small made-up texts and against a plain search."""

from __future__ import annotations

from tempora.llm.line_dedup import delete_repeated_lines, keep_first_passages

PASSAGE = "\n".join(f"line {i} of a passage that several documents share word for word" for i in range(6))


def expected(texts: dict[int, str], least_words: int = 50) -> dict[int, str]:
    """Texts without each shortest run of ``least_words`` words, by its first or last line, that occurred before."""
    seen, result = {}, {}
    for doc_id in sorted(texts):
        lines = texts[doc_id].split("\n")
        told = [i for i, line in enumerate(lines) if line.encode().split()]
        counts = [len(lines[i].encode().split()) for i in told]
        runs = set()
        for a in range(len(told)):
            for b in range(a, len(told)):
                if sum(counts[a:b + 1]) >= least_words:
                    runs.add((a, b))
                    break
            for b in range(a, -1, -1):
                if sum(counts[b:a + 1]) >= least_words:
                    runs.add((b, a))
                    break
        gone = set()
        for a, b in sorted(runs):
            key = tuple(lines[i] for i in told[a:b + 1])
            if key in seen:
                gone.update(range(told[a], told[b] + 1))
            seen.setdefault(key, doc_id)
        result[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return result


def test_whole_table(documents):
    docs, texts = documents
    # Texts of many lines take the plain search too long.
    short = {d: t for d, t in texts.items() if t.count("\n") < 300}
    rows = delete_repeated_lines(docs.where(docs.doc_id.isin(list(short)))).collect()
    assert {r["doc_id"]: r["text"] for r in rows} == expected(short)


def test_later_passage_goes(spark):
    texts = {1: f"start\n{PASSAGE}\nend", 2: f"other\n\n{PASSAGE}\nrest", 3: PASSAGE, 4: f"a\nshort line\n{PASSAGE[:200]}", 5: "a\nshort line"}
    docs = spark.createDataFrame([(d, t, None, None, None) for d, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    assert {r["doc_id"]: r["text"] for r in delete_repeated_lines(docs).collect()} == {
        1: texts[1], 2: "other\n\nrest", 3: "", 4: texts[4], 5: texts[5]}
    kept = keep_first_passages(docs).collect()
    assert sorted((r["doc_id"], r["n_chars"]) for r in kept if r["doc_id"] < 4) == [(1, None), (2, 11)]


def test_texts_go_to_python_once(spark):
    """Each further evaluation takes Python workers of its own, and their memory."""
    docs = spark.createDataFrame([(d, PASSAGE, None, None, None) for d in range(3)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    plan = keep_first_passages(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_odd_and_empty_tables(odd_docs, no_docs):
    assert delete_repeated_lines(odd_docs).count() == odd_docs.count()
    assert sorted(str(r["doc_id"]) for r in keep_first_passages(odd_docs).collect()) == ["1", "1", "2", "3", "4", "5", "7", "None"]
    assert delete_repeated_lines(no_docs).count() == keep_first_passages(no_docs).count() == 0
