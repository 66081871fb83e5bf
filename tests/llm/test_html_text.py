"""Visible text of made-up pages, broken ones among them."""

from __future__ import annotations

import pytest

from tempora.llm.html_text import page_texts, parse, render

PAGES = [
    ("<p>a<p>b <b>c</b>", "a\n\nb c"),
    ("<ul><li>x<li>y</ul><ol start=3><li>z</ol>", "- x\n- y\n\n3. z"),
    ("<table><tr><th>n<th>long head<tr><td>1234567<td>2</table>", "n        long head\n1234567  2"),
    ("a<div hidden>no</div><script>x < y</script><span style='display: none'>no</span>b", "ab"),
    ("<pre> a\n  b</pre>", " a\n  b"),
    ("t&amp;u<br>v &lt;w", "t&u\nv <w"),
    ("<title>t</title><img alt='a picture'>", "a picture"),
    ("1 < 2 and 3", "1 < 2 and 3"),
    ("", ""),
    ("<div>" * 3000 + "deep", "deep"),
    ("<b>never closed", "never closed"),
    ("<ul><li><p>first</p></li><li>second</li></ul>", "- first\n\n- second"),
    ("<ol><li><p>first</p><p>more</p></li></ol>", "1. first\n\nmore"),
    ("<ol><li>a</li><li hidden>no</li><li>b</li><li value=7>c</li><li></li></ol>", "1. a\n2. b\n7. c"),
    ("<p title='a hidden gem'>seen</p><p aria-hidden='true'>also seen</p>", "seen\n\nalso seen"),
    ("<p data-x='display: none'>seen</p><p STYLE='color: red; Display:none'>no</p>", "seen"),
    ("a <svg viewBox='0 0 1 1'><title>t</title><path d='M0'/><text x='1'>label</text></svg> b", "a label b"),
    ("<math><mi>x</mi><mo>=</mo><mn>1</mn></math>", "x=1"),
    ("<table><tr>stray<td>a<script>no</script><td>b</table>", "stray\na  b"),
    ("<table><tr><script>no</script><td>a<td>b<tr><td>cc<td>d</table>", "a   b\ncc  d"),
    ("<select><option>a<option selected>b</select>", "b"),
    ("<select multiple><optgroup><option>a<option>b</select>", "a\nb"),
]


@pytest.mark.parametrize("page, text", PAGES)
def test_render(page, text):
    assert render(parse(page)) == text


def test_odd_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, None, "x"), (None, "<p>a", "x"), (2, "", None), (2, "", None)], "page_id long, html string, text string")
    assert sorted((str(r["page_id"]), r["text"]) for r in page_texts(pages).collect()) == [("1", ""), ("2", ""), ("2", ""), ("None", "a")]
    assert page_texts(pages.where("false")).count() == 0
