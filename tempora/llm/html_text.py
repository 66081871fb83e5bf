"""Render HTML pages as text that keeps their layout.

A page is read into a tree, with the end tags that HTML lets authors leave out.
The tree is then written as a browser would show it: hidden parts are skipped,
blocks stand on lines of their own, list items carry bullets or numbers, and the
cells of a table are aligned in columns.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm.tables import read_table

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
UNSEEN = {"head", "script", "style", "title", "noscript", "iframe", "template", "datalist", "object", "audio", "video", "canvas",
          "defs", "desc", "metadata", "annotation", "annotation-xml"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "pre", "blockquote", "table", "figure", "hr", "fieldset"}
BLOCKS = SPACED | {"html", "body", "div", "section", "article", "aside", "nav", "header", "footer", "main", "address", "form", "li", "dt", "dd",
                   "figcaption", "details", "summary", "caption", "legend", "tr", "thead", "tbody", "tfoot", "center"}
#: A start tag closes these open elements, up to the nearest of the elements that bound it.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
          "thead": ({"thead", "tbody", "tfoot"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
          "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, set())}
P_BOUNDS = {"table", "td", "th", "button", "caption", "object"}

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_UNSEEN_STYLE = re.compile(r"(?:^|[;\s])(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
_NUMBER = re.compile(r"\s*(-?\d{1,9})")
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.children = tag, []
        self.attributes: dict[str, str] = {}
        for name, *values in _ATTRIBUTE.findall(attributes) if attributes.strip() else ():
            self.attributes.setdefault(name.lower(), html.unescape("".join(values)))

    @property
    def seen(self) -> bool:
        """Whether a browser shows the element.  ``aria-hidden`` hides it from screen readers only."""
        return self.tag not in UNSEEN and "hidden" not in self.attributes and not _UNSEEN_STYLE.search(self.attributes.get("style", ""))

    def number(self, name: str, default: int) -> int:
        found = _NUMBER.match(self.attributes.get(name, ""))
        return int(found[1]) if found else default


def parse(page: str) -> Node:
    """The tree of a page; unknown end tags are ignored and open elements end with the page."""
    root = Node("html")
    stack = [root]
    at = 0

    def close(tags: set, bounds: set) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                del stack[depth:]
                return
            if stack[depth].tag in bounds:
                return

    while at < len(page):
        found = _TOKEN.search(page, at)
        begin = found.start() if found else len(page)
        if begin > at:
            stack[-1].children.append(html.unescape(page[at:begin]))
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            close({tag}, {"table"} if tag not in ("table", "body", "html") and tag not in BLOCKS else set())
            continue
        if tag == "html":
            continue
        if tag in BLOCKS:
            close({"p"}, P_BOUNDS)
        if tag in CLOSES:
            close(*CLOSES[tag])
        node = Node(tag, found[3])
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.I).search(page, at)
            stop = end.start() if end else len(page)
            node.children.append(html.unescape(page[at:stop]) if tag in ("textarea", "title") else page[at:stop])
            at = page.find(">", stop) + 1 if end else len(page)
            at = at or len(page)
        elif tag not in VOID:
            stack.append(node)
    return root


class Lines:
    """Text being written: words join with one space, blocks break lines, spaced blocks leave a blank line."""

    def __init__(self):
        self.lines, self.current, self.space, self.blank = [], [], False, False
        #: Bullet or number of a list item, written before the item's first text.
        self.mark = ""

    def word(self, text: str) -> None:
        if self.blank and not self.current and self.lines:
            self.lines.append("")
        self.blank = False
        if self.space and self.current:
            self.current.append(" ")
        self.space = False
        self.current.append(self.mark + text)
        self.mark = ""

    def text(self, text: str) -> None:
        parts = _SPACE.split(text)
        for i, part in enumerate(parts):
            if i:
                self.space = True
            if part:
                self.word(part)

    def end(self, blank: bool = False) -> None:
        if self.current:
            self.lines.append("".join(self.current))
            self.current = []
        self.space = False
        self.blank |= blank


def render(root: Node) -> str:
    """All visible text of a tree."""
    return "\n".join(_lines(root))


def _lines(root: Node) -> list[str]:
    out = Lines()
    # A stack of steps instead of recursion, as pages may nest deeply.
    steps: list = [(root, None)]
    while steps:
        node, step = steps.pop()
        if step:
            step()
        elif isinstance(node, str):
            out.text(node)
        elif not node.seen:
            continue
        elif node.tag == "br":
            if not out.current:
                out.blank = True
            out.end()
        elif node.tag == "img":
            out.text(node.attributes.get("alt", ""))
        elif node.tag == "select":
            steps += [(option, None) for option in reversed(_shown_options(node))]
        elif node.tag == "table":
            out.end(True)
            for line in _table(node):
                out.word(line)
                out.end()
            out.end(True)
        elif node.tag in ("pre", "textarea"):
            out.end(node.tag == "pre")
            for line in _plain(node).strip("\n").split("\n"):
                out.word(line.rstrip())
                out.end()
            out.end(node.tag == "pre")
        else:
            block, blank = node.tag in BLOCKS, node.tag in SPACED
            if block:
                out.end(blank)
                steps.append((None, lambda blank=blank: out.end(blank)))
            children = [(child, None) for child in node.children]
            if node.tag in ("ul", "ol"):
                number = node.number("start", 1)
                children = []
                for child in node.children:
                    if isinstance(child, Node) and child.tag == "li" and child.seen:
                        number = child.number("value", number)
                        mark = "- " if node.tag == "ul" else f"{number}. "
                        number += 1
                        children += [(None, lambda mark=mark: _begin_item(out, mark)), *((grandchild, None) for grandchild in child.children),
                                     (None, lambda: _begin_item(out, ""))]
                    else:
                        children.append((child, None))
            steps += reversed(children)
    out.end()
    return out.lines


def _begin_item(out: Lines, mark: str) -> None:
    out.end()
    out.mark = mark


def _shown_options(select: Node) -> list[Node]:
    """The chosen option of a closed list, or all options of an open one, each in a node of its own line."""
    options, nodes = [], list(reversed(select.children))
    while nodes:
        node = nodes.pop()
        if isinstance(node, Node) and node.seen:
            if node.tag == "option":
                options.append(node)
            else:
                nodes += reversed(node.children)
    if "multiple" not in select.attributes and select.number("size", 1) <= 1:
        return ([o for o in options if "selected" in o.attributes][-1:] or options[:1])
    lines = []
    for option in options:
        line = Node("div")
        line.children = option.children
        lines.append(line)
    return lines


def _plain(node: Node) -> str:
    texts, steps = [], [node]
    while steps:
        one = steps.pop()
        if isinstance(one, str):
            texts.append(one)
        elif one.tag == "br":
            texts.append("\n")
        elif one.seen:
            steps += reversed(one.children)
    return "".join(texts)


def _table(table: Node, depth: int = 0) -> list[str]:
    """Rows of a table with its cells padded to columns; text outside of cells comes first."""
    rows, outside, steps = [], [], list(reversed(table.children))
    while steps:
        node = steps.pop()
        if isinstance(node, str):
            outside += [node.strip()] if node.strip() else []
        elif not node.seen:
            continue
        elif node.tag in ("thead", "tbody", "tfoot"):
            steps += reversed(node.children)
        elif node.tag == "tr":
            outside += [c.strip() for c in node.children if isinstance(c, str)]
            rows.append([" ".join(" ".join(_lines(_cell(c))).split()) for c in node.children if isinstance(c, Node) and c.seen])
        else:
            outside.append(" ".join(" ".join(_lines(_cell(node))).split()))
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row[:-1]):
            widths[i] = max(widths[i], len(cell))
    return [o for o in outside if o] + ["  ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip() for row in rows if any(row)]


def _cell(node: Node) -> Node:
    inner = Node("div")
    inner.children = node.children if node.tag in ("td", "th") else [node]
    return inner


def page_texts(pages: DataFrame) -> DataFrame:
    """Visible text of each page: page_id, text.

    A null or empty page gives an empty text; broken markup is read as far as it goes.
    """
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([render(parse(p)) for p in part.column(1).to_pylist()], pa.string())], names=["page_id", "text"])

    source = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    return source.mapInArrow(texts, "page_id long, text string")


def rendered_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The visible text of all pages."""
    return page_texts(read_table(spark, sf_dir, "pages"))
