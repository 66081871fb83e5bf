"""Column expressions for text lines.

These run inside the JVM as ordinary Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_visible_char(line: Column) -> Column:
    """True when the line holds a character that is not white space.

    Tabs, spaces and line breaks count as white space, so a tab-only line is
    blank.  Null stays null, which ``where`` treats as false.
    """
    return line.rlike(r"\S")


def strip_trailing(line: Column, sep: str = ",") -> Column:
    """Remove every trailing separator, as a split that drops trailing empty fields does."""
    if len(sep) == 1:
        return F.rtrim(line, F.lit(sep))
    return F.regexp_replace(line, f"(?:{re.escape(sep)})+$", "")


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split on ``sep`` after dropping trailing empty fields; inner empty fields stay.

    ``'a,,b,,'`` gives ``['a', '', 'b']``.  No quoting is understood, so a
    field holding the separator is split.
    """
    return F.split(strip_trailing(line, sep), re.escape(sep), -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based array element, null when out of range (safe under ANSI mode)."""
    return F.get(fields, index)


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: a character outside the Basic Multilingual Plane counts 2."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("bigint")


def equals_ignore_case(text: Column, word: str) -> Column:
    """Case-insensitive equality without trimming: ``' error'`` is not ``'error'``."""
    return F.lower(text) == F.lit(word.lower())


def signed_integer_text(text: Column) -> Column:
    """True for an optional '-' followed by digits only (no spaces, sign '+' or fraction)."""
    return text.rlike(r"^-?[0-9]+\z")
