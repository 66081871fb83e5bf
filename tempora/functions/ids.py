"""Stable identifiers derived from a record's source identity.

A random id per event would change on every retry and break idempotent
writes, so ids are name-based: the same source record always gets the same
id, on any executor and in any rerun.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_based_uuid(*parts: Column) -> Column:
    """A version-5-style UUID string from the SHA-1 of the joined parts."""
    h = F.sha1(F.concat_ws("\u0001", *[p.cast("string") for p in parts]))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )
