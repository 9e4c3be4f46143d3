"""Small constant lookups as map expressions (kept inside generated code, no join)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup_column(col: Column, mapping: dict, default) -> Column:
    """The mapped value of ``col``, or ``default`` for unlisted and null values."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), F.lit(default))
