"""Joins and per-key choices shared by the jobs.

Joins are written as plain equi-joins: Spark plans a broadcast when it can
measure a side as small (``spark.sql.autoBroadcastJoinThreshold``, and again
at run time under adaptive execution), otherwise a sort-merge join whose
skewed partitions adaptive execution splits.  No side is broadcast by hand
unless its size is bounded by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per key: the one smallest in ``order`` (ascending, field by field).

    Computed as ``min(struct(order..., keep...))``, an ordinary aggregate that
    Spark combines map-side, so a key repeated in many files costs one
    partial row per task rather than a shuffle of all its copies.
    """
    fields = list(dict.fromkeys([*order, *keep]))
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in keep])


def enrich(facts: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Many-to-one left outer join: every fact row kept once, dimension columns null when unmatched.

    ``dim`` must already hold one row per key (see :func:`first_per_key`), so
    facts are never multiplied.
    """
    return facts.join(dim, on, "left")


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str] | Column) -> DataFrame:
    """Inner equi-join; duplicate keys multiply, as in SQL."""
    return left.join(right, on, "inner")
