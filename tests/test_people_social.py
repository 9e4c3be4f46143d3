"""People and friend-graph jobs against DuckDB statements of the same rules."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from kestrel.plans import people
from tests.compare import assert_same_rows, duckdb_connection, duckdb_rows, spark_rows


def test_expense_totals_by_kind(spark, sf_small):
    con = duckdb_connection(sf_small)
    got = people.totals_by_kind(people.read_table(spark, sf_small, "staff_expenses"))
    assert_same_rows(spark_rows(got), duckdb_rows(con, people.EXPENSE_TOTALS_BY_KIND_SQL))


def made_up_edges(owners: int) -> set[tuple[str, str]]:
    """Made-up lists: a hub that nearly everybody lists, others at random, some of them owners themselves."""
    rng = np.random.default_rng(7)
    edges = {(f"o{i:03d}", "hub") for i in range(owners) if i % 9}
    edges |= {(f"o{i:03d}", f"m{rng.integers(12)}") for i in range(owners) for _ in range(3)}
    edges |= {(f"o{i:03d}", f"o{j:03d}") for i in range(owners) for j in rng.integers(owners, size=3) if i != j}
    return edges


def shared_by_brute_force(edges: set[tuple[str, str]]) -> dict[tuple[str, str], list[str]]:
    lists = {}
    for owner, member in edges:
        lists.setdefault(owner, set()).add(member)
    return {(a, b): sorted(lists[a] & lists[b]) for a in lists for b in lists if a < b and lists[a] & lists[b]}
