"""Distributed ranking operators against brute force, with a hot group, null keys and any partition count."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kestrel.operators.ranking import position_within_groups, top_k, top_k_per_group, with_global_position


def _rows():
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # Made-up keys: group "hot" holds half of all rows, a few rows have no group.
        g = "hot" if i % 2 == 0 else (None if i % 97 == 0 else f"g{rng.randrange(40)}")
        rows.append((i, g, rng.randrange(50)))
    return rows


@pytest.mark.parametrize("partitions", [1, 7, 31])
def test_positions_match_brute_force(spark, partitions):
    rows = _rows()
    df = spark.createDataFrame(rows, "id int, g string, v int").repartition(partitions)
    got = {r.id: r.position for r in with_global_position(df, [F.desc("v"), F.asc("id")]).collect()}
    ordered = sorted(rows, key=lambda r: (-r[2], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(ordered)}

    within = {r.id: r.pos for r in position_within_groups(df, ["g"], [F.asc("v"), F.asc("id")], "pos").collect()}
    want = {}
    for key in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]))
        want.update({r[0]: i + 1 for i, r in enumerate(members)})
    assert within == want


def test_top_k_variants(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id int, g string, v int").repartition(5)
    head = [(r.position, r.id) for r in top_k(df, [F.desc("v"), F.asc("id")], 4).orderBy("position").collect()]
    ordered = sorted(rows, key=lambda r: (-r[2], r[0]))
    assert head == [(i + 1, r[0]) for i, r in enumerate(ordered[:4])]
    per = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 2).collect()
    got = {(r.g, r.rank): r.id for r in per}
    for key in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == key), key=lambda r: (-r[2], r[0]))
        for i, r in enumerate(members[:2]):
            assert got[(key, i + 1)] == r[0]
    assert len(got) == 2 * len({r[1] for r in rows})


def test_no_row_is_lost_or_numbered_twice_at_size(spark):
    # Enough rows that the sort samples its keys; the wide column is read after numbering.
    df = spark.range(1_500_000).select(
        "id", (F.xxhash64("id") % 7).alias("g"), (F.xxhash64("id", F.lit(1)) % 1000).alias("v"), F.repeat(F.lit("x"), 20).alias("wide")
    )
    ranked = position_within_groups(df, ["g"], [F.asc("v"), F.asc("id")], "pos")
    sizes = {r.g: r.n for r in df.groupBy("g").agg(F.count("*").alias("n")).collect()}
    found = ranked.groupBy("g").agg(
        F.count("wide").alias("n"), F.countDistinct("pos").alias("places"), F.min("pos").alias("first"), F.max("pos").alias("last"),
        F.corr("pos", "v").alias("order"),
    ).collect()
    assert {r.g: (r.n, r.places, r.first, r.last) for r in found} == {g: (n, n, 1, n) for g, n in sizes.items()}
    assert all(r.order > 0.999 for r in found)
