"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import work_path


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    path = work_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (``a``, ``b``: longs); a component is named by one of its nodes.

    In each round every node joins the least of itself and its neighbours, and
    links between joined nodes become links between what they joined.  Node numbers
    should be hashes: the rounds then grow with the logarithm of the longest chain.
    """
    links = _stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    found: DataFrame | None = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = _stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "joined-nodes")
        if found is None:
            found = joined
        else:
            later = joined.select(F.col("node").alias("component"), F.col("component").alias("later"))
            found = found.join(later, "component", "left").select("node", F.coalesce("later", "component").alias("component"))
        ends = [joined.select(F.col("node").alias(end), F.col("component").alias(f"new_{end}")) for end in "ab"]
        moved = links.join(ends[0], "a").join(ends[1], "b").where("new_a != new_b")
        links = _stored(moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "links")
    return found if found is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))
