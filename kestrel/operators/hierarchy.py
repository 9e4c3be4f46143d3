"""Parent/child tables (forests): roots, depths, subtree sizes, and positions in level order and pre-order.

All of these come from pointer doubling: in each round every node looks twice as far up, so a chain of a
million nodes takes some twenty rounds.  Each round is stored in the shared folder, so plans stay short and a lost
executor recomputes one round at most.  Only :func:`tree_paths`, whose result holds the
whole way to the root for every node, walks level by level.
Spark's driver program only counts rounds; no node data passes through it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ranking import exclusive_prefix_count, position_within_groups
from kestrel.session import shared_dir, stored


def _walk(
    nodes: DataFrame,
    node_col: str,
    parent_col: str,
    child_order: Sequence[str],
    checkpoint_every: int,
) -> DataFrame:
    shared_dir(nodes.sparkSession)  # checkpoints need the shared folder set
    n = nodes.select(
        F.col(node_col).alias("node"),
        F.col(parent_col).alias("parent"),
        F.struct(*[F.col(c) for c in child_order]).alias("key"),
    )
    known = n.select(F.col("node").alias("parent")).distinct()
    roots = n.join(known, "parent", "left_anti")
    level = roots.select("node", F.col("node").alias("root"), F.lit(0).alias("depth"), F.array("key").alias("path"))
    level = level.persist()
    levels = []
    while not level.isEmpty():
        levels.append(level)
        parents = level.select(F.col("node").alias("parent"), "root", "depth", "path")
        deeper = n.join(parents, "parent").select(
            "node", "root", (F.col("depth") + 1).alias("depth"), F.concat("path", F.array("key")).alias("path")
        )
        # Cached levels make each step cheap; a reliable checkpoint every few levels keeps the plan short.
        level = deeper.checkpoint(eager=True) if len(levels) % checkpoint_every == 0 else deeper.persist()
    if not levels:
        level.unpersist()
        return level
    result = reduce(DataFrame.unionByName, levels).checkpoint(eager=True)
    for cached in levels + [level]:
        cached.unpersist()
    return result


def tree_paths(
    nodes: DataFrame,
    node_col: str = "node_id",
    parent_col: str = "parent_id",
    child_order: Sequence[str] = ("position", "node_id"),
    checkpoint_every: int = 8,
) -> DataFrame:
    """Every node reachable from a root with (node, root, depth, path).

    Roots are nodes whose parent is null or names no node.  ``path`` is the
    array of sibling-order keys from the root down to the node, so sorting by
    path is pre-order and sorting by (depth, path) is level order.
    """
    return _walk(nodes, node_col, parent_col, child_order, checkpoint_every)


def tree_roots(nodes: DataFrame, node_col: str = "node_id", parent_col: str = "parent_id") -> DataFrame:
    """(node, root) for every node below a root, in as many joins as the logarithm of the depth.

    Every node points to its parent, a root to itself; each step points every node to where its
    target points.  Nodes that lead into a cycle have no root and are left out.
    """
    shared_dir(nodes.sparkSession)
    n = nodes.select(F.col(node_col).cast("bigint").alias("node"), F.col(parent_col).cast("bigint").alias("parent")).where("node is not null")
    known = n.select(F.col("node").alias("parent"), F.col("node").alias("known")).distinct()
    ups = n.join(known, "parent", "left").select("node", F.coalesce("known", "node").alias("up"), F.col("known").isNull().alias("done"))
    ups = ups.checkpoint(eager=True)
    for _ in range(ups.count().bit_length() + 1):
        if ups.where("not done").isEmpty():
            break
        targets = ups.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("done").alias("next_done")).distinct()
        ups = ups.join(targets, "up").select("node", F.col("next").alias("up"), F.col("next_done").alias("done")).checkpoint(eager=True)
    return ups.where("done").select("node", F.col("up").alias("root"))


def _ranked_upwards(state: DataFrame, next_state: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Let every node's ``up`` point twice as far in each round, until all have passed their root.

    Nodes that lead into a cycle never get there; they are left out once the longest possible way is covered.
    """
    # a stored table has its own size; checkpoints keep the planner's guess, which squares in each round
    state = stored(state, "tree-round")
    for _ in range(state.count().bit_length() + 1):
        if state.where("up is not null").isEmpty():
            break
        state = stored(next_state(state), "tree-round")
    return state.where("up is null")


def tree_measures(nodes: DataFrame) -> DataFrame:
    """``root``, ``depth`` and ``size`` (nodes of its subtree, itself included) of every ``node``, given its ``up`` (null for roots).

    After k rounds ``up`` lies 2^k steps above a node, and the other columns tell of the 2^k levels between, so
    the rounds grow with the logarithm of the depth.
    """

    def double(state: DataFrame) -> DataFrame:
        above = state.select(F.col("node").alias("up"), F.col("up").alias("next_up"), F.col("root").alias("next_root"), F.col("depth").alias("more_depth"))
        below = state.where("up is not null").groupBy(F.col("up").alias("node")).agg(F.try_sum("size").alias("more"))  # overflows in cycles only
        return state.join(above, "up", "left").join(below, "node", "left").select(
            "node", F.col("next_up").alias("up"), F.coalesce("next_root", "root").alias("root"),
            (F.col("depth") + F.coalesce("more_depth", F.lit(0))).alias("depth"), F.try_add("size", F.coalesce("more", F.lit(0))).alias("size"),
        )

    first = nodes.select("node", "up", F.coalesce("up", "node").alias("root"), F.col("up").isNotNull().cast("bigint").alias("depth"), F.lit(1).cast("bigint").alias("size"))
    return _ranked_upwards(first, double).drop("up")


def sums_to_root(nodes: DataFrame, value: str) -> DataFrame:
    """For every ``node`` the sum of ``value`` over itself and all nodes above it."""

    def double(state: DataFrame) -> DataFrame:
        above = state.select(F.col("node").alias("up"), F.col("up").alias("next_up"), F.col(value).alias("more"))
        return state.join(above, "up", "left").select("node", F.col("next_up").alias("up"), F.try_add(value, F.coalesce("more", F.lit(0))).alias(value))

    return _ranked_upwards(nodes.select("node", "up", value), double).drop("up")


def flatten_hierarchy(
    nodes: DataFrame,
    node_col: str = "node_id",
    parent_col: str = "parent_id",
    child_order: Sequence[str] = ("position", "node_id"),
) -> DataFrame:
    """(node, root, depth, bfs_pos, dfs_pos) for every node of a forest.

    Roots are nodes whose parent is null or names no node; nodes that lead into a cycle are left out.
    Positions are 1-based within each tree: level order (by depth, then the
    parents' order, then child order) and pre-order (node before its
    children, first child first).

    A node comes after its parent and after the subtrees of its earlier siblings, so its place in pre-order
    is a sum over the nodes above it.  Subtree sizes and these sums are found by pointer doubling, and
    siblings are numbered by a distributed sort: neither a deep tree nor one with most nodes
    under one parent makes a long job or a large task.
    """
    n = nodes.select(F.col(node_col).alias("node"), F.col(parent_col).alias("parent"), *(F.col(c).alias(f"__o{i}") for i, c in enumerate(child_order)))
    known = n.select(F.col("node").alias("parent"), F.col("node").alias("up")).distinct()
    n = n.join(known, "parent", "left").drop("parent")
    measured = stored(n.join(tree_measures(n), "node"), "tree-measures")
    # sizes of all siblings before a node, from one running sum over all families
    children = measured.where("up is not null")
    order = [F.asc(f"__o{i}") for i in range(len(child_order))]
    running = exclusive_prefix_count(children, [F.asc("up"), *order], "size", "before")
    families = running.groupBy("up").agg(F.min("before").alias("start"))
    steps = running.join(families, "up").select("node", "up", (F.col("before") - F.col("start") + 1).alias("step"))
    roots = measured.where("up is null").select("node", "up", F.lit(0).cast("bigint").alias("step"))
    places = sums_to_root(steps.unionByName(roots), "step").withColumn("dfs_pos", F.col("step") + 1)
    placed = stored(measured.select("node", "root", "depth").join(places, "node").drop("step"), "tree-places")
    # nodes of one depth follow each other in level order as they do in pre-order
    both = position_within_groups(placed, ["root"], [F.asc("depth"), F.asc("dfs_pos")], "bfs_pos")
    return both.select(F.col("node").alias(node_col), "root", F.col("depth").cast("int").alias("depth"), F.col("bfs_pos").cast("bigint").alias("bfs_pos"), "dfs_pos")
