"""Positions and per-group ranks that stay distributed at any data size.

A ``row_number()`` window with no partition moves every row into one task,
and one partitioned by a hot key moves that whole group into one task.  The
operators here number rows from a range-partitioned sort instead: Spark
samples the sort keys, splits even a single hot key's rows over many
partitions, and each row's number is its index inside its sorted partition
plus the row count of all earlier partitions (the only data gathered is one
small row per partition, which is broadcast).

Sorting twice need not split the rows alike, so the sorted rows are stored
once, with their partition and row ids, in the shared folder; they are counted
and numbered from that copy.  Rows that tie on every sort key may take their
consecutive numbers in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import shared_dir

_PART = "__part"
_RID = "__rid"


def _tagged_sort(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    shared_dir(df.sparkSession)
    return (
        df.orderBy(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_RID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )


def _partition_offsets(tagged: DataFrame, weight: Column) -> DataFrame:
    """One row per sorted partition: its first row id and the total weight of earlier partitions."""
    sizes = tagged.groupBy(_PART).agg(F.sum(weight).alias("__w"), F.min(_RID).alias("__first"))
    earlier = F.sum("__w").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))
    return sizes.select(_PART, "__first", F.coalesce(earlier, F.lit(0)).cast("bigint").alias("__before"))


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n in the given order, computed without a single-task window."""
    tagged = _tagged_sort(df, order)
    offsets = _partition_offsets(tagged, F.lit(1))
    # One offsets row per shuffle partition: a size bounded by the partition count.
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col("__before") + (F.col(_RID) - F.col("__first")) + 1)
        .drop(_PART, _RID, "__first", "__before")
    )


def exclusive_prefix_count(counts: DataFrame, order: Sequence[Column], count_col: str, name: str) -> DataFrame:
    """For each row of a (small, aggregated) table: the sum of ``count_col`` over all rows before it."""
    tagged = _tagged_sort(counts, order)
    offsets = _partition_offsets(tagged, F.col(count_col))
    within = F.sum(count_col).over(
        Window.partitionBy(_PART).orderBy(_RID).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        tagged.withColumn("__within", F.coalesce(within, F.lit(0)))
        .join(F.broadcast(offsets.select(_PART, "__before")), _PART)
        .withColumn(name, (F.col("__within") + F.col("__before")).cast("bigint"))
        .drop(_PART, _RID, "__within", "__before")
    )


def position_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    name: str = "position",
) -> DataFrame:
    """Add ``name`` = 1..n inside each group (null keys form a group), in the given order.

    Rows are numbered globally in (groups, order) order; each group's start is
    the row count of all groups before it, from a partially aggregated count
    table.  A group holding a third of all rows is still sorted by many tasks.
    """
    group_order = [F.col(g).asc_nulls_first() for g in groups]
    ranked = with_global_position(df, [*group_order, *order], "__g")
    counts = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("__n"))
    starts = exclusive_prefix_count(counts, group_order, "__n", "__start").drop("__n")
    starts = starts.select(*[F.col(g).alias(f"__k_{i}") for i, g in enumerate(groups)], "__start")
    cond = None
    for i, g in enumerate(groups):
        c = ranked[g].eqNullSafe(starts[f"__k_{i}"])
        cond = c if cond is None else cond & c
    joined = ranked.join(starts, cond, "inner")
    return joined.withColumn(name, F.col("__g") - F.col("__start")).drop(
        "__g", "__start", *[f"__k_{i}" for i in range(len(groups))]
    )


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Keep the first k rows of each group, numbered 1..k.

    ``row_number() <= k`` is planned as a WindowGroupLimit, which keeps at most
    k rows per group in every task before the shuffle, so a hot group sends
    only k rows per map task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first k rows overall, numbered 1..k (a distributed top-k, then a k-row window)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
