"""Each message once, however often and late it is delivered: ranges of the offsets seen so far.

A topic numbers the messages of a partition one by one, so what has arrived is a
few ranges of offsets.  Their number grows with the gaps, not with the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.streaming.runner import BatchWriter

PLACE = ("topic", "partition")
#: Offsets are compared within blocks of this length, so that a busy partition is spread over many tasks.
BLOCK_OFFSETS = 1 << 20

SEEN = "topic string, partition int, first long, next long"


def _blocks(first: str, last: str):
    return F.explode(F.sequence(F.expr(f"{first} div {BLOCK_OFFSETS}"), F.expr(f"{last} div {BLOCK_OFFSETS}")))


def merge_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Ranges from ``first`` up to before ``next``, with those that touch or overlap within ``keys`` made one."""
    order = Window.partitionBy(*keys).orderBy("first", "next")
    reached = F.max("next").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(reached < F.col("first"), F.lit(True)).cast("long")
    runs = ranges.select(*keys, "first", "next", opens.alias("opens")).withColumn(
        "run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return runs.groupBy(*keys, "run").agg(F.min("first").alias("first"), F.max("next").alias("next")).drop("run")


def unseen_messages(messages: DataFrame, seen: DataFrame) -> DataFrame:
    """One copy of each message whose offset lies in none of the ``seen`` ranges.

    Messages and ranges are sorted together by offset; a message is new if nothing before it reaches past its offset.
    """
    offset = F.col("offset")
    arrived = messages.select(
        *PLACE, F.expr(f"offset div {BLOCK_OFFSETS}").alias("block"), offset.alias("first"), (offset + 1).alias("next"), F.struct("*").alias("message")
    )
    known = seen.select(*PLACE, _blocks("first", "(next - 1)").alias("block"), "first", "next")
    known = known.join(arrived.select(*PLACE, "block").distinct(), [*PLACE, "block"], "left_semi")
    order = Window.partitionBy(*PLACE, "block").orderBy("first", F.col("message").isNotNull())
    reached = F.max("next").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        arrived.unionByName(known, allowMissingColumns=True)
        .withColumn("reached", reached)
        .where("message is not null and (reached is null or reached <= first)")
        .select("message.*")
    )


def add_messages(seen: DataFrame, messages: DataFrame) -> DataFrame:
    """The ``seen`` ranges together with the offsets of ``messages``."""
    single = messages.select(*PLACE, F.expr(f"offset div {BLOCK_OFFSETS}").alias("block"), F.col("offset").alias("first"), (F.col("offset") + 1).alias("next"))
    return merge_ranges(merge_ranges(single, *PLACE, "block").drop("block").unionByName(seen), *PLACE)


def seen_folder(base: str, batch_id: int) -> str:
    """Where the ranges after a batch are kept: two folders take turns, so that a batch can always be repeated."""
    return f"{base}/seen/{'even' if batch_id % 2 == 0 else 'odd'}"


def each_message_once(write: BatchWriter, base: str) -> BatchWriter:
    """A foreachBatch writer that hands ``write`` only messages that no earlier batch had, each once.

    A repeated batch starts from the ranges that its predecessor left, which only the next batch replaces.
    """

    def write_unseen(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = spark.read.schema(SEEN).parquet(seen_folder(base, batch_id - 1)) if batch_id else spark.createDataFrame([], SEEN)
        new = unseen_messages(batch, seen).persist()
        try:
            write(new, batch_id)
            add_messages(seen, new).write.mode("overwrite").parquet(seen_folder(base, batch_id))
        finally:
            new.unpersist()

    return write_unseen
