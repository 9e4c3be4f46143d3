"""Sessions of timed events per key: a new session begins after an idle gap.

Time is cut into blocks as long as the gap.  Two neighbouring events of one block are
always closer than the gap, so a block never holds a session break, and events
only need to be aggregated per key and block, which Spark combines map-side.  The
breaks are then found between blocks.  A key has at most one row per block,
however many events it has, so the window over a key's blocks is
bounded by the time that the events span.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_time_block(events: DataFrame, ts: str, gap_seconds: int = 1800) -> DataFrame:
    """``events`` with ``block``: the start, in microseconds, of the gap-long stretch of time that holds ``ts``."""
    micros = F.unix_micros(ts)
    return events.withColumn("block", micros - F.pmod(micros, F.lit(gap_seconds * 1_000_000)))


def session_blocks(
    events: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int = 1800,
    break_at_gap: bool = False,
    facts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per key and block: key, block, session_no (1-based per key, in time order), first_at, last_at, events.

    ``events`` must carry the ``block`` of :func:`with_time_block` for the same gap.  A pause longer
    than the gap starts a session; with ``break_at_gap`` a pause of exactly the gap does too.
    ``facts`` are further aggregates over the block's events.
    """
    blocks = events.groupBy(key, "block").agg(
        F.min(ts).alias("first_at"), F.max(ts).alias("last_at"), F.count(F.lit(1)).alias("events"),
        *(agg.alias(name) for name, agg in (facts or {}).items()),
    )
    in_time = Window.partitionBy(key).orderBy("block")
    pause = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(in_time))
    gap = F.lit(gap_seconds * 1_000_000)
    starts = pause.isNull() | (pause >= gap if break_at_gap else pause > gap)
    return blocks.withColumn("__starts", starts.cast("bigint")).withColumn(
        "session_no", F.sum("__starts").over(in_time)
    ).drop("__starts")


def session_summary(events: DataFrame, key: str, ts: str, gap_seconds: int = 1800) -> DataFrame:
    """One row per session: key, session_no, session_start, session_end, requests and duration_seconds."""
    blocks = session_blocks(with_time_block(events, ts, gap_seconds), key, ts, gap_seconds)
    sessions = blocks.groupBy(key, "session_no").agg(
        F.min("first_at").alias("session_start"), F.max("last_at").alias("session_end"), F.sum("events").alias("requests")
    )
    micros = F.unix_micros("session_end") - F.unix_micros("session_start")
    return sessions.withColumn("duration_seconds", (micros / F.lit(1_000_000)).cast("double"))
