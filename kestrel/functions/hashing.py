"""Partition choice for published messages, written with Spark's own expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def java_string_hash(text: Column) -> Column:
    """The base-31 hash of a string over its UTF-16 code units (h = 31*h + unit, from 0),
    as a signed 32-bit integer with overflow, the hash message producers route keys by.

    The units come from the UTF-16BE bytes; the running value is kept modulo
    2^32 in a long, so ANSI overflow checks never fire.
    """
    hexed = F.hex(F.encode(text, "UTF-16BE"))
    units = F.transform(F.regexp_extract_all(hexed, F.lit("([0-9A-F]{4})"), 1), lambda u: F.conv(u, 16, 10).cast("bigint"))
    unsigned = F.aggregate(units, F.lit(0).cast("bigint"), lambda h, u: F.pmod(h * 31 + u, F.lit(_TWO_32)))
    return F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned).cast("int")


def partition_for(key: Column, partitions: int) -> Column:
    """Target partition 0..partitions-1 of a key: its string hash taken modulo, never negative."""
    return F.pmod(java_string_hash(key), F.lit(partitions)).cast("int")
