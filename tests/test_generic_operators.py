"""Generic operators on small made-up rows: mixed timestamps, needles, top values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kestrel.functions.timezones import parse_mixed_timestamp
from kestrel.operators.text import contains_any, top_values


def test_parse_mixed_timestamp(spark):
    rows = [("2024-03-05T01:02:03.5Z",), ("2024-03-05 01:02:03",), ("20240305010203",), ("2024/3/5 1:02:03",),
            ("2024-02-30 00:00:00",), ("1899-12-31 23:59:59",), ("2024-03-05 01:02",), (None,), ("2024-03-10 02:30:00",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r.p for r in df.select(parse_mixed_timestamp(F.col("t")).alias("p")).collect()]
    want = [dt.datetime(2024, 3, 5, 1, 2, 3, 500000), dt.datetime(2024, 3, 5, 1, 2, 3), dt.datetime(2024, 3, 5, 1, 2, 3),
            dt.datetime(2024, 3, 5, 1, 2, 3), None, None, None, None, dt.datetime(2024, 3, 10, 2, 30)]
    assert got == want


def test_contains_any_and_top_values(spark):
    lines = spark.createDataFrame([("GET /a",), ("",), ("post /b",), ("POST /c",), ("x",)], "line string")
    kept = [r.line for r in lines.filter(contains_any("line", ["GET", "POST"])).collect()]
    assert kept == ["GET /a", "POST /c"]
    values = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), ("c",), ("d",)], "v string")
    top = [(r.position, r.value, r.n) for r in top_values(values, F.col("v"), 3).orderBy("position").collect()]
    assert top == [(1, "b", 2), (2, "c", 2), (3, "a", 1)]
