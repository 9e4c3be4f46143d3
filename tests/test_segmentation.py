"""Dictionary segmentation: longest match first, white space of any kind outside of tokens."""

from __future__ import annotations

import random

import regex
from pyspark.sql import functions as F

from kestrel.operators import text as T


def _tokens(line, terms):
    """Cut from the left: the longest term, else a run without Chinese characters or white space, else one character."""
    out, at = [], 0
    while at < len(line):
        term = max((t for t in terms if line.startswith(t, at)), key=len, default=None)
        token = term or (m[0] if (m := regex.compile(r"[^\s\p{Han}]+|\S").match(line, at)) else None)
        if token:
            out.append(token)
        at += len(token or " ")
    return out


def test_segmentation_matches_plain_definition(spark):
    pick = random.Random(3)
    letters = "数据分析平台实时计算流式处理"
    # A made-up dictionary of short terms, some overlapping, and mixed text with odd spacing.
    terms = sorted({"".join(pick.choices(letters, k=pick.randint(2, 5))) for _ in range(3000)}) + ["AI平台", "x"]
    lines = ["".join(pick.choices(letters + " ab，。\t\u3000\u00a0\u2003", k=pick.randint(0, 60))) for _ in range(300)]
    lines += ["数据\u3000abc\u3000平台", "AI平台数据", "  ", ""]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    found = df.select("line", T.segment_terms("line", terms).alias("tokens")).collect()
    assert [r.tokens for r in found] == [_tokens(r.line, terms) for r in found]
    assert df.select(F.explode(T.segment_terms("line", terms)).alias("t")).count() == T.segmented_terms(df, terms).count()
