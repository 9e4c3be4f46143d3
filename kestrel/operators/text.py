"""Tokenizers and token counts, as JVM-side column expressions.

The segmenter for unspaced Chinese text is a single regular expression run
by ``regexp_extract_all``: dictionary terms longest first, then runs of
non-space characters that are not Han ideographs, then any other single
non-space character.  Java's alternation tries the branches in order at each
position, which is exactly greedy longest-match segmentation, and it stays
inside whole-stage code generation with no Python round trip.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default segmentation dictionary: data-platform vocabulary, as the word-count job ships it.
DEFAULT_TERMS = (
    "大数据", "数据", "数据分析", "分析", "平台", "实时", "计算", "流式", "处理", "离线", "仓库",
    "数据仓库", "用户", "画像", "推荐", "系统", "日志", "清洗", "学习", "框架", "集群", "调度",
)

# Characters that separate tokens in plain word counts: space, tab, newline, CR, form feed.
_WORD_SEPARATORS = "[ \\t\\n\\r\\f]+"
_REGEX_SPECIAL = set("\\^$.|?*+()[]{}-")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, newline, CR and form feed."""
    return F.filter(F.split(_col(text), _WORD_SEPARATORS, -1), lambda t: t != "")


def single_space_tokens(text: Column | str) -> Column:
    """Split at every single space; trailing empty strings dropped, inner ones kept.

    An empty line gives one empty token and a line of only spaces gives none,
    as Java's ``String.split(" ")`` does.
    """
    t = _col(text)
    body = F.rtrim(t)
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, " ", -1))
    )


def _quote(term: str) -> str:
    return "".join("\\" + ch if ch in _REGEX_SPECIAL else ch for ch in term)


def segmentation_pattern(dictionary: Iterable[str]) -> str:
    """Regex whose leftmost-first matches are the longest-match segmentation tokens."""
    terms = sorted({t for t in dictionary if t}, key=lambda t: (-len(t), t))
    branches = [_quote(t) for t in terms] + [r"[^\s\p{IsHan}]+", r"\S"]
    return "(?U)(?:" + "|".join(branches) + ")"


def segment_terms(text: Column | str, dictionary: Iterable[str] = DEFAULT_TERMS) -> Column:
    """Tokens of a line, cut left to right by longest dictionary match."""
    return F.regexp_extract_all(_col(text), F.lit(segmentation_pattern(dictionary)), 0)


def segmented_terms(lines: DataFrame, dictionary: Iterable[str] = DEFAULT_TERMS, col: str = "line") -> DataFrame:
    """One row (``term``) per token of every line, cut by longest dictionary match.

    White space of any script parts tokens and is never in one.
    """
    return lines.select(F.explode(segment_terms(col, dictionary)).alias("term"))


def term_counts(terms: DataFrame, name: str = "term") -> DataFrame:
    """Occurrences per distinct value of column ``term`` (partial aggregation before the shuffle)."""
    return terms.groupBy(F.col("term").alias(name)).agg(F.count(F.lit(1)).alias("n"))


def watchlist_counts(counts: DataFrame, terms: Iterable[str], name: str = "term") -> DataFrame:
    """Totals of chosen terms, 0 for terms that never occur.

    The watchlist is the caller's short list: the counts are filtered with an
    ``IN`` list first, so only matching rows meet the list in the join.
    """
    wanted = sorted(set(terms))
    spark = counts.sparkSession
    listed = spark.createDataFrame([(t,) for t in wanted], f"{name} string")
    found = counts.filter(F.col(name).isin(wanted))
    return listed.join(found, name, "left").select(name, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def contains_any(text: Column | str, needles: Iterable[str]) -> Column:
    """True for non-empty text containing any of the needles (case-sensitive substring)."""
    t = _col(text)
    test = F.lit(False)
    for needle in needles:
        test = test | t.contains(needle)
    return (F.length(t) > 0) & test


def top_values(df: DataFrame, value: Column, k: int = 10) -> DataFrame:
    """The k most frequent values with their counts, ties broken by value: (position, value, n)."""
    from kestrel.operators.ranking import top_k

    counts = df.select(value.alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.desc("n"), F.asc("value")], k).select("position", "value", "n")
