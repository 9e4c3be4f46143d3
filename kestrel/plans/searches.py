"""Batch jobs over the search requests: keys, calendar labels, lead times and frequent terms.

All calendar rules are stated in UTC.  Instants are moved to UTC wall clocks
explicitly (:mod:`kestrel.functions.timezones`), so results do not depend on
the session time zone.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.timezones import floor_instant, instant_from_utc, shift_days, utc_wall_clock, wall_clock_labels
from kestrel.sources.tables import read_table


def _searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_stream")


def split_key(text: Column | str, sep: str = " "):
    """(key, rest): the text before the first ``sep`` and after it; no ``sep`` gives (text, null)."""
    t = F.col(text) if isinstance(text, str) else text
    at = F.instr(t, sep)
    key = F.when(at > 0, F.substring(t, F.lit(1), at - 1)).otherwise(t)
    rest = F.when(at > 0, F.substring(t, at + len(sep), F.length(t)))
    return key, rest


def search_term(line: Column | str) -> Column:
    """The search term of a line: the text before its first space (empty terms are not terms)."""
    key, _ = split_key(line)
    return F.when(key != "", key)


def keyed_searches(searches: DataFrame) -> DataFrame:
    key, rest = split_key("line")
    return searches.select("event_id", key.alias("key"), rest.alias("rest"))


def split_search_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each search line keyed by its first field, the rest of the line kept."""
    return keyed_searches(_searches(spark, tables_dir))


SPLIT_SEARCH_KEY_SQL = """
SELECT event_id,
       CASE WHEN instr(line, ' ') > 0 THEN substr(line, 1, instr(line, ' ') - 1) ELSE line END AS key,
       CASE WHEN instr(line, ' ') > 0 THEN substr(line, instr(line, ' ') + 1) END AS rest
FROM search_stream
"""

def calendar_columns(df: DataFrame, col: str) -> DataFrame:
    """Reporting periods and labels of a timestamp column, in UTC; null times give '' labels.

    Periods and labels come from the UTC wall clock's parts and from epoch
    arithmetic, never from zone-dependent formatting, so the session time
    zone (and its daylight-saving gaps) cannot shift them.
    """
    wall = utc_wall_clock(col)
    day = F.to_date(wall)
    labels = wall_clock_labels(wall)
    return df.select(
        "event_id",
        F.year(wall).alias("year"),
        F.month(wall).alias("month"),
        F.dayofmonth(wall).alias("day"),
        F.trunc(day, "month").alias("month_first"),
        F.last_day(day).alias("month_last"),
        floor_instant(col, 86_400_000_000).alias("day_start"),
        floor_instant(col, 1_000_000).alias("second_start"),
        *[F.coalesce(label, F.lit("")).alias(name) for name, label in labels.items()],
    )


def add_calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting periods and date labels of each search's sent time."""
    return calendar_columns(_searches(spark, tables_dir), "client_ts")


ADD_CALENDAR_COLUMNS_SQL = """
WITH s AS (SELECT event_id, timezone('UTC', client_ts) AS u FROM search_stream)
SELECT event_id, year(u)::INTEGER AS year, month(u)::INTEGER AS month, day(u)::INTEGER AS day,
       CAST(date_trunc('month', u) AS DATE) AS month_first, last_day(u) AS month_last,
       timezone('UTC', date_trunc('day', u)) AS day_start, timezone('UTC', date_trunc('second', u)) AS second_start,
       coalesce(strftime(u, '%Y-%m-%d %H:%M:%S'), '') AS label_iso,
       coalesce(strftime(u, '%Y%m%d%H%M%S'), '') AS label_compact,
       coalesce(strftime(u, '%b %d, %Y'), '') AS label_en,
       coalesce(strftime(u, '%Y年%m月%d日'), '') AS label_zh
FROM s
"""


def elapsed_columns(df: DataFrame, start: str, end: str) -> DataFrame:
    """Lead times from ``start`` to ``end`` in calendar days, whole units (toward zero) and months."""
    ws, we = utc_wall_clock(start), utc_wall_clock(end)
    with_diff = df.select(
        "event_id",
        F.to_date(ws).alias("__ds"), F.to_date(we).alias("__de"),
        (F.year(ws) * 12 + F.month(ws)).alias("__ms"), (F.year(we) * 12 + F.month(we)).alias("__me"),
        (F.unix_micros(end) - F.unix_micros(start)).alias("__us"),
        (F.col(end) > F.col(start)).alias("later"),
    )
    return with_diff.select(
        "event_id",
        F.datediff("__de", "__ds").alias("cal_days"),
        F.expr("__us div 86400000000").alias("whole_days"),
        F.expr("__us div 60000000").alias("minutes"),
        F.expr("__us div 1000000").alias("seconds"),
        F.expr("__us div 1000").alias("millis"),
        (F.col("__me") - F.col("__ms")).cast("int").alias("months"),
        "later",
        (F.col("__de") >= F.col("__ds")).alias("same_or_later_day"),
    )


def add_elapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead times between each search's sent time and its arrival."""
    return elapsed_columns(_searches(spark, tables_dir), "client_ts", "ingest_ts")


ADD_ELAPSED_SQL = """
WITH d AS (SELECT *, epoch_us(ingest_ts) - epoch_us(client_ts) AS us,
                  timezone('UTC', ingest_ts) AS ue, timezone('UTC', client_ts) AS us_ FROM search_stream)
SELECT event_id,
       CAST(CAST(ue AS DATE) - CAST(us_ AS DATE) AS INTEGER) AS cal_days,
       CAST(trunc(us / 86400000000) AS BIGINT) AS whole_days,
       CAST(trunc(us / 60000000) AS BIGINT) AS minutes,
       CAST(trunc(us / 1000000) AS BIGINT) AS seconds,
       CAST(trunc(us / 1000) AS BIGINT) AS millis,
       CAST((year(ue) * 12 + month(ue)) - (year(us_) * 12 + month(us_)) AS INTEGER) AS months,
       ingest_ts > client_ts AS later,
       CAST(ue AS DATE) >= CAST(us_ AS DATE) AS same_or_later_day
FROM d
"""


def shifted_dates(df: DataFrame, col: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Due dates and look-back bounds: exact 24-hour day shifts, so the UTC time of day is kept.

    ``as_of`` is a UTC time ('YYYY-MM-DD HH:MM:SS' or a naive datetime); None means the run time.
    """
    if as_of is None:
        anchor = F.current_timestamp()
    else:
        text = as_of.isoformat(sep=" ") if isinstance(as_of, dt.datetime) else str(as_of)
        anchor = instant_from_utc(F.lit(text).cast("timestamp_ntz"))
    return df.select(
        "event_id",
        shift_days(col, 7).alias("plus_7_days"),
        shift_days(col, -1).alias("minus_1_day"),
        shift_days(col, 14).alias("plus_2_weeks"),
        shift_days(anchor, -30).alias("lookback_start"),
        F.to_date(utc_wall_clock(anchor)).alias("as_of_date"),
    )


def add_shifted_dates(spark: SparkSession, tables_dir: str, as_of: str = "2024-04-01 00:00:00") -> DataFrame:
    """Arrival times moved by days and weeks, and a 30-day look-back from ``as_of``."""
    return shifted_dates(_searches(spark, tables_dir), "ingest_ts", as_of)


ADD_SHIFTED_DATES_SQL = """
SELECT event_id,
       timezone('UTC', make_timestamp(epoch_us(ingest_ts) + 7 * 86400000000)) AS plus_7_days,
       timezone('UTC', make_timestamp(epoch_us(ingest_ts) - 86400000000)) AS minus_1_day,
       timezone('UTC', make_timestamp(epoch_us(ingest_ts) + 14 * 86400000000)) AS plus_2_weeks,
       TIMESTAMPTZ '2024-03-02 00:00:00+00' AS lookback_start, DATE '2024-04-01' AS as_of_date
FROM search_stream
"""

# ----------------------------------------------------------------------------- frequent terms


def frequent_terms(terms: DataFrame, support: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """Terms whose estimated count is at least ``support`` of all terms, in one pass of bounded memory.

    Every task keeps a frequent-items sketch of ``tracked`` terms, and the sketches are merged.
    Estimates are off by at most about 3.5 / ``tracked`` of all terms, so with the defaults
    every term above 1% is reported and none below 0.5%.
    """
    most = math.ceil(1 / support) + 1  # no more terms than this can reach the support
    sketch = terms.agg(
        F.count("term").alias("total"),
        F.call_function("approx_top_k", F.col("term"), F.lit(most), F.lit(tracked)).alias("top"),
    )
    return sketch.select("total", F.inline("top").alias("term", "n_est")).where(
        F.col("n_est") >= F.col("total") * F.lit(support)
    ).select("term", "n_est")


def approx_top_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent search terms and their approximate counts."""
    terms = _searches(spark, tables_dir).select(search_term("line").alias("term")).filter(F.col("term").isNotNull())
    return frequent_terms(terms)


EXACT_SEARCH_TERM_COUNTS_SQL = """
WITH t AS (SELECT CASE WHEN instr(line, ' ') > 0 THEN substr(line, 1, instr(line, ' ') - 1) ELSE line END AS term
           FROM search_stream)
SELECT term, count(*) AS n FROM t WHERE term <> '' GROUP BY term
"""
