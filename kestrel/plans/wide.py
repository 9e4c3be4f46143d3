"""Queries over the wide-column user table (stored as one row per cell version)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import cells as C
from kestrel.sources.tables import read_table

CITY_BEIJING = C.Cond("info", "city", "Beijing")
GENDER_MALE = C.Cond("info", "gender", "male")


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wide_cells")


def wide_scan_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row key with its newest info:name."""
    return C.scan_column(_cells(spark, tables_dir), "info", "name")


def wide_cells_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cells pivoted to one nullable string column per user field."""
    return C.row_view(_cells(spark, tables_dir), C.USER_COLUMNS)


def wide_where_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose city is exactly 'Beijing', or that have no city."""
    return C.where_equals(_cells(spark, tables_dir), CITY_BEIJING, keep_missing=True)


def wide_where_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose email matches 'ka[0-9]+@', with only that column."""
    return C.where_regex(_cells(spark, tables_dir), "info", "email", "ka[0-9]+@")


def wide_cells_containing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All newest cells whose value contains 'bei', ignoring case."""
    return C.cells_containing(_cells(spark, tables_dir), "bei")


def wide_key_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row keys containing either key part, ignoring case."""
    return C.where_key_contains(_cells(spark, tables_dir), ["user00000000", "USER0010000"])


def wide_where_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that are male and in Beijing (missing columns pass)."""
    return C.where_all(_cells(spark, tables_dir), [GENDER_MALE, CITY_BEIJING], keep_missing=True)


def wide_where_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that are male or in Beijing (missing columns pass)."""
    return C.where_any(_cells(spark, tables_dir), [GENDER_MALE, CITY_BEIJING], keep_missing=True)


def wide_page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 1000 rows in ['user000', 'user001') whose city contains 'bei' (or is missing)."""
    return C.page_scan(_cells(spark, tables_dir), [C.Cond("info", "city", "bei")], "user000", "user001", 1000)


def wide_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All row keys, and those matching gender 'male' with and without missing cells passing."""
    return C.count_rows(_cells(spark, tables_dir), GENDER_MALE, keep_missing=True)


_LATEST_SQL = """
l AS (SELECT row_key, family, qualifier, arg_max(value, version) AS value FROM wide_cells GROUP BY ALL),
k AS (SELECT DISTINCT row_key FROM wide_cells)
"""


def _column_sql(family: str, qualifier: str, name: str) -> str:
    return f"max(CASE WHEN family = '{family}' AND qualifier = '{qualifier}' THEN value END) AS {name}"


_VIEW_SQL = _LATEST_SQL + ", v AS (SELECT row_key, " + ", ".join(
    _column_sql(c.family, c.qualifier, c.name) for c in C.USER_COLUMNS
) + " FROM l GROUP BY row_key)\n"

WIDE_SCAN_COLUMN_SQL = "WITH " + _VIEW_SQL + "SELECT row_key, name AS value FROM v"
WIDE_CELLS_TO_TABLE_SQL = "WITH " + _VIEW_SQL + "SELECT * FROM v"
WIDE_WHERE_EQUALS_SQL = "WITH " + _VIEW_SQL + "SELECT row_key, city AS value FROM v WHERE coalesce(city = 'Beijing', true)"
WIDE_WHERE_REGEX_SQL = "WITH " + _LATEST_SQL + """
SELECT row_key, value FROM l WHERE family = 'info' AND qualifier = 'email' AND regexp_matches(value, '(?s)ka[0-9]+@')
"""
WIDE_CELLS_CONTAINING_SQL = "WITH " + _LATEST_SQL + """
SELECT row_key, family, qualifier, value FROM l WHERE contains(lower(value), 'bei')
"""
WIDE_KEY_CONTAINS_SQL = """
SELECT DISTINCT row_key FROM wide_cells
WHERE contains(lower(row_key), 'user00000000') OR contains(lower(row_key), 'user0010000')
"""
WIDE_WHERE_ALL_SQL = "WITH " + _VIEW_SQL + """
SELECT row_key, gender, city FROM v WHERE coalesce(gender = 'male', true) AND coalesce(city = 'Beijing', true)
"""
WIDE_WHERE_ANY_SQL = "WITH " + _VIEW_SQL + """
SELECT row_key, gender, city FROM v WHERE coalesce(gender = 'male', true) OR coalesce(city = 'Beijing', true)
"""
WIDE_PAGE_SCAN_SQL = "WITH " + _VIEW_SQL + """
SELECT row_key, city FROM v
WHERE row_key >= 'user000' AND row_key < 'user001' AND coalesce(contains(lower(city), 'bei'), true)
ORDER BY row_key LIMIT 1000
"""
WIDE_ROW_COUNT_SQL = "WITH " + _VIEW_SQL + """
SELECT count(*) AS n_all, count(*) FILTER (WHERE coalesce(gender = 'male', true)) AS n_match,
       count(*) FILTER (WHERE gender = 'male') AS n_strict FROM v
"""
WIDE_TABLE_SQL_JOB_SQL = "WITH " + _VIEW_SQL + "SELECT city, count(*) AS users FROM v GROUP BY city"


def profile_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which value every user attribute had, and when."""
    return C.change_history(_cells(spark, tables_dir))


PROFILE_CHANGE_HISTORY_SQL = """
WITH v AS (
  SELECT *, lag(value) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS before
  FROM (SELECT DISTINCT row_key, family, qualifier, value, version FROM wide_cells))
SELECT row_key, family, qualifier, value, version AS valid_from,
       lead(version) OVER (PARTITION BY row_key, family, qualifier ORDER BY version) AS valid_to
FROM v WHERE before IS DISTINCT FROM value
"""
