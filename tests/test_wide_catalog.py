"""Wide-column queries and catalog jobs against DuckDB statements of the same rules."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import ParseException

from kestrel.operators import cells as C
from kestrel.plans import catalog, wide
from tests.compare import assert_same_rows, duckdb_connection, duckdb_rows, spark_rows

CASES = [
    (wide.wide_scan_column, wide.WIDE_SCAN_COLUMN_SQL),
    (wide.wide_cells_to_table, wide.WIDE_CELLS_TO_TABLE_SQL),
    (wide.wide_where_equals, wide.WIDE_WHERE_EQUALS_SQL),
    (wide.wide_where_regex, wide.WIDE_WHERE_REGEX_SQL),
    (wide.wide_cells_containing, wide.WIDE_CELLS_CONTAINING_SQL),
    (wide.wide_key_contains, wide.WIDE_KEY_CONTAINS_SQL),
    (wide.wide_where_all, wide.WIDE_WHERE_ALL_SQL),
    (wide.wide_where_any, wide.WIDE_WHERE_ANY_SQL),
    (wide.wide_page_scan, wide.WIDE_PAGE_SCAN_SQL),
    (wide.wide_row_count, wide.WIDE_ROW_COUNT_SQL),
    (wide.profile_change_history, wide.PROFILE_CHANGE_HISTORY_SQL),
    (catalog.wide_table_sql_job, wide.WIDE_TABLE_SQL_JOB_SQL),
    (catalog.kv_table_session, catalog.KV_TABLE_SESSION_SQL),
    (catalog.kv_join, catalog.KV_JOIN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    con = duckdb_connection(tables)
    assert_same_rows(spark_rows(job(spark, tables)), duckdb_rows(con, sql))


def _cells(spark):
    # Made-up cells: two versions of one city, a row without a city, mixed-case keys and values.
    rows = [
        ("user1", "info", "city", "beijing", 1), ("user1", "info", "city", "Beijing", 2),
        ("user1", "info", "city", "Beijing", 2), ("User2", "info", "name", "li", 5),
        ("user3", "info", "city", "Shanghai", 3), ("user3", "stat", "visits", "7", 3),
    ]
    return spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, version bigint")


def test_keep_missing_and_versions(spark):
    cells = _cells(spark)
    eq = {r.row_key: r.value for r in C.where_equals(cells, C.Cond("info", "city", "Beijing")).collect()}
    assert eq == {"user1": "Beijing", "User2": None}
    strict = C.where_equals(cells, C.Cond("info", "city", "Beijing"), keep_missing=False).collect()
    assert [r.row_key for r in strict] == ["user1"]
    counts = C.count_rows(cells, C.Cond("info", "city", "Beijing")).first()
    assert (counts.n_all, counts.n_match, counts.n_strict) == (3, 2, 1)
    old = C.cells_containing(cells, "BEIJ").collect()
    assert [(r.row_key, r.value) for r in old] == [("user1", "Beijing")]


def test_malformed_conditions_raise(spark):
    with pytest.raises(ValueError):
        C.Cond("", "city", "x")
    with pytest.raises(ValueError):
        C.where_all(_cells(spark), [])


def test_page_is_exact_and_ordered(spark):
    rows = [(f"user{i:04d}", "info", "city", "Beijing" if i % 2 else "x", 1) for i in range(50)]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, version bigint")
    page = C.page_scan(cells.repartition(7), [C.Cond("info", "city", "bei")], "user0010", "user0040", 5).collect()
    assert [r.row_key for r in page] == ["user0011", "user0013", "user0015", "user0017", "user0019"]


def test_sql_job_rejects_unclosed_comment(spark, sf_small, scratch_dir):
    with pytest.raises(ParseException):
        catalog.wide_table_sql_job(spark, sf_small, script="INSERT INTO city_summary /* never closed SELECT 1")


def test_kv_session_creates_once_and_reports(spark, sf_small, scratch_dir):
    lines = catalog.lines_under(catalog.read_table(spark, sf_small, "text_inputs"), catalog.KV)
    catalog.create_kv_table(spark, "kv_test_db", os.path.join(scratch_dir, "db"))
    first = catalog.kv_session(spark, lines, "kv_test_db", os.path.join(scratch_dir, "db"))
    second = catalog.kv_session(spark, lines, "kv_test_db", os.path.join(scratch_dir, "db"))
    assert second.total_rows == 2 * first.total_rows
    assert second.tables.count("src") == 1 and "kv_test_db" in second.databases
    keys = [r.key for r in first.rows.collect()]
    assert keys == sorted(keys) and all(k < 10 for k in keys)


def test_one_qualifier_in_two_families(spark):
    rows = [("r1", "info", "name", "a", 1), ("r1", "stat", "name", "b", 1), ("r2", "info", "name", "b", 1), ("r2", "stat", "name", "a", 1)]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, version long")
    both = [C.Cond("info", "name", "a"), C.Cond("stat", "name", "b")]
    assert [tuple(r) for r in C.where_all(cells, both).collect()] == [("r1", "a", "b")]
    assert C.where_all(cells, both).columns == ["row_key", "info_name", "stat_name"]
    assert [r.row_key for r in C.where_any(cells, both).collect()] == ["r1"]
    assert [r.row_key for r in C.page_scan(cells, both).collect()] == ["r1"]


def test_history_of_values_that_repeat_and_return(spark):
    # Made-up versions of one cell: a repeated row, a value stored again unchanged, and one that comes back.
    versions = [("x", 1), ("x", 1), ("x", 2), ("y", 3), ("x", 5), ("X", 6)]
    cells = spark.createDataFrame([("u", "info", "city", v, n) for v, n in versions], _cells(spark).schema)
    periods = [(r.value, r.valid_from, r.valid_to) for r in C.change_history(cells).orderBy("valid_from").collect()]
    assert periods == [("x", 1, 3), ("y", 3, 5), ("x", 5, 6), ("X", 6, None)]
