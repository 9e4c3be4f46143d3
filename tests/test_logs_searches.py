"""Access-log, search, response and rating jobs: DuckDB oracles, brute force and error bounds."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from kestrel.plans import access_logs as al
from kestrel.plans import ratings, searches
from tests.compare import assert_same_rows, duckdb_connection, duckdb_rows, spark_rows

CASES = [
    (al.request_counts, al.REQUEST_COUNTS_SQL),
    (al.top_frequent_clients, al.TOP_FREQUENT_CLIENTS_SQL),
    (al.daily_top_requests, al.DAILY_TOP_REQUESTS_SQL),
    (al.localize_access_times, al.LOCALIZE_ACCESS_TIMES_SQL),
    (searches.split_search_key, searches.SPLIT_SEARCH_KEY_SQL),
    (searches.add_calendar_columns, searches.ADD_CALENDAR_COLUMNS_SQL),
    (searches.add_elapsed, searches.ADD_ELAPSED_SQL),
    (searches.add_shifted_dates, searches.ADD_SHIFTED_DATES_SQL),
    (ratings.rating_summary_per_sku, ratings.RATING_SUMMARY_PER_SKU_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    con = duckdb_connection(tables)
    assert_same_rows(spark_rows(job(spark, tables)), duckdb_rows(con, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_clients_within_five_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    exact = dict(duckdb_connection(tables).execute(al.EXACT_DISTINCT_CLIENTS_SQL).fetchall())
    got = {r.day: r.clients_est for r in al.distinct_clients_per_day_approx(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def _exact_seconds(tables):
    con = duckdb_connection(tables)
    rows = con.execute("WITH " + al._REQUEST_SQL + r"""
      SELECT request, TRY_CAST(split_part(trim(line), ' ', -1) AS DOUBLE) AS s FROM r
      WHERE regexp_full_match(split_part(trim(line), ' ', -1), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    """).fetchall()
    out = {}
    for req, s in rows:
        out.setdefault(req, []).append(s)
    return out


def test_latency_percentiles_within_rank_error(spark, sf_small):
    exact = _exact_seconds(sf_small)
    got = {r.request: r for r in al.request_latency_percentiles(spark, sf_small).collect()}
    assert set(got) == set(exact)
    for req, values in exact.items():
        values.sort()
        n = len(values)
        assert got[req].n == n
        for q, est in ((0.5, got[req].p50), (0.95, got[req].p95), (0.99, got[req].p99)):
            target = math.ceil(q * n)
            lo = sum(v < est for v in values) + 1
            hi = sum(v <= est for v in values)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (req, q, est)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_terms_error_bounds(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    exact = dict(duckdb_connection(tables).execute(searches.EXACT_SEARCH_TERM_COUNTS_SQL).fetchall())
    total = sum(exact.values())
    got = {r.term: r.n_est for r in searches.approx_top_search_terms(spark, tables).collect()}
    for term, n in exact.items():
        if n >= 0.01 * total:
            assert term in got
        if n < 0.005 * total:
            assert term not in got
    for term, est in got.items():
        assert abs(est - exact[term]) <= 0.001 * total


def test_frequent_terms_small_sketch_keeps_bound(spark):
    # Made-up terms: one heavy hitter among many singletons, with a small sketch.
    rows = [("hot",)] * 300 + [(f"t{i}",) for i in range(700)]
    df = spark.createDataFrame(rows, "term string").repartition(4)
    got = {r.term: r.n_est for r in searches.frequent_terms(df, support=0.1, tracked=200).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 300) <= 1000 * 3.5 / 200


def _java_hash(s: str) -> int:
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_publish_partitions_match_string_hash(spark, sf_small):
    rows = ratings.publish_ratings(spark, sf_small).collect()
    assert rows
    for r in rows:
        assert r.target_partition == _java_hash(r.key) % 6
    keys = spark.createDataFrame([("Aa",), ("BB",), ("好评",), ("",), ("polygenelubricants",), ("😀x",)], "key string")
    from kestrel.functions.hashing import java_string_hash

    got = [r.h for r in keys.select(java_string_hash(keys.key).alias("h")).collect()]
    assert got == [_java_hash(k) for k in ["Aa", "BB", "好评", "", "polygenelubricants", "😀x"]]
    assert got[0] == got[1] == 2112


def _responses_by_python(tables, spark):
    lines = (
        spark.read.parquet(os.path.join(tables, "text_inputs.parquet"))
        .filter("file_name like 'input/responses/%'")
        .collect()
    )
    parsed = []
    for r in lines:
        try:
            doc = json.loads(r.line)
        except ValueError:
            doc = None
        parsed.append((r.file_name, r.line_no, doc if isinstance(doc, dict) else None))
    return parsed


def _compact(v):
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_request_status_per_day(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same_rows(
        spark_rows(al.request_status_per_day(spark, tables)),
        duckdb_rows(duckdb_connection(tables), al.REQUEST_STATUS_PER_DAY_SQL),
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sku_rating_trend_per_day(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same_rows(
        spark_rows(ratings.sku_rating_trend_per_day(spark, tables)),
        duckdb_rows(duckdb_connection(tables), ratings.SKU_RATING_TREND_PER_DAY_SQL),
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_client_sessions(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same_rows(
        spark_rows(al.client_sessions(spark, tables)),
        duckdb_rows(duckdb_connection(tables), al.CLIENT_SESSIONS_SQL),
    )


def test_sessions_of_a_busy_key_and_pauses_as_long_as_the_gap(spark):
    from pyspark.sql import functions as F

    from kestrel.operators.sessions import session_blocks, session_summary, with_time_block

    # Made-up events: one hot key with a gap in the middle, and two quiet keys.
    rows = [(i, "hot", 60 * i + (4000 if i >= 50 else 0)) for i in range(100)]
    rows += [(1000, "a", 0), (1001, "a", 5000), (1002, "b", 10), (1003, "b", 1810), (1004, "b", 3611)]
    df = spark.createDataFrame(rows, "id int, k string, t long").select(
        "id", "k", F.timestamp_seconds("t").alias("ts")).repartition(6)
    got = {(r.k, r.session_no): r.requests for r in session_summary(df, "k", "ts").collect()}
    assert got == {("hot", 1): 50, ("hot", 2): 50, ("a", 1): 1, ("a", 2): 1, ("b", 1): 2, ("b", 2): 1}
    split = session_blocks(with_time_block(df.where("k = 'b'"), "ts"), "k", "ts", break_at_gap=True)
    assert split.agg(F.max("session_no")).first()[0] == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_session_pages(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same_rows(
        spark_rows(al.session_pages(spark, tables)),
        duckdb_rows(duckdb_connection(tables), al.SESSION_PAGES_SQL),
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_publish_ratings_match_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same_rows(
        spark_rows(ratings.publish_ratings(spark, tables)),
        duckdb_rows(duckdb_connection(tables), ratings.PUBLISH_RATINGS_SQL),
    )


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_instants_of_times_that_daylight_saving_skips(spark, zone):
    from kestrel.functions.timezones import instant_from_utc

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        wall = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:05:23.000007' AS wall")
        assert wall.select(F.unix_micros(instant_from_utc("wall"))).first()[0] == 1_710_036_323_000_007
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
