"""Text-file jobs against DuckDB statements of the same rules, on regular and odd tables."""

from __future__ import annotations

import os

import pytest

from kestrel.plans import text_files as tf
from tests.compare import assert_same_rows, duckdb_connection, duckdb_rows, spark_rows

CASES = [
    (tf.word_count_job, tf.WORD_COUNT_SQL),
    (tf.word_count_with_counters, tf.WORD_COUNT_SINGLE_SPACE_SQL),
    (tf.distinct_lines, tf.DISTINCT_LINES_SQL),
    (tf.yearly_max_temperature, tf.YEARLY_MAX_TEMPERATURE_SQL),
    (tf.salary_ranking, tf.SALARY_RANKING_SQL),
    (tf.group_sort_job, tf.GROUP_SORT_SQL),
    (tf.subject_average_scores, tf.SUBJECT_AVERAGE_SQL),
    (tf.sort_scores, tf.SORT_SCORES_SQL),
    (tf.top_three_numbers, tf.TOP_THREE_NUMBERS_SQL),
    (tf.count_above_threshold, tf.COUNT_ABOVE_THRESHOLD_SQL),
    (tf.stay_records_latest_first, tf.STAY_LATEST_FIRST_SQL),
    (tf.read_documents, tf.READ_DOCUMENTS_SQL),
    (tf.format_kv_rows, tf.FORMAT_KV_ROWS_SQL),
    (tf.chinese_term_count, tf.CHINESE_TERM_COUNT_SQL),
    (tf.read_json_files, tf.READ_JSON_FILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    con = duckdb_connection(tables)
    assert_same_rows(spark_rows(job(spark, tables)), duckdb_rows(con, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_salary_ranking_positions(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    con = duckdb_connection(tables)
    got = spark_rows(tf.salary_ranking(spark, tables))
    want = duckdb_rows(con, tf.SALARY_RANKING_SQL)
    # Rows equal in amount and name may swap positions; compare the (position, amount) and name multisets.
    assert sorted((p, a) for p, _, a in got) == sorted((p, a) for p, _, a in want)
    assert sorted(n for _, n, _ in got) == sorted(n for _, n, _ in want)
    names_by_pos = {p: (a, n) for p, n, a in got}
    keys = [names_by_pos[p] for p in sorted(names_by_pos)]
    assert keys == sorted(keys, key=lambda k: (-k[0], k[1]))


def test_positions_independent_of_partitioning(spark, sf_small):
    a = spark_rows(tf.sort_scores(spark, sf_small))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = spark_rows(tf.sort_scores(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
