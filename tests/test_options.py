"""Documented options and same-pass counters, on small made-up rows."""

from __future__ import annotations

from pyspark.sql import Observation

from kestrel.plans import access_logs
from kestrel.plans import text_files as tf


def _lines(spark, folder, texts):
    rows = [(f"{folder}f.txt", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_salary_ranking_ties_kept_or_collapsed(spark):
    lines = _lines(spark, tf.SALARY, ["ann    500", "bob    500", "cy    300    ", "bad line", "dan     7"])
    records = tf.salary_records(lines)
    kept = [(r.position, r.name, r.amount) for r in tf.rank_by_amount(records).orderBy("position").collect()]
    assert kept == [(1, "ann", 500), (2, "bob", 500), (3, "cy", 300)]
    collapsed = [(r.name, r.amount) for r in tf.rank_by_amount(records, collapse_ties=True).orderBy("position").collect()]
    assert collapsed == [("ann", 500), ("cy", 300)]
    reasons = {r.line_no: r.reason for r in records.filter("NOT valid").collect()}
    assert reasons == {4: "field_count", 5: "bad_number"}


def test_average_divisor_fixed_or_true_mean(spark):
    lines = _lines(spark, tf.CLASS, ["li 90", "li 80  ", " wang -7", "------", ""])
    records = tf.score_records(lines)
    fixed = {r.name: (r.total, r.average) for r in tf.average_scores(records).collect()}
    assert fixed == {"li": (170, 56), "wang": (-7, -2)}
    mean = {r.name: r.average for r in tf.average_scores(records, divisor=None).collect()}
    assert mean == {"li": 85, "wang": -7}


def test_same_pass_counters(spark):
    # Made-up access-log lines: one hit, one request without HTTP, one line without a method.
    lines = spark.createDataFrame(
        [(1, "f", '1.2.3.4 - - [01/Mar/2024:00:00:01 +0800] "GET /a HTTP/1.1" 200 5 0.1'),
         (2, "f", '1.2.3.4 - - [01/Mar/2024:00:00:02 +0800] "GET /b'),
         (3, "f", "noise")],
        "line_id bigint, file_name string, line string",
    )
    obs = Observation("requests")
    counts = {r.request: r.n for r in access_logs.count_requests(lines, obs).collect()}
    assert counts == {"GET /a": 1} and obs.get["rejected"] == 1
    values = spark.createDataFrame([("f", 1, 3), ("f", 2, 9), ("f", 3, 6)], "file_name string, line_no bigint, value bigint")
    kept_obs = Observation("kept")
    kept = tf.filter_above(values, 5, kept_obs).collect()
    assert [r.value for r in kept] == [9, 6] and kept_obs.get["kept"] == 2
