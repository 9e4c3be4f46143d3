"""The typed access log and the live error monitor built on it."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kestrel.plans import access_logs as al
from kestrel.plans.jobs import run_job
from kestrel.streaming import access_logs as monitor
from tests.compare import assert_same_rows, duckdb_connection, duckdb_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_and_monitor_match_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    con = duckdb_connection(tables)
    assert_same_rows(spark_rows(al.access_log_table(spark, tables)), duckdb_rows(con, al.ACCESS_LOG_TABLE_SQL))
    assert_same_rows(spark_rows(monitor.live_error_monitor(spark, tables)), duckdb_rows(con, monitor.LIVE_ERROR_MONITOR_SQL))


# Made-up lines: the first four are valid, and every other one breaks one rule.
GOOD = [
    '10.0.0.1 - - [29/Feb/2024:23:30:00 -0130] "GET /a?b=1?c HTTP/1.1" 200 - 0.5',
    ' ﻿10.0.0.2 - u [01/Mar/2024:00:00:59 +0000] "put /% x/1" 503 12 3  ',
    '10.0.0.3 - - [01/Mar/2024:08:01:00 +0800] "GET /? HTTP/1.0" 599 9223372036854775807 .25',
    '10.0.0.4 - - [01/Mar/2024:08:01:59 +0800] "GET 中文 HTTP/1.0" 600 0 1',
]
BAD = [
    "", " ", GOOD[0].replace("29/Feb/2024", "29/Feb/2023"), GOOD[0].replace("Feb", "feb"), GOOD[0].replace("23:30:00", "24:30:00"),
    GOOD[0].replace("23:30:00", "23:30:60"), GOOD[0].replace(" -0130", ""), GOOD[0].replace(" 200", "  200"), GOOD[0] + " more",
    GOOD[0].replace("200", "99999999999"), GOOD[2].replace("9223372036854775807", "9223372036854775808"), GOOD[0].replace("0.5", "fast"),
    GOOD[0].replace("0.5", "1e999"), GOOD[0].replace("GET", 'G"ET'), GOOD[0] + "\n",
]


def _lines(spark, texts, name="logs/web01/a.log"):
    return spark.createDataFrame([(i, name, t) for i, t in enumerate(texts)], "line_id long, file_name string, line string")


def test_only_whole_lines_are_requests(spark):
    rows = {r.line_id: r for r in al.typed_requests(_lines(spark, GOOD + BAD)).withColumn("at", F.unix_seconds("requested_at")).collect()}
    assert sorted(rows) == [0, 1, 2, 3]
    first = rows[0]
    assert (first.day, first.path, first.query, first.bytes) == (dt.date(2024, 2, 29), "/a", "b=1?c", None)
    assert first.at == dt.datetime(2024, 3, 1, 1, 0, tzinfo=dt.timezone.utc).timestamp()
    assert (rows[2].path, rows[2].query, rows[2].bytes, rows[2].seconds) == ("/", "", 2**63 - 1, 0.25)


def test_stored_log_is_replaced_and_rejects_are_kept(spark, scratch_dir):
    source = os.path.join(scratch_dir, "lines.parquet")
    _lines(spark, GOOD + BAD).write.parquet(source)
    for _ in range(2):
        result = run_job(spark, "access_log_table", source, scratch_dir)
        assert result.succeeded, result.error
        assert result.counters == {"rejected": len(BAD)}
        assert spark.read.parquet(result.output).count() == len(GOOD)
    assert {n for n in os.listdir(result.output) if n.startswith("day=")} == {"day=2024-02-29", "day=2024-03-01"}


def test_monitor_goes_on_after_a_stop_and_counts_late_lines(spark, scratch_dir):
    source, base = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "monitor")
    schema = "line_id long, file_name string, line string"
    for texts in (GOOD[2:], GOOD[:2] + BAD, GOOD):
        _lines(spark, texts).coalesce(1).write.mode("append").parquet(source)
        query = monitor.watch_errors(spark.readStream.schema(schema).parquet(source), base, every="1 second")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    everything = monitor.errors_per_minute(spark.read.parquet(source))
    found = monitor.watched_errors(spark, base)
    assert_same_rows(spark_rows(found.select(everything.columns)), spark_rows(everything))
    assert found.agg(F.sum("requests")).first()[0] == 2 * len(GOOD)
    assert monitor.errors_per_minute(_lines(spark, GOOD, "logs/a.log")).where("server is null").count() == 3
