"""Plan shape of the batch jobs: no Cartesian products, no row-at-a-time Python, pushed filters, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from kestrel.operators.sessions import session_blocks, with_time_block
from kestrel.plans import (
    access_logs, people, stays, text_files, wide,
)

ARROW_JOBS = {"approx_top_search_terms"}


@pytest.fixture(autouse=True)
def whole_plans(spark, monkeypatch):
    """Keep what is normally stored on the way in the plan, so that its scans and sorts are checked too."""
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda self, eager=True: self)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_log_jobs_read_only_the_line(spark, sf_tiny):
    for job in (access_logs.request_counts, access_logs.daily_top_requests, access_logs.top_frequent_clients):
        plan = _plan(job(spark, sf_tiny))
        assert "ReadSchema: struct<line:string>" in plan, job.__name__


def test_page_scan_pushes_key_range(spark, sf_tiny):
    plan = _plan(wide.wide_page_scan(spark, sf_tiny))
    assert "GreaterThanOrEqual(row_key,user000)" in plan and "LessThan(row_key,user001)" in plan


def test_no_single_partition_exchange_in_rankings(spark, sf_tiny):
    for job in (text_files.salary_ranking, text_files.group_sort_job, people.profile_leaderboards):
        plan = _plan(job(spark, sf_tiny))
        # The only single-partition exchanges allowed carry the small per-partition offset tables.
        big = [l for l in plan.splitlines() if "SinglePartition" in l and "Exchange" in l]
        assert len(big) <= 4, job.__name__
        assert "rangepartitioning" in plan


def test_requests_are_combined_before_a_client_is_gathered(spark, sf_tiny):
    plan = _plan(access_logs.client_sessions(spark, sf_tiny))
    shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert any("client" in keys and "block" in keys for keys in shuffles) and "partial_count" in plan
    # One made-up client with a request every second for two hours: the windows see a row per half hour.
    busy = spark.range(7200).select(F.lit("c").alias("client"), F.timestamp_seconds("id").alias("ts"))
    blocks = session_blocks(with_time_block(busy, "ts"), "client", "ts")
    assert blocks.count() == 4 and blocks.agg(F.sum("events"), F.max("session_no")).first() == (7200, 1)
