"""Shop visits: the day's funnel and the revenue of search terms, against plain loops over the same lines."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict
from decimal import Decimal
from urllib.parse import unquote_to_bytes

import pytest
from pyspark.sql import functions as F

from kestrel.plans import shop, visits
from kestrel.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of, spark_rows

_TIME = re.compile(r"\[(\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\]")


def _term(target: str) -> str | None:
    page, _, query = target.partition("?")
    values = [p.partition("=")[2] for p in query.split("&") if p.partition("=")[0] == "q"]
    if page != "/search" or not values or re.search("%(?![0-9A-Fa-f]{2})", values[0]):
        return None
    try:
        return unquote_to_bytes(values[0].replace("+", " ")).decode().strip(" ") or None
    except UnicodeDecodeError:
        return None


def _sessions(rows) -> list[list[tuple]]:
    """Lists of (time, line_id, page, term), one per session."""
    by_client = defaultdict(list)
    for line_id, line in rows:
        start = line.find("GET") if "GET" in line else line.find("POST")
        time, end = _TIME.search(line), line.find("HTTP", start)
        if start < 0 or end < 0 or not time:
            continue
        words = [w for w in line[start:end].strip(" ").split(" ") if w]
        at = dt.datetime.strptime(time[1], "%d/%b/%Y:%H:%M:%S %z")
        target = words[1] if len(words) > 1 else ""
        by_client[line.strip(" ").split(" ")[0]].append((at, line_id, target.partition("?")[0], _term(target)))
    sessions = []
    for events in by_client.values():
        events.sort(key=lambda e: e[:2])
        for before, event in zip([None, *events], events):
            if before is None or event[0] - before[0] >= dt.timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(event)
    return sessions


def _funnel(sessions, pids):
    days = defaultdict(lambda: [0, 0, 0, 0])
    for s in sessions:
        pages = {e[2] for e in s}
        steps = [True, bool(pages & {f"/product/{p}.html" for p in pids}), "/search" in pages, any(p.startswith("/order/") for p in pages)]
        day = days[(s[0][0].astimezone(dt.timezone(dt.timedelta(hours=8)))).date()]
        for i in range(4):
            day[i] += all(steps[: i + 1])
    return [(d, *n) for d, n in days.items()]


def _revenue(sessions, worth):
    used, first = defaultdict(int), {}
    for s in sessions:
        for term in {e[3] for e in s} - {None}:
            used[term] += 1
        for at, line_id, page, _ in s:
            if page.startswith("/order/") and page[7:] in worth:
                before = [(e[0], e[1], e[3]) for e in s if e[3] and e[0] <= at]
                found = (at, line_id, max(before)[2] if before else None)
                first[page] = min(first.get(page, found), found, key=lambda f: f[:2])
    totals = {t: [n, 0, Decimal(0)] for t, n in used.items()}
    for page, (_, _, term) in first.items():
        row = totals.setdefault(term, [0, 0, Decimal(0)])
        row[1] += 1
        row[2] += worth[page[7:]]
    return [(t, *row) for t, row in totals.items()]


def _compare(spark, lines, products, revenue):
    sessions = _sessions([(r.line_id, r.line) for r in lines.collect()])
    assert_same_rows(spark_rows(visits.conversion_funnel(lines, products)), rows_of(_funnel(sessions, {r.pid for r in products.collect()})))
    worth = {str(r.order_id): r.revenue for r in revenue.collect()}
    assert_same_rows(spark_rows(visits.revenue_per_search_term(lines, revenue)), rows_of(_revenue(sessions, worth)))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_stored_visits(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    records = shop.shop_records(read_table(spark, tables, "shop_lines"))
    _compare(spark, read_table(spark, tables, "visit_lines"), shop.product_lines(records).select("pid").distinct(),
             visits.order_revenue(shop.join_orders_to_products(records)))


def test_made_up_visits(spark):
    # Made-up requests of three clients: pauses of exactly 30 minutes, ties in time, odd search terms, repeated orders.
    hits = [
        ("a", "10:00:00", "/search?q=red+hat"), ("a", "10:29:59", "/product/P1.html"), ("a", "10:59:58", "/order/7"),
        ("a", "11:29:58", "/order/7?again=1"), ("a", "11:29:58", "/search?x=1&q=%E5%B8%BD&q=b"), ("a", "11:30:00", "/order/8"),
        ("b", "10:00:00", "/order/9"), ("b", "10:00:00", "/search?q=late"), ("b", "10:00:00", "/search?q=later"),
        ("b", "10:10:00", "/search?q=%zz"), ("b", "10:10:01", "/search?q=%FF"), ("b", "10:10:02", "/search?q=+"),
        ("c", "23:59:00", "/order/10"), ("c", "23:59:30", "/search?Q=x"), ("c", "23:59:40", "/search"), ("c", "23:59:50", "/order/404"),
    ]
    rows = [(i, f'{who} - - [01/Mar/2024:{at} +0800] "GET {page} HTTP/1.1" 200 5 0.1') for i, (who, at, page) in enumerate(hits)]
    rows += [(100, ""), (101, "a - - [01/Mar/2024:"), (102, 'a - - "GET / HTTP/1.1"')]
    lines = spark.createDataFrame(rows, "line_id long, line string").repartition(3)
    revenue = spark.createDataFrame([(i, i * 10) for i in (7, 8, 9, 10, 11)], "order_id long, n int").select(
        "order_id", F.col("n").cast("decimal(38,2)").alias("revenue"))
    _compare(spark, lines, spark.createDataFrame([("P1",)], "pid string"), revenue)
    _compare(spark, lines.limit(0), spark.createDataFrame([("P1",)], "pid string"), revenue)
