"""Shop order/product jobs against DuckDB statements of the same rules."""

from __future__ import annotations

import os
import random

import pytest

from kestrel.operators import hierarchy
from kestrel.plans import shop
from kestrel.plans.jobs import run_job
from kestrel.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_connection, duckdb_rows, spark_rows

CASES = [
    (shop.order_product_join, shop.ORDER_PRODUCT_JOIN_SQL),
    (shop.top_order_line, shop.TOP_ORDER_LINE_SQL),
    (shop.validate_shop_lines, shop.VALIDATE_SHOP_LINES_SQL),
    (shop.normalize_order_dates, shop.NORMALIZE_ORDER_DATES_SQL),
    (shop.flatten_category_tree, shop.FLATTEN_CATEGORY_TREE_SQL),
    (shop.category_sales, shop.CATEGORY_SALES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    con = duckdb_connection(tables)
    assert_same_rows(spark_rows(job(spark, tables)), duckdb_rows(con, sql))


def test_join_keeps_every_order_line_once(spark, sf_small):
    records = shop.shop_records(shop._shop_lines(spark, sf_small))
    assert shop.join_orders_to_products(records).count() == shop.order_lines(records).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_catalogue(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    catalogue = shop.product_catalogue(shop.shop_records(shop._shop_lines(spark, tables)), read_table(spark, tables, "category_tree"))
    assert_same_rows(spark_rows(catalogue), duckdb_rows(duckdb_connection(tables), shop.PRODUCT_CATALOGUE_SQL))


def test_catalogue_of_gbk_files(spark, scratch_dir):
    # Made-up product lines in GBK: two prices of one product, an unknown category and a broken price.
    folder, tree = os.path.join(scratch_dir, "products"), os.path.join(scratch_dir, "tree.parquet")
    os.makedirs(folder)
    with open(os.path.join(folder, "p.csv"), "w", encoding="gbk") as out:
        out.write("#pid,pname,category_id,price\nP1, 耳机 ,2,9.5\nP1,耳机,2,8\nP2,水杯,77,1\nP3,坏,2,N/A\n")
    nodes = [(1, None, 0, "数码"), (2, 1, 0, "音频")]
    spark.createDataFrame(nodes, "node_id long, parent_id long, position int, name string").write.parquet(tree)
    result = run_job(spark, "product_catalogue", folder, os.path.join(scratch_dir, "out"), categories=tree)
    assert result.succeeded and result.counters == {"rejected": 1}, result.error
    rows = {r.pid: (r.pname, r.price, r.n_prices, r.categories) for r in spark.read.json(result.output).collect()}
    assert rows == {"P1": ("耳机", 8.0, 2, ["数码", "音频"]), "P2": ("水杯", 1.0, 1, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_revenue_per_day(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same_rows(
        spark_rows(shop.order_revenue_per_day(spark, tables)),
        duckdb_rows(duckdb_connection(tables), shop.ORDER_REVENUE_PER_DAY_SQL),
    )


def test_roots_of_deep_chains_and_large_ids(spark):
    # A made-up chain of 5,000 nodes with ids above 2^31, a lone node, a lost parent and a cycle.
    base = 3_000_000_000
    rows = [(base, None)] + [(base + i, base + i - 1) for i in range(1, 5000)] + [(1, None), (2, 77), (3, 4), (4, 3), (5, 3)]
    nodes = spark.createDataFrame(rows, "node_id long, parent_id long")
    found = {r.node: r.root for r in hierarchy.tree_roots(nodes).collect()}
    assert found == {base + i: base for i in range(5000)} | {1: 1, 2: 2}


def plain_positions(rows):
    """(root, depth, level-order and pre-order position) of each node, by walking the trees."""
    children, known = {}, {n for n, _, _ in rows}
    for node, parent, position in rows:
        children.setdefault(parent if parent in known else None, []).append((position, node))
    found = {}
    for _, root in children.get(None, []):
        order, stack = [], [(root, 0)]
        while stack:
            node, depth = stack.pop()
            order.append((depth, len(order) + 1, node))
            stack.extend((c, depth + 1) for _, c in sorted(children.get(node, []), reverse=True))
        for level_place, (depth, place, node) in enumerate(sorted(order), 1):
            found[node] = root, depth, level_place, place
    return found


def made_up_forest():
    """Random trees, a parent with most nodes below it, lost parents, and a cycle with a node that leads into it."""
    pick = random.Random(8)
    rows = [(i, pick.choice([None, 10_000_000, *range(max(1, i - 30), i)]) if i > 1 else None, pick.randint(0, 3)) for i in range(1, 90)]
    rows += [(i, 7, pick.randint(0, 50)) for i in range(1000, 1150)]
    return rows, [(5001, 5002, 0), (5002, 5001, 0), (5003, 5001, 1)]


def made_up_chain(size):
    return [(i, i - 1 if i else None, 0) for i in range(size)], []


@pytest.mark.parametrize("forest", [made_up_forest(), made_up_chain(10_000), ([], [])])
def test_positions_equal_a_plain_walk(spark, monkeypatch, forest):
    rows, lost = forest
    rounds, ranked = [], hierarchy._ranked_upwards
    monkeypatch.setattr(hierarchy, "_ranked_upwards", lambda state, double: ranked(state, lambda s: (rounds.append(1), double(s))[1]))
    nodes = spark.createDataFrame(rows + lost, "node_id bigint, parent_id bigint, position int")
    found = {r.node_id: (r.root, r.depth, r.bfs_pos, r.dfs_pos) for r in hierarchy.flatten_hierarchy(nodes).collect()}
    assert found == plain_positions(rows)
    assert len(rounds) <= 2 * 14  # twice the logarithm of 10,000 levels
