"""Order and product jobs over the lines of the shop's CSV input folder.

One folder holds both kinds of file: files whose base name starts with
``order`` hold ``order_id,order_date,pid,amount`` lines and all others hold
``pid,pname,category_id,price`` lines.  Every file starts with a ``#``
header.  All jobs share one parse (:func:`shop_records`), which routes each
line by its file name, splits and trims its fields and gives each bad line a
reason, so the join, the validation report and the cleaning jobs agree on
what a valid line is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.parsing import base_name, split_trimmed, strict_double, strict_int, strict_long
from kestrel.operators.hierarchy import flatten_hierarchy, tree_paths, tree_roots
from kestrel.operators.relational import enrich, first_per_key
from kestrel.sources.tables import read_table


def _shop_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_lines")


def shop_records(lines: DataFrame, order_prefix: str = "order") -> DataFrame:
    """Route, split and check every non-blank, non-header line.

    Columns: file_name, line_no, line, kind ('order' or 'product'), fields
    (trimmed), reason (null for a valid line, else 'field_count' or
    'bad_number').
    """
    kind = F.when(base_name("file_name").startswith(order_prefix), F.lit("order")).otherwise(F.lit("product"))
    fields = split_trimmed("line", ",")
    f = [F.get(fields, i) for i in range(4)]
    order_ok = strict_long(f[0]).isNotNull() & strict_int(f[3]).isNotNull()
    product_ok = strict_int(f[2]).isNotNull() & strict_double(f[3]).isNotNull()
    reason = (
        F.when(F.size(fields) != 4, F.lit("field_count"))
        .when((F.col("kind") == "order") & ~order_ok, F.lit("bad_number"))
        .when((F.col("kind") == "product") & ~product_ok, F.lit("bad_number"))
    )
    kept = lines.filter((F.trim("line") != "") & ~F.col("line").startswith("#"))
    return kept.select("file_name", "line_no", "line", kind.alias("kind"), fields.alias("fields")).withColumn(
        "reason", reason
    )


def order_lines(records: DataFrame) -> DataFrame:
    """Valid order lines: source_file, line_no, order_id, order_date (text), pid, amount."""
    f = F.col("fields")
    return records.filter((F.col("kind") == "order") & F.col("reason").isNull()).select(
        F.col("file_name").alias("source_file"),
        "line_no",
        strict_long(F.get(f, 0)).alias("order_id"),
        F.get(f, 1).alias("order_date"),
        F.get(f, 2).alias("pid"),
        strict_int(F.get(f, 3)).alias("amount"),
    )


def product_lines(records: DataFrame) -> DataFrame:
    """Valid product lines: pid, pname, category_id, price."""
    f = F.col("fields")
    return records.filter((F.col("kind") == "product") & F.col("reason").isNull()).select(
        F.get(f, 0).alias("pid"),
        F.get(f, 1).alias("pname"),
        strict_int(F.get(f, 2)).alias("category_id"),
        strict_double(F.get(f, 3)).alias("price"),
    )


def products_by_pid(products: DataFrame) -> DataFrame:
    """One product per pid: the smallest price, then smallest name, then category."""
    return first_per_key(products, ["pid"], ["price", "pname", "category_id"], ["pname", "category_id", "price"])


def join_orders_to_products(records: DataFrame) -> DataFrame:
    """Every valid order line once, with its product's columns or nulls."""
    joined = enrich(order_lines(records), products_by_pid(product_lines(records)), "pid")
    return joined.select(
        "source_file", "line_no", "order_id", "order_date", "pid", "amount", "pname", "category_id", "price"
    )


def order_product_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines left-joined to their products (one product per pid)."""
    return join_orders_to_products(shop_records(_shop_lines(spark, tables_dir)))


def rejected_lines(records: DataFrame) -> DataFrame:
    """The quarantine table: each bad line with its kind and reason."""
    return records.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "kind", "reason", "line")


def validate_shop_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bad order or product line with the first reason that applies."""
    return rejected_lines(shop_records(_shop_lines(spark, tables_dir)))


def largest_line_per_order(records: DataFrame) -> DataFrame:
    """For each order_id the line with the largest amount (ties: smallest pid, file, line)."""
    orders = order_lines(records).withColumn("neg_amount", -F.col("amount").cast("bigint"))
    best = first_per_key(orders, ["order_id"], ["neg_amount", "pid", "source_file", "line_no"], ["pid", "amount"])
    return best.select("order_id", "pid", "amount")


def top_order_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest order line of each order."""
    return largest_line_per_order(shop_records(_shop_lines(spark, tables_dir)))


def category_roots(tree: DataFrame) -> DataFrame:
    """node_id -> root node_id for every node of the category forest."""
    return tree_roots(tree).select(F.col("node").alias("category_id"), F.col("root").alias("root_id"))


def sales_by_root_category(joined: DataFrame, roots: DataFrame) -> DataFrame:
    """Lines, quantity and exact revenue per top-level category (null root for unplaced lines)."""
    price = F.col("price").cast("decimal(18,2)")
    placed = joined.withColumn("category_id", F.col("category_id").cast("bigint")).join(roots, "category_id", "left")
    return placed.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast("bigint").alias("quantity"),
        F.sum(F.col("amount").cast("decimal(10,0)") * price).cast("decimal(38,2)").alias("revenue"),
    )


def category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and revenue of valid order lines per top-level product category."""
    joined = join_orders_to_products(shop_records(_shop_lines(spark, tables_dir)))
    roots = category_roots(read_table(spark, tables_dir, "category_tree"))
    return sales_by_root_category(joined, roots)


def flatten_category_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-order and pre-order positions of every category in its tree."""
    return flatten_hierarchy(read_table(spark, tables_dir, "category_tree"))


def category_names(tree: DataFrame) -> DataFrame:
    """(category_id, categories): the names from the root down to each node of the category forest."""
    steps = tree_paths(tree).select("node", F.posexplode("path").alias("depth", "step"))
    names = tree.select("node_id", "name")
    named = steps.join(names, steps["step.node_id"] == names["node_id"]).groupBy(F.col("node").alias("category_id"))
    in_order = F.array_sort(F.collect_list(F.struct("depth", "name")))
    return named.agg(F.transform(in_order, lambda step: step["name"]).alias("categories"))


def product_catalogue(records: DataFrame, tree: DataFrame) -> DataFrame:
    """One row per product with a valid line, its number of different prices and the names of its categories."""
    products = product_lines(records)
    prices = products.groupBy("pid").agg(F.count_distinct("price").alias("n_prices"))
    catalogue = products_by_pid(products).join(prices, "pid").withColumn("node", F.col("category_id").cast("bigint"))
    names = category_names(tree).withColumnRenamed("category_id", "node")
    return catalogue.join(names, "node", "left").select("pid", "pname", "category_id", "price", "n_prices", "categories")


# Accepted order-date layouts, tried in order: (shape of the text, Spark date pattern).
ORDER_DATE_FORMATS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
)


def parse_mixed_date(text, formats=ORDER_DATE_FORMATS, earliest: str = "1900-01-01"):
    """The first format whose shape matches and whose date exists; null before ``earliest``."""
    parsed = F.coalesce(*[F.when(text.rlike(shape), F.try_to_date(text, fmt)) for shape, fmt in formats])
    return F.when(parsed >= F.lit(earliest).cast("date"), parsed)


def order_dates(records: DataFrame) -> DataFrame:
    """Order lines with at least two fields, their date text, parsed date and reject flag."""
    orders = records.filter((F.col("kind") == "order") & (F.size("fields") >= 2))
    text = F.get(F.col("fields"), 1)
    return orders.select(
        F.col("file_name").alias("source_file"), "line_no", text.alias("order_date_text")
    ).withColumn("order_date", parse_mixed_date(F.col("order_date_text"))).withColumn(
        "rejected", F.col("order_date").isNull()
    )


def normalize_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixed-format order dates as dates; invalid ones flagged as rejected."""
    return order_dates(shop_records(_shop_lines(spark, tables_dir)))


_SHOP_PARSE_SQL = r"""
s AS (
  SELECT file_name, line_no, line,
         CASE WHEN starts_with(regexp_extract(file_name, '[^/]*$'), 'order') THEN 'order' ELSE 'product' END AS kind,
         list_transform(string_split(line, ','), lambda x: trim(x)) AS f
  FROM shop_lines WHERE trim(line) <> '' AND NOT starts_with(line, '#')),
o AS (
  SELECT file_name AS source_file, line_no, TRY_CAST(f[1] AS BIGINT) AS order_id, f[2] AS order_date, f[3] AS pid,
         TRY_CAST(f[4] AS INTEGER) AS amount
  FROM s WHERE kind = 'order' AND len(f) = 4
   AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+')
   AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL),
p AS (
  SELECT f[1] AS pid, f[2] AS pname, TRY_CAST(f[3] AS INTEGER) AS category_id, TRY_CAST(f[4] AS DOUBLE) AS price
  FROM s WHERE kind = 'product' AND len(f) = 4
   AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
   AND regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')),
bp AS (
  SELECT pid, pname, category_id, price FROM p
  QUALIFY row_number() OVER (PARTITION BY pid ORDER BY price, pname, category_id) = 1),
j AS (
  SELECT o.source_file, o.line_no, o.order_id, o.order_date, o.pid, o.amount, bp.pname, bp.category_id, bp.price
  FROM o LEFT JOIN bp USING (pid))
"""

ORDER_PRODUCT_JOIN_SQL = "WITH " + _SHOP_PARSE_SQL + "SELECT * FROM j"

TOP_ORDER_LINE_SQL = "WITH " + _SHOP_PARSE_SQL + """
SELECT order_id, pid, amount FROM o
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY amount DESC, pid, source_file, line_no) = 1
"""

VALIDATE_SHOP_LINES_SQL = "WITH " + _SHOP_PARSE_SQL + r"""
SELECT file_name, line_no, kind,
  CASE WHEN len(f) <> 4 THEN 'field_count' ELSE 'bad_number' END AS reason, line
FROM s
WHERE len(f) <> 4
   OR (kind = 'order' AND NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+')
                               AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL))
   OR (kind = 'product' AND NOT (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
                               AND regexp_full_match(f[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
"""

NORMALIZE_ORDER_DATES_SQL = "WITH " + _SHOP_PARSE_SQL + r"""
, d AS (
  SELECT file_name AS source_file, line_no, f[2] AS order_date_text FROM s WHERE kind = 'order' AND len(f) >= 2),
e AS (
  SELECT *, CAST(COALESCE(
     CASE WHEN regexp_full_match(order_date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date_text, '%Y-%m-%d') END,
     CASE WHEN regexp_full_match(order_date_text, '[0-9]{8}') THEN try_strptime(order_date_text, '%Y%m%d') END,
     CASE WHEN regexp_full_match(order_date_text, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(order_date_text, '%Y/%-m/%-d') END
  ) AS DATE) AS parsed FROM d)
SELECT source_file, line_no, order_date_text,
       CASE WHEN parsed >= DATE '1900-01-01' THEN parsed END AS order_date,
       NOT coalesce(parsed >= DATE '1900-01-01', false) AS rejected
FROM e
"""

FLATTEN_CATEGORY_TREE_SQL = """
WITH RECURSIVE t(node_id, root, depth, path) AS (
  SELECT c.node_id, c.node_id, 0, [{'p': c.position, 'n': c.node_id}]
  FROM category_tree c
  WHERE c.parent_id IS NULL OR c.parent_id NOT IN (SELECT node_id FROM category_tree)
  UNION ALL
  SELECT c.node_id, t.root, t.depth + 1, list_append(t.path, {'p': c.position, 'n': c.node_id})
  FROM category_tree c JOIN t ON c.parent_id = t.node_id)
SELECT node_id, root, depth,
       row_number() OVER (PARTITION BY root ORDER BY depth, path) AS bfs_pos,
       row_number() OVER (PARTITION BY root ORDER BY path) AS dfs_pos
FROM t
"""

CATEGORY_SALES_SQL = "WITH RECURSIVE " + _SHOP_PARSE_SQL + """
, t(node_id, root) AS (
  SELECT c.node_id, c.node_id FROM category_tree c
  WHERE c.parent_id IS NULL OR c.parent_id NOT IN (SELECT node_id FROM category_tree)
  UNION ALL
  SELECT c.node_id, t.root FROM category_tree c JOIN t ON c.parent_id = t.node_id)
SELECT t.root AS root_id, count(*) AS lines, sum(amount)::BIGINT AS quantity,
       CAST(sum(amount * CAST(price AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS revenue
FROM j LEFT JOIN t ON j.category_id = t.node_id
GROUP BY t.root
"""


def revenue_by_order_date(records: DataFrame) -> DataFrame:
    """Per cleaned order date: order lines, lines with a product, quantity and exact revenue.

    Lines whose date does not parse are left out; lines without a product
    count as lines and quantity but add no revenue.
    """
    joined = join_orders_to_products(records).withColumn("day", parse_mixed_date(F.col("order_date")))
    price = F.col("price").cast("decimal(18,2)")
    dated = joined.filter(F.col("day").isNotNull())
    return dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("price").alias("matched_lines"),
        F.sum("amount").cast("bigint").alias("quantity"),
        F.coalesce(F.sum(F.col("amount").cast("decimal(10,0)") * price), F.lit(0)).cast("decimal(38,2)").alias(
            "revenue"
        ),
    )


def order_revenue_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily order report: lines, matched lines, quantity and revenue per cleaned order date."""
    return revenue_by_order_date(shop_records(_shop_lines(spark, tables_dir)))


ORDER_REVENUE_PER_DAY_SQL = "WITH " + _SHOP_PARSE_SQL + r"""
, d AS (
  SELECT *, CAST(COALESCE(
     CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d') END,
     CASE WHEN regexp_full_match(order_date, '[0-9]{8}') THEN try_strptime(order_date, '%Y%m%d') END,
     CASE WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(order_date, '%Y/%-m/%-d') END
  ) AS DATE) AS day FROM j)
SELECT day, count(*) AS lines, count(price) AS matched_lines, sum(amount)::BIGINT AS quantity,
       CAST(coalesce(sum(amount * CAST(price AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS revenue
FROM d WHERE day >= DATE '1900-01-01' GROUP BY day
"""

PRODUCT_CATALOGUE_SQL = "WITH RECURSIVE " + _SHOP_PARSE_SQL + """,
t(node_id, names) AS (
  SELECT node_id, [name] FROM category_tree WHERE parent_id IS NULL OR parent_id NOT IN (SELECT node_id FROM category_tree)
  UNION ALL SELECT c.node_id, list_append(t.names, c.name) FROM category_tree c JOIN t ON c.parent_id = t.node_id)
SELECT pid, pname, category_id, price, n_prices, names AS categories
FROM bp JOIN (SELECT pid, count(DISTINCT price) AS n_prices FROM p GROUP BY pid) USING (pid) LEFT JOIN t ON node_id = category_id
"""
