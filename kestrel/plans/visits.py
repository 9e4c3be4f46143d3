"""Jobs over the access log of the shop's own pages: how visits turn into orders, and which searches earn money.

A client's requests form sessions that end after 30 idle minutes.  Both jobs reduce requests to one row per
client and stretch of time before sessions are put together (see :mod:`kestrel.operators.sessions`), so a shared
address with a large part of all visits is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.access_log import client_key, log_instant, request_text
from kestrel.functions.timezones import utc_wall_clock
from kestrel.operators.sessions import session_blocks, with_time_block
from kestrel.plans.shop import join_orders_to_products, product_lines, shop_records
from kestrel.sources.tables import read_table

SHOP_HOURS_AHEAD_OF_UTC = 8
SEARCH_PAGE = "/search"


def first_parameter(query: Column, name: str) -> Column:
    """The text of the first parameter called ``name`` in a URL's query, still encoded; null without one."""
    named = F.filter(F.split(query, "&", -1), lambda p: F.substring_index(p, "=", 1) == name)
    return F.regexp_replace(F.get(named, F.lit(0)), "^[^=]*=?", "")


def decoded_parameter(text: Column) -> Column:
    """A URL parameter as text: '+' is a space and %XX a byte of UTF-8; null when it is not valid."""
    parts = F.split(F.translate(text, "+", " "), "%", -1)
    escaped = F.transform(
        F.slice(parts, F.lit(2), F.size(parts)),
        lambda p: F.concat(F.substring(p, 1, 2), F.hex(F.substring(p, F.lit(3), F.length(p)))),
    )
    data = F.unhex(F.concat(F.hex(F.get(parts, F.lit(0))), F.array_join(escaped, "")))
    return F.when(~text.rlike("%(?![0-9A-Fa-f]{2})"), F.try_validate_utf8(data.cast("string")))


def page_requests(lines: DataFrame) -> DataFrame:
    """(line_id, client, ts, page, term, block) of every line with a client, a time and a request.

    ``page`` is the requested path without its query; ``term`` is what was searched for, null for other
    pages and for searches without a readable term.
    """
    request = request_text("line")
    target = F.get(F.split(request, " +"), F.lit(1))
    seen = lines.where(F.trim("line") != "").select(
        "line_id", client_key("line").alias("client"), log_instant("line").alias("ts"),
        request.alias("request"), target.alias("target"),
    ).where("ts is not null and request is not null")
    page = F.substring_index("target", "?", 1)
    query = F.when(F.instr("target", "?") > 0, F.regexp_replace("target", r"^[^?]*\?", ""))
    term = F.trim(decoded_parameter(first_parameter(query, "q")))
    return with_time_block(
        seen.select("line_id", "client", "ts", page.alias("page"), F.when((page == SEARCH_PAGE) & (term != ""), term).alias("term")),
        "ts",
    )


def conversion_funnel(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per day: sessions, those that viewed a known product, also searched, and also reached an order page."""
    known = products.select(F.concat(F.lit("/product/"), "pid", F.lit(".html")).alias("page"), F.lit(True).alias("known")).distinct()
    events = page_requests(lines).join(known, "page", "left")
    blocks = session_blocks(events, "client", "ts", break_at_gap=True, facts={
        "viewed": F.coalesce(F.bool_or("known"), F.lit(False)),
        "searched": F.coalesce(F.bool_or(F.col("page") == SEARCH_PAGE), F.lit(False)),
        "ordered": F.coalesce(F.bool_or(F.col("page").startswith("/order/")), F.lit(False)),
    })
    sessions = blocks.groupBy("client", "session_no").agg(
        F.min("first_at").alias("start"), *(F.bool_or(c).alias(c) for c in ("viewed", "searched", "ordered"))
    )
    local = utc_wall_clock("start") + F.expr(f"INTERVAL '{SHOP_HOURS_AHEAD_OF_UTC}' HOUR")
    return sessions.groupBy(F.to_date(local).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("viewed").alias("viewed"),
        F.count_if(F.col("viewed") & F.col("searched")).alias("viewed_searched"),
        F.count_if(F.col("viewed") & F.col("searched") & F.col("ordered")).alias("converted"),
    )


def conversion_funnel_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many shop visits of each day get from a product page over a search to an order."""
    products = product_lines(shop_records(read_table(spark, tables_dir, "shop_lines")))
    return conversion_funnel(read_table(spark, tables_dir, "visit_lines"), products)


def order_revenue(order_lines: DataFrame) -> DataFrame:
    """(order_id, revenue): exact sum of amount times price over an order's lines; lines without a product add 0."""
    value = F.col("amount").cast("decimal(10,0)") * F.col("price").cast("decimal(18,2)")
    return order_lines.groupBy("order_id").agg(F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)").alias("revenue"))


def revenue_per_search_term(lines: DataFrame, revenue: DataFrame) -> DataFrame:
    """Per search term: sessions that used it, orders it led to and their revenue.

    An order counts at its earliest request and belongs to the latest search of the same session up to then,
    or to the null term.  ``revenue`` holds order_id and revenue.
    """
    events = page_requests(lines)
    search = F.when(F.col("term").isNotNull(), F.struct("ts", "line_id", "term"))
    blocks = session_blocks(events, "client", "ts", break_at_gap=True, facts={"last_search": F.max(search)})
    earlier = Window.partitionBy("client", "session_no").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "client", "block", "session_no", F.last("last_search", ignorenulls=True).over(earlier).alias("earlier_search")
    )

    searched = events.where("term is not null").select("client", "block", "term").distinct()
    used = searched.join(blocks, ["client", "block"]).select("client", "session_no", "term").distinct()
    used = used.groupBy("term").agg(F.count(F.lit(1)).alias("sessions"))

    # Requests at the same time as the order count as earlier, so the frame covers all rows of equal time.
    so_far = Window.partitionBy("client", "block").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    wanted = events.where(F.col("term").isNotNull() | F.col("page").startswith("/order/"))
    first_requests = (
        wanted.withColumn("search", F.max(search).over(so_far))
        .where(F.col("page").startswith("/order/"))
        .groupBy("page")
        .agg(F.min(F.struct("ts", "line_id", "client", "block", "search")).alias("first"))
        .select("page", "first.*")
    )
    orders = revenue.withColumn("page", F.concat(F.lit("/order/"), F.col("order_id").cast("string")))
    credited = (
        first_requests.join(orders, "page")
        .join(blocks, ["client", "block"])
        .groupBy(F.coalesce("search", "earlier_search")["term"].alias("term"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    )
    both = used.select("term", "sessions", F.lit(0).cast("bigint").alias("orders"), F.lit(0).cast("decimal(38,2)").alias("revenue"))
    both = both.unionByName(credited.select("term", F.lit(0).cast("bigint").alias("sessions"), "orders", F.col("revenue").cast("decimal(38,2)")))
    return both.groupBy("term").agg(
        F.sum("sessions").alias("sessions"), F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )


def search_term_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which search terms lead to orders, and how much those orders are worth."""
    order_lines = join_orders_to_products(shop_records(read_table(spark, tables_dir, "shop_lines")))
    return revenue_per_search_term(read_table(spark, tables_dir, "visit_lines"), order_revenue(order_lines))
