"""File readers, writers and the job runner, on small files the tests write themselves."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from kestrel.plans.jobs import run_job
from kestrel.sources import files, sinks


def _write(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding) as fh:
        fh.write(text)


def test_numbered_lines_across_splits(spark, scratch_dir):
    big = [f"line {i} {'x' * (i % 17)}" for i in range(3000)]
    _write(os.path.join(scratch_dir, "a", "big.txt"), "\n".join(big) + "\n")
    _write(os.path.join(scratch_dir, "a", "sub", "small.txt"), "first\n\nthird\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = files.read_numbered_lines(spark, os.path.join(scratch_dir, "a")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(os.path.basename(r.file_name), r.line_no): r.line for r in rows}
    want = {("big.txt", i + 1): t for i, t in enumerate(big)}
    want.update({("small.txt", 1): "first", ("small.txt", 2): "", ("small.txt", 3): "third"})
    assert got == want


def test_delimited_gbk_four_spaces(spark, scratch_dir):
    # Made-up staff rows, stored in GBK with four-space separators.
    path = os.path.join(scratch_dir, "staff", "part.txt")
    _write(path, "张三    北京    餐饮    120\n李四    上海    差旅    -30\n坏行\n", encoding="gbk")
    df = files.read_delimited(spark, path, "name string, province string, kind string, money int", sep="    ",
                              encoding="GBK")
    assert [tuple(r) for r in df.orderBy("money").collect()] == [("李四", "上海", "差旅", -30), ("张三", "北京", "餐饮", 120)]


def test_fixed_width_route_and_documents(spark, scratch_dir):
    lines = spark.createDataFrame(
        [("input/join/order_1.csv", 1, "20240101x-5"), ("input/join/products.csv", 1, "2023")],
        "file_name string, line_no bigint, line string",
    )
    cut = files.fixed_width_fields(lines, {"year": (1, 4), "temp": (9, None)}).collect()
    assert [(r.year, r.temp) for r in cut] == [("2024", "x-5"), ("2023", "")]
    routed = files.route_by_file(lines, {"orders": "order"}, "products")
    assert routed["orders"].count() == 1 and routed["products"].first().file_name.endswith("products.csv")
    _write(os.path.join(scratch_dir, "docs", "a.txt"), "ab\ncd\n\nef")
    docs = files.read_documents(spark, os.path.join(scratch_dir, "docs")).collect()
    assert [d.text for d in docs] == ["abcdef"]


def test_json_records_ignore_unknown_fields(spark, scratch_dir):
    _write(os.path.join(scratch_dir, "u", "users.json"), '{"username":"a","age":25,"vip":true}\n{"username":"b"}\n')
    rows = files.read_json_records(spark, os.path.join(scratch_dir, "u"), "username string, age int, address string")
    assert sorted(tuple(r) for r in rows.collect()) == [("a", 25, None), ("b", None, None)]


def test_file_inventory_lists_data_files(spark, scratch_dir):
    root = os.path.join(scratch_dir, "tree")
    _write(os.path.join(root, "x", "one.txt"), "12345")
    _write(os.path.join(root, "x", "y", "two.log"), "1")
    os.makedirs(os.path.join(root, "empty"))
    got = {(r.path, r.name, r.length) for r in files.file_inventory(spark, root).collect()}
    assert got == {("x/one.txt", "one.txt", 5), ("x/y/two.log", "two.log", 1)}


def test_compaction_keeps_rows_and_cuts_files(spark, scratch_dir):
    src, dst = os.path.join(scratch_dir, "many"), os.path.join(scratch_dir, "few")
    df = spark.range(0, 5000).select(F.col("id").alias("line_id"), F.concat(F.lit("row "), "id").alias("line"))
    df.repartition(20).write.parquet(src)
    out = files.compact_dataset(spark, src, dst, target_bytes=1 << 30)
    assert len(glob.glob(os.path.join(dst, "*.parquet"))) == 1
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, df.collect()))


def test_sinks_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([("b", 2, None), ("a", 1, "x")], "w string, n int, note string")
    sinks.write_lines(df, os.path.join(scratch_dir, "lines"), ["w", "n"])
    back = sorted(r.value for r in spark.read.text(os.path.join(scratch_dir, "lines")).collect())
    assert back == ["a\t1", "b\t2"]
    sinks.export_json(df.withColumn("t", F.to_timestamp(F.lit("2024-03-05 01:02:03"))), os.path.join(scratch_dir, "j"))
    docs = [json.loads(line) for p in glob.glob(os.path.join(scratch_dir, "j", "*.json")) for line in open(p)]
    assert {"w": "b", "n": 2, "t": "2024-03-05 01:02:03"} in docs
    sinks.write_by_lookup(df, "w", {"a": 1}, 0, os.path.join(scratch_dir, "routed"))
    listed = sorted(n for n in os.listdir(os.path.join(scratch_dir, "routed")) if not n.startswith("."))
    assert listed == ["_SUCCESS", "output=0", "output=1"]
    ranks = spark.range(0, 300).select((F.col("id") % 3).alias("m"), F.col("id").alias("r"))
    sinks.write_named_outputs(ranks, "m", ["r"], os.path.join(scratch_dir, "named"))
    for m in range(3):
        parts = sorted(glob.glob(os.path.join(scratch_dir, "named", f"m={m}", "*.json")))
        values = [json.loads(line)["r"] for p in parts for line in open(p)]
        assert values == sorted(values) and len(values) == 100


def test_run_job_replaces_output_and_reports_failure(spark, sf_small, scratch_dir):
    table = os.path.join(sf_small, "text_inputs.parquet")
    first = run_job(spark, "word_count_job", table, scratch_dir)
    second = run_job(spark, "word_count_job", table, scratch_dir)
    assert first.succeeded and second.succeeded
    lines = spark.read.text(second.output).collect()
    assert len(lines) == len({r.value.split("\t")[0] for r in lines})
    counted = run_job(spark, "word_count_with_counters", table, scratch_dir)
    assert counted.counters["lines"] > 0 and counted.counters["empty_lines"] > 0
    failed = run_job(spark, "word_count_job", os.path.join(scratch_dir, "no-such-input"), scratch_dir)
    assert not failed.succeeded and failed.error
    assert not run_job(spark, "no_such_job", table, scratch_dir).succeeded


def test_run_job_on_raw_text_files(spark, scratch_dir):
    # Made-up prose files read straight from a folder.
    _write(os.path.join(scratch_dir, "prose", "a.txt"), "the cat  the\n\nDog\n")
    result = run_job(spark, "word_count_job", os.path.join(scratch_dir, "prose"), os.path.join(scratch_dir, "out"))
    assert result.succeeded
    got = dict(r.value.split("\t") for r in spark.read.text(result.output).collect())
    assert got == {"the": "2", "cat": "1", "Dog": "1"}


def test_expense_job_on_gbk_text(spark, scratch_dir):
    # Made-up expense rows in GBK with four-space separators, as the original export wrote them.
    path = os.path.join(scratch_dir, "expenses", "part.txt")
    _write(path, "张三    北京    餐饮    120\n张三    北京    差旅    30\n李四    四川    餐饮    -5\n", encoding="gbk")
    result = run_job(spark, "province_expense_totals", os.path.join(scratch_dir, "expenses"),
                     os.path.join(scratch_dir, "out"), encoding="GBK")
    assert result.succeeded, result.error
    rows = {(r.bucket, r.name, r.total) for r in spark.read.json(result.output).collect()}
    assert rows == {(3, "张三", 150), (0, "李四", -5)}


def test_shop_jobs_on_gbk_lines(spark, scratch_dir):
    # Made-up order and product files, stored in GBK.
    folder = os.path.join(scratch_dir, "join")
    _write(os.path.join(folder, "order_1.csv"), "#order_id,order_date,pid,amount\n7,2024-03-01,P1,3\n7,2024-03-01,P2,5\n", "gbk")
    _write(os.path.join(folder, "product_1.csv"), "#pid,pname,category_id,price\nP1,耳机,4,9.5\nP2,水杯,4,2\n", "gbk")
    joined = run_job(spark, "order_product_join", folder, os.path.join(scratch_dir, "out"), encoding="GBK")
    assert joined.succeeded, joined.error
    assert {(r.pid, r.pname) for r in spark.read.json(joined.output).collect()} == {("P1", "耳机"), ("P2", "水杯")}
    top = run_job(spark, "top_order_line", folder, os.path.join(scratch_dir, "out"), encoding="GBK")
    assert [(r.order_id, r.pid, r.amount) for r in spark.read.json(top.output).collect()] == [(7, "P2", 5)]


def test_lines_without_numbers_need_no_join(spark, scratch_dir):
    _write(os.path.join(scratch_dir, "prose", "a.txt"), "one two\n")
    lines = files.load_lines(spark, os.path.join(scratch_dir, "prose"), numbered=False)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_delimited_rows_are_dropped_whichever_columns_are_used(spark, scratch_dir):
    _write(os.path.join(scratch_dir, "d", "a.txt"), "a,1\nb,x\n# note\n\nc,3\n")
    rows = files.read_delimited(spark, os.path.join(scratch_dir, "d"), "name string, n int")
    assert sorted(r.name for r in rows.select("name").collect()) == ["a", "c"] and rows.count() == 2
