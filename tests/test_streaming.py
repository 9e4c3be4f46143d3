"""Streaming jobs: final results of a replay equal the batch answer, also across a restart."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from kestrel.plans import ratings as batch_ratings
from kestrel.streaming import ratings, searches
from kestrel.streaming.runner import add_up_batches, latest_per_key, overwrite_batch, read_batches, run_until_caught_up
from tests.compare import assert_same_rows, duckdb_connection, duckdb_rows, spark_rows

CASES = [
    (searches.stream_word_count, searches.STREAM_WORD_COUNT_SQL),
    (searches.running_message_count, searches.RUNNING_MESSAGE_COUNT_SQL),
    (searches.sliding_term_counts, searches.SLIDING_TERM_COUNTS_SQL),
    (searches.trending_search_terms, searches.TRENDING_SEARCH_TERMS_SQL),
    (searches.event_time_term_counts, searches.EVENT_TIME_TERM_COUNTS_SQL),
    (ratings.rating_ingest, batch_ratings.DECODED_RATINGS_SQL),
    (ratings.sliding_rating_sum, ratings.SLIDING_RATING_SUM_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_replay_equals_batch(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    con = duckdb_connection(tables)
    assert_same_rows(spark_rows(job(spark, tables)), duckdb_rows(con, sql))


def _write_lines(spark, folder, name, lines, start_id):
    rows = [(start_id + i, f"2024-03-01 00:00:{i % 60:02d}", line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "event_id bigint, ts string, line string").select(
        "event_id", F.to_timestamp("ts").alias("ingest_ts"), F.lit(None).cast("timestamp").alias("client_ts"), "line"
    )
    df.coalesce(1).write.parquet(os.path.join(folder, name))


@pytest.mark.parametrize("rocksdb", [False, True])
def test_running_count_survives_restart(spark, scratch_dir, rocksdb):
    # Made-up search lines written as separate files; the query is stopped and restarted in between.
    source = os.path.join(scratch_dir, "source")
    base = os.path.join(scratch_dir, "job")
    first = ["phone", "phone case", "", "Phone", "phone"]
    second = ["phone", " lead", "", "tv"]
    _write_lines(spark, source, "part1", first, 0)
    schema = spark.read.parquet(os.path.join(source, "part1")).schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", "true"
        ).parquet(source)
        run_until_caught_up(
            searches.message_counts(stream), overwrite_batch(f"{base}/updates"), f"{base}/ckpt", rocksdb=rocksdb
        )

    run()
    _write_lines(spark, source, "part2", second, 100)
    run()
    run()  # nothing new: must not count again
    final = latest_per_key(read_batches(spark, f"{base}/updates"), ["message"], ["n"])
    got = {r.message: r.n for r in final.collect()}
    want = {}
    for line in first + second:
        want[line] = want.get(line, 0) + 1
    assert got == want
    assert read_batches(spark, f"{base}/updates").select("batch_id").distinct().count() == 2


def test_ingest_ledger_and_quarantine(spark, sf_small, scratch_dir):
    from kestrel.sources.tables import stream_table

    base = os.path.join(scratch_dir, "ingest")
    ratings.ingest(stream_table(spark, sf_small, "rating_stream"), base)
    ratings.ingest(stream_table(spark, sf_small, "rating_stream"), base)  # restart: nothing new
    table = ratings.ingested_table(spark, base)
    assert table.count() == table.select("topic", "partition", "offset").distinct().count()
    ledger = {(r.topic, r.partition): r.next_offset for r in ratings.offset_ledger(spark, base).collect()}
    want = {
        (r.topic, r.partition): r.m + 1
        for r in table.groupBy("topic", "partition").agg(F.max("offset").alias("m")).collect()
    }
    assert ledger == want
    quarantined = [r.raw_value for r in read_batches(spark, f"{base}/quarantine").collect()]
    assert quarantined

    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except (TypeError, ValueError):
            return False

    assert not any(is_object(v) for v in quarantined)


def test_closed_windows_written_once(spark, scratch_dir):
    # Made-up searches in three files; append mode emits each 60-second window once, when the watermark passes it.
    source = os.path.join(scratch_dir, "src")
    sink = os.path.join(scratch_dir, "top")
    batches = [
        [("2024-03-01 00:00:01", "a x"), ("2024-03-01 00:00:02", "b"), ("2024-03-01 00:00:03", "a")],
        [("2024-03-01 00:05:00", "c")],
        [("2024-03-01 00:20:00", "d")],
    ]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame([(i * 10 + j, t, line) for j, (t, line) in enumerate(rows)], "event_id bigint, ts string, line string")
        df.select("event_id", F.to_timestamp("ts").alias("ingest_ts"), F.lit(None).cast("timestamp").alias("client_ts"),
                  "line").coalesce(1).write.parquet(os.path.join(source, f"b{i}"))
    schema = spark.read.parquet(os.path.join(source, "b0")).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(source)
    counts = searches.sliding_term_counts_stream(stream, watermark="1 minute")
    run_until_caught_up(counts, searches.closed_window_writer(sink), os.path.join(scratch_dir, "ckpt"), "append")
    written = read_batches(spark, sink).collect()
    keys = [(r.window_start, r.rank) for r in written]
    assert len(keys) == len(set(keys))
    first = sorted((r.rank, r.term, r.n) for r in written if r.window_start.minute == 0 and r.window_start.second == 0)
    assert first == [(1, "a", 2), (2, "b", 1)]


@pytest.mark.parametrize("order", ["offset", "timestamp", "-timestamp"])
def test_every_rating_counts_in_any_order(spark, sf_small, scratch_dir, order):
    records = spark.read.parquet(os.path.join(sf_small, "rating_stream.parquet"))
    keys = [F.desc(order[1:]) if order[0] == "-" else F.asc(order)]
    source, base = os.path.join(scratch_dir, "source"), os.path.join(scratch_dir, "job")
    ordered = records.orderBy("partition", *keys) if order == "offset" else records.orderBy(*keys)
    rows = ordered.toArrow()
    size = -(-rows.num_rows // 4)
    schema = records.schema

    def stream(folder):
        reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
        return reader.parquet(folder)

    for part in range(4):
        spark.createDataFrame(rows.slice(part * size, size), schema).coalesce(1).write.parquet(f"{source}/{part}")
        if part in (1, 3):  # a stop between files
            ratings.ingest(stream(source), base)
    # copies that arrive in a later batch
    records.limit(50).coalesce(1).write.parquet(f"{source}/again")
    ratings.ingest(stream(source), base)
    found = ratings.ingested_table(spark, base)
    expected = records.select("topic", "partition", "offset").distinct()
    assert found.count() == expected.count()
    assert found.select("topic", "partition", "offset").exceptAll(expected).isEmpty()


def test_late_searches_count_in_their_window(spark, sf_small, scratch_dir):
    searched = spark.read.parquet(os.path.join(sf_small, "search_stream.parquet"))
    first, last = searched.agg(F.min("event_id"), F.max("event_id")).first()
    step = (last - first) // 4 + 1
    for at, part in enumerate((3, 0, 2, 1)):  # quarters of the arrivals, the newest first
        quarter = searched.where(F.floor((F.col("event_id") - first) / step) == part)
        quarter.coalesce(1).write.parquet(f"{scratch_dir}/source/{at}")
    reader = spark.readStream.schema(searched.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
    for count, keys in (
        (searches.word_counts_per_window, ["window_start", "window_end", "word"]),
        (searches.hourly_term_counts_by_sent_time, ["window_start", "window_end", "term"]),
    ):
        found = add_up_batches(reader.parquet(f"{scratch_dir}/source"), count, keys, f"{scratch_dir}/{count.__name__}")
        assert sorted(map(tuple, found.select(*keys, "n").collect()), key=str) == sorted(map(tuple, count(searched).select(*keys, "n").collect()), key=str)
