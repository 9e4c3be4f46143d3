"""Streaming jobs over search requests: word counts, running counts and windowed term counts.

Each job is a transformation of a streaming DataFrame (usable with any
source: a file replay, Kafka, ...), plus a function that replays the stored
table as a stream to completion and returns the final result.  Windows are
aligned to the epoch.  The replays count every row however late it arrives:
each micro-batch is counted by itself and the counts are added up on reading.
A live query with state in append mode needs a watermark, which its caller sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.ranking import top_k_per_group
from kestrel.operators.text import single_space_tokens
from kestrel.plans.searches import search_term
from kestrel.session import work_path
from kestrel.sources.tables import stream_table
from kestrel.streaming.runner import add_up_batches, latest_per_key, overwrite_batch, read_batches, run_until_caught_up


def _late_until(rows: DataFrame, time: str, watermark: str | None) -> DataFrame:
    return rows.withWatermark(time, watermark) if watermark else rows


def _windowed(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        *[c for c in df.columns if c != "window"],
    )


def word_counts_per_window(searches: DataFrame, every: str = "5 seconds", watermark: str | None = None) -> DataFrame:
    """Single-space word counts per tumbling arrival-time window; nothing carries over."""
    words = searches.select("ingest_ts", F.explode(single_space_tokens("line")).alias("word"))
    counts = (
        _late_until(words, "ingest_ts", watermark)
        .groupBy(F.window("ingest_ts", every), "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _windowed(counts)


def message_counts(searches: DataFrame) -> DataFrame:
    """All-time count per whole line; state never expires (use the RocksDB state store for many keys)."""
    return searches.groupBy(F.col("line").alias("message")).agg(F.count(F.lit(1)).alias("n"))


def sliding_term_counts_stream(
    searches: DataFrame, length: str = "60 seconds", slide: str = "10 seconds", watermark: str | None = None
) -> DataFrame:
    """Counts per search term over sliding arrival-time windows."""
    terms = searches.select("ingest_ts", search_term("line").alias("term")).filter(F.col("term").isNotNull())
    counts = (
        _late_until(terms, "ingest_ts", watermark)
        .groupBy(F.window("ingest_ts", length, slide), "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _windowed(counts)


def hourly_term_counts_by_sent_time(searches: DataFrame, watermark: str | None = None) -> DataFrame:
    """Counts per term in one-hour windows of the time requests were sent.

    Requests arriving late, or stamped ahead of their arrival, still count in
    their own hour.
    """
    terms = searches.select("client_ts", search_term("line").alias("term")).filter(
        F.col("term").isNotNull() & F.col("client_ts").isNotNull()
    )
    counts = (
        _late_until(terms, "client_ts", watermark)
        .groupBy(F.window("client_ts", "1 hour"), "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _windowed(counts)


def run_counts(
    spark: SparkSession, counts: DataFrame, keys: list[str], purpose: str, rocksdb: bool = False
) -> DataFrame:
    """Run an update-mode count stream to completion and return its final counts per key."""
    base = work_path(spark, purpose)
    run_until_caught_up(counts, overwrite_batch(f"{base}/updates"), f"{base}/checkpoint", "update", rocksdb=rocksdb)
    values = [c for c in counts.columns if c not in keys]
    return latest_per_key(read_batches(spark, f"{base}/updates"), keys, values).select(*counts.columns)


def _search_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "search_stream")


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 5-second arrival window of the search stream."""
    keys = ["window_start", "window_end", "word"]
    return add_up_batches(_search_stream(spark, tables_dir), word_counts_per_window, keys, work_path(spark, "stream-word-count"))


def running_message_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count per whole message of the search stream."""
    # One state entry per distinct message, never expired: kept in RocksDB rather than on the heap.
    counts = message_counts(_search_stream(spark, tables_dir))
    return run_counts(spark, counts, ["message"], "running-count", rocksdb=True)


def sliding_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search counts per term over 60-second windows sliding every 10 seconds."""
    keys = ["window_start", "window_end", "term"]
    return add_up_batches(_search_stream(spark, tables_dir), sliding_term_counts_stream, keys, work_path(spark, "sliding-terms"))


def event_time_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly search counts per term by sent time."""
    keys = ["window_start", "window_end", "term"]
    return add_up_batches(_search_stream(spark, tables_dir), hourly_term_counts_by_sent_time, keys, work_path(spark, "event-time-terms"))


def top_terms_per_window(counts: DataFrame, k: int = 3) -> DataFrame:
    """The k terms with the most searches in each window, then by term; ranks 1..k."""
    ranked = top_k_per_group(counts, ["window_start"], [F.desc("n"), F.asc("term")], k)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int").alias("rank"), "term", "n")


def closed_window_writer(sink: str, k: int = 3):
    """foreachBatch writer for append-mode window counts: each batch holds only windows the
    watermark has closed, so each window's top k is written exactly once, in its batch's folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        top_terms_per_window(batch, k).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def trending_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three terms of every sliding 60-second window, from the final window counts."""
    final = sliding_term_counts(spark, tables_dir)
    table = work_path(spark, "trending")
    top_terms_per_window(final).write.parquet(table)
    return spark.read.parquet(table)


# Batch statements of the final results, for checking a replay against the whole table.
_TERM_SQL = "CASE WHEN instr(line, ' ') > 0 THEN substr(line, 1, instr(line, ' ') - 1) ELSE line END"

STREAM_WORD_COUNT_SQL = """
WITH l AS (SELECT ingest_ts, line, rtrim(line, ' ') AS r FROM search_stream),
w AS (SELECT ingest_ts, unnest(CASE WHEN line = '' THEN [''] WHEN r = '' THEN []::VARCHAR[] ELSE string_split(r, ' ') END) AS word
      FROM l),
b AS (SELECT timezone('UTC', make_timestamp((epoch_us(ingest_ts) // 5000000) * 5000000)) AS ws, word FROM w)
SELECT ws AS window_start, ws + INTERVAL 5 SECOND AS window_end, word, count(*) AS n FROM b GROUP BY ws, word
"""

RUNNING_MESSAGE_COUNT_SQL = "SELECT line AS message, count(*) AS n FROM search_stream GROUP BY line"

SLIDING_TERM_COUNTS_SQL = f"""
WITH t AS (SELECT ingest_ts, {_TERM_SQL} AS term FROM search_stream),
b AS (SELECT timezone('UTC', make_timestamp((epoch_us(ingest_ts) // 10000000) * 10000000 - k * 10000000)) AS ws, term
      FROM t, range(0, 6) r(k) WHERE term <> '')
SELECT ws AS window_start, ws + INTERVAL 60 SECOND AS window_end, term, count(*) AS n FROM b GROUP BY ws, term
"""

TRENDING_SEARCH_TERMS_SQL = "WITH c AS (" + SLIDING_TERM_COUNTS_SQL + """)
SELECT window_start, window_end, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, term) AS INTEGER) AS rank,
       term, n
FROM c QUALIFY rank <= 3
"""

EVENT_TIME_TERM_COUNTS_SQL = f"""
WITH t AS (SELECT client_ts, {_TERM_SQL} AS term FROM search_stream WHERE client_ts IS NOT NULL),
b AS (SELECT timezone('UTC', make_timestamp((epoch_us(client_ts) // 3600000000) * 3600000000)) AS ws, term FROM t WHERE term <> '')
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, term, count(*) AS n FROM b GROUP BY ws, term
"""
