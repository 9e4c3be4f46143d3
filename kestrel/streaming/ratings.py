"""Streaming jobs over the product-rating topic: ingest with a ledger, windowed sums, SQL per batch.

Redelivered copies share (topic, partition, offset).  They are left out whenever
they arrive, by the ranges of offsets seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.plans.ratings import MESSAGE_ID, decode_ratings
from kestrel.session import work_path
from kestrel.sources.tables import stream_table
from kestrel.streaming.offsets import each_message_once
from kestrel.streaming.runner import batch_folder, read_batches, run_until_caught_up, summary_totals, summary_writer

DECODED_COLUMNS = ["topic", "partition", "offset", "event_time", "sku_id", "rating"]


def ingest_writer(base: str):
    """Per batch of messages: decoded rows to the table, non-object values to the quarantine, next offsets to the ledger."""

    def write(messages: DataFrame, batch_id: int) -> None:
        batch = decode_ratings(messages.withColumn("raw_value", F.col("value")), keep=("raw_value",)).persist()
        try:
            batch.select(*DECODED_COLUMNS).write.mode("overwrite").parquet(batch_folder(f"{base}/table", batch_id))
            batch.filter(~F.col("is_object")).select(*MESSAGE_ID, "event_time", "raw_value").write.mode(
                "overwrite"
            ).parquet(batch_folder(f"{base}/quarantine", batch_id))
            ledger = batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
            ledger.write.mode("overwrite").parquet(batch_folder(f"{base}/ledger", batch_id))
        finally:
            batch.unpersist()

    return write


def ingest(records: DataFrame, base: str) -> None:
    """Run the resumable ingest of a rating stream into ``base`` (table, quarantine, ledger, seen offsets, checkpoint)."""
    run_until_caught_up(records, each_message_once(ingest_writer(base), base), f"{base}/checkpoint", "append")


def ingested_table(spark: SparkSession, base: str) -> DataFrame:
    return read_batches(spark, f"{base}/table").select(*DECODED_COLUMNS)


def offset_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Next offset to read per topic and partition, over every batch so far."""
    return read_batches(spark, f"{base}/ledger").groupBy("topic", "partition").agg(
        F.max("next_offset").alias("next_offset")
    )


def rating_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the rating topic from its start and return the ingested table."""
    base = work_path(spark, "rating-ingest")
    ingest(stream_table(spark, tables_dir, "rating_stream"), base)
    return ingested_table(spark, base)


def window_rating_sums(decoded: DataFrame, length: str = "40 seconds", slide: str = "20 seconds") -> DataFrame:
    """Count and sum of ratings per sliding record-time window, over all products.

    Messages without a rating are skipped inside the aggregates (``sum``
    ignores nulls), not by a filter, which would repeat the JSON parse.
    """
    sums = (
        decoded.groupBy(F.window("event_time", length, slide))
        .agg(F.count("rating").alias("n_ratings"), F.sum("rating").cast("bigint").alias("rating_sum"))
        .filter(F.col("n_ratings") > 0)
    )
    return sums.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                       "n_ratings", "rating_sum")


def add_rating_sums(records: DataFrame, base: str) -> None:
    """Sum up what has arrived of a rating stream since the last call with the same ``base``."""
    write = summary_writer(lambda messages: window_rating_sums(decode_ratings(messages)), base)
    run_until_caught_up(records, each_message_once(write, base), f"{base}/checkpoint", "append")


def rating_sums(spark: SparkSession, base: str) -> DataFrame:
    """The sums per window that :func:`add_rating_sums` has gathered so far."""
    return summary_totals(spark, base, ["window_start", "window_end"])


def sliding_rating_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum and count of ratings over 40-second windows sliding every 20 seconds."""
    base = work_path(spark, "rating-sums")
    add_rating_sums(stream_table(spark, tables_dir, "rating_stream"), base)
    return rating_sums(spark, base)


# Default per-batch report: valid ratings per product in the batch.
BATCH_REPORT_SQL = (
    "SELECT sku_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ratings "
    "WHERE sku_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY sku_id"
)


def sql_writer(query: str, view: str, sink: str):
    """foreachBatch writer: expose the batch's ratings as ``view``, run the caller's SQL, store its result by batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        decode_ratings(batch).drop("is_object").createOrReplaceTempView(view)
        batch.sparkSession.sql(query).write.mode("overwrite").parquet(batch_folder(sink, batch_id))

    return write


def rating_sql_per_batch(spark: SparkSession, tables_dir: str, query: str = BATCH_REPORT_SQL) -> DataFrame:
    """Run SQL on every micro-batch of decoded ratings; returns each batch's result with its batch_id."""
    base = work_path(spark, "rating-sql")
    write = each_message_once(sql_writer(query, "ratings", f"{base}/results"), base)
    run_until_caught_up(stream_table(spark, tables_dir, "rating_stream"), write, f"{base}/checkpoint", "append")
    return read_batches(spark, f"{base}/results")


SLIDING_RATING_SUM_SQL = """
WITH m AS (SELECT * FROM rating_stream QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
j AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS doc FROM m),
d AS (SELECT "timestamp" AS t,
             CASE WHEN regexp_full_match(doc->>'rating', '[+-]?[0-9]+') THEN TRY_CAST(doc->>'rating' AS INTEGER) END AS rating
      FROM j),
b AS (SELECT timezone('UTC', make_timestamp((epoch_us(t) // 20000000) * 20000000 - k * 20000000)) AS ws, rating
      FROM d, range(0, 2) r(k) WHERE rating IS NOT NULL)
SELECT ws AS window_start, ws + INTERVAL 40 SECOND AS window_end, count(*) AS n_ratings, sum(rating)::BIGINT AS rating_sum
FROM b GROUP BY ws
"""
