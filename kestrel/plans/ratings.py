"""Batch jobs over the product-rating topic: per-product summaries and republishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.hashing import partition_for
from kestrel.functions.json_fields import field_text, parse_object
from kestrel.functions.parsing import strict_int
from kestrel.functions.timezones import utc_date
from kestrel.sources.tables import read_table

MESSAGE_ID = ["topic", "partition", "offset"]


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_stream")


def unique_messages(records: DataFrame) -> DataFrame:
    """One record per (topic, partition, offset); redelivered copies are equal, so any one is kept."""
    return records.dropDuplicates(MESSAGE_ID)


def decode_ratings(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(topic, partition, offset, event_time, sku_id, rating, is_object, *keep) from the JSON value.

    skuId and rating are read as text and converted, so 7 and "7" both give 7;
    anything else (missing, null, not an integer, not a JSON object) gives null.
    """
    doc = parse_object("value")
    return messages.select(
        "topic", "partition", "offset", F.col("timestamp").alias("event_time"),
        strict_int(field_text(doc, "$.skuId")).alias("sku_id"),
        strict_int(field_text(doc, "$.rating")).alias("rating"),
        doc.isNotNull().alias("is_object"),
        *keep,
    )


def valid_ratings(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("sku_id").isNotNull() & F.col("rating").between(1, 5))


def summary_per_sku(decoded: DataFrame) -> DataFrame:
    """Per product: number of valid ratings, their mean and the latest rating time.

    Validity is applied inside the aggregates rather than as a filter: a
    filter on decoded fields would be pushed below the decoding projection
    with the JSON parse copied into it, parsing every value several times.
    """
    valid = F.col("sku_id").isNotNull() & F.col("rating").between(1, 5)
    summary = decoded.groupBy("sku_id").agg(
        F.count_if(valid).alias("n_ratings"),
        F.avg(F.when(valid, F.col("rating"))).alias("avg_rating"),
        F.max(F.when(valid, F.col("event_time"))).alias("last_rated"),
    )
    return summary.filter(F.col("n_ratings") > 0)


def rating_summary_per_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, mean and latest time of valid ratings per product."""
    return summary_per_sku(decode_ratings(unique_messages(_ratings(spark, tables_dir))))


_DECODE_SQL = """
m AS (SELECT * FROM rating_stream QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
j AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS doc FROM m),
d AS (
  SELECT topic, "partition", "offset", "timestamp" AS event_time,
         CASE WHEN regexp_full_match(doc->>'skuId', '[+-]?[0-9]+') THEN TRY_CAST(doc->>'skuId' AS INTEGER) END AS sku_id,
         CASE WHEN regexp_full_match(doc->>'rating', '[+-]?[0-9]+') THEN TRY_CAST(doc->>'rating' AS INTEGER) END AS rating
  FROM j)
"""

RATING_SUMMARY_PER_SKU_SQL = "WITH " + _DECODE_SQL + """
SELECT sku_id, count(*) AS n_ratings, avg(rating) AS avg_rating, max(event_time) AS last_rated
FROM d WHERE sku_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY sku_id
"""

DECODED_RATINGS_SQL = "WITH " + _DECODE_SQL + "SELECT * FROM d"


def messages_to_publish(messages: DataFrame, partitions: int = 6) -> DataFrame:
    """Messages with a key, unchanged, with the partition their key hashes to."""
    keyed = messages.filter(F.col("key").isNotNull())
    return keyed.select(
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "key", "value",
        partition_for(F.col("key"), partitions).alias("target_partition"),
    )


def publish_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed rating messages with the six-way partition each goes to."""
    return messages_to_publish(unique_messages(_ratings(spark, tables_dir)))


def daily_trend_per_sku(decoded: DataFrame) -> DataFrame:
    """Per product and UTC day of the record time: valid ratings and their mean (single JSON parse)."""
    valid = F.col("sku_id").isNotNull() & F.col("rating").between(1, 5)
    days = decoded.select("sku_id", "rating", utc_date("event_time").alias("day"), valid.alias("valid"))
    trend = days.groupBy("sku_id", "day").agg(
        F.count_if("valid").alias("n_ratings"),
        F.avg(F.when(F.col("valid"), F.col("rating"))).alias("avg_rating"),
    )
    return trend.filter(F.col("n_ratings") > 0)


def sku_rating_trend_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily number and mean of valid ratings per product, to see products rise and fall."""
    return daily_trend_per_sku(decode_ratings(unique_messages(_ratings(spark, tables_dir))))


SKU_RATING_TREND_PER_DAY_SQL = "WITH " + _DECODE_SQL + """
SELECT sku_id, CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM d WHERE sku_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY 1, 2
"""


# The key hash in SQL: h = 31*h + unit over the key's characters (UTF-16 units for keys inside the Basic
# Multilingual Plane), kept modulo 2^32 and read as a signed 32-bit integer, then taken modulo 6.
PUBLISH_RATINGS_SQL = """
WITH m AS (SELECT * FROM rating_stream QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1),
h AS (
  SELECT *, list_reduce(list_transform(string_split(key, ''), lambda c: unicode(c)::BIGINT),
                        lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT) AS unsigned_hash
  FROM m WHERE key IS NOT NULL)
SELECT topic AS source_topic, "partition" AS source_partition, "offset" AS source_offset, key, value,
       CAST((((CASE WHEN unsigned_hash >= 2147483648 THEN unsigned_hash - 4294967296 ELSE unsigned_hash END) % 6) + 6) % 6
            AS INTEGER) AS target_partition
FROM h
"""
