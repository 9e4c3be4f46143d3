"""Live message sources and sinks for the streaming jobs.

The jobs in this package take any streaming DataFrame with the columns of a
message topic (topic, partition, offset, timestamp, key, value).  These
helpers build one from Kafka (needs the Spark Kafka connector on the
classpath) or from a text socket (for demos), and publish a stream back to
a topic.  The stored tables are replayed through the file source instead
(:func:`kestrel.sources.tables.stream_table`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def read_kafka(
    spark: SparkSession,
    servers: str,
    topics: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """String messages of Kafka topics; offsets are tracked in the query's checkpoint, not committed.

    The stream fails if offsets it has yet to read are gone, unless told to go on without them.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    )


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a text socket as (ingest_ts, line); for demonstrations, it has no replay."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port).option(
        "includeTimestamp", "true"
    ).load()
    return raw.select(F.col("timestamp").alias("ingest_ts"), F.col("value").alias("line"))


def publish_stream(stream: DataFrame, servers: str, topic: str, checkpoint: str):
    """Continuously publish (key, value, target_partition) rows to a Kafka topic."""
    out = stream.selectExpr(
        "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value", "target_partition AS partition"
    )
    return (
        out.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
