"""Running streaming queries into idempotent per-batch folders, and reading their final state.

Each micro-batch is written with ``foreachBatch`` into ``<sink>/batch_id=<n>``
with overwrite, so a batch that Spark retries after a failure replaces its
own earlier attempt instead of adding a second copy.  Offsets and operator
state live in the query's checkpoint folder, so a stopped query resumes
where it left off.  For update-mode aggregations the final table is, per
key, the row of the latest batch that updated it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators.relational import first_per_key

BatchWriter = Callable[[DataFrame, int], None]

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def batch_folder(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/batch_id={batch_id}"


def overwrite_batch(sink: str) -> BatchWriter:
    """A foreachBatch writer that stores each batch in its own folder, replacing a retried attempt."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(sink, batch_id))

    return write


def _default_state_partitions(spark: SparkSession) -> int:
    try:
        return max(1, spark.sparkContext.defaultParallelism)
    except Exception:  # no context (Spark Connect): keep the session's own setting
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def start_stream(
    stream: DataFrame,
    writer: BatchWriter,
    checkpoint: str,
    output_mode: str = "update",
    name: str | None = None,
    state_partitions: int | None = None,
    rocksdb: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that runs a micro-batch ``every`` so often, or without it on everything available now.

    A later call with the same checkpoint continues from the stored offsets
    and state.

    Stateful operators keep one state store per shuffle partition, and
    streams get no adaptive coalescing, so the count is chosen here rather
    than inherited: ``state_partitions`` (default: the cluster's parallelism)
    applies while the query starts and is then fixed in its checkpoint; the
    session's own setting is restored right after.  ``rocksdb`` keeps the
    state in RocksDB on local disk instead of the JVM heap, for state that
    grows without bound (one entry per distinct key, never expired).
    """
    spark = stream.sparkSession
    partitions = state_partitions or _default_state_partitions(spark)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    w = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
    if name:
        w = w.queryName(name)
    previous_store = spark.conf.get(_STATE_STORE, None)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    if rocksdb:
        spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        return (w.trigger(processingTime=every) if every else w.trigger(availableNow=True)).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
        if rocksdb:
            if previous_store is None:
                spark.conf.unset(_STATE_STORE)
            else:
                spark.conf.set(_STATE_STORE, previous_store)


def run_until_caught_up(stream: DataFrame, writer: BatchWriter, checkpoint: str, output_mode: str = "update", **options) -> None:
    """Process everything available now in micro-batches, then stop (raises if the query failed).

    ``options`` are those of ``start_stream``.
    """
    query = start_stream(stream, writer, checkpoint, output_mode, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def summary_writer(summarise: Callable[[DataFrame], DataFrame], base: str) -> BatchWriter:
    """A foreachBatch writer that stores each batch's own summary under its batch id; a retried batch replaces it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(batch_folder(f"{base}/summaries", batch_id))

    return write


def summary_totals(spark: SparkSession, base: str, keys: Sequence[str], largest: Sequence[str] = ()) -> DataFrame:
    """The stored summaries of all batches put together: the ``largest`` columns by maximum, all others by sum."""
    stored = read_batches(spark, f"{base}/summaries")
    values = [c for c in stored.columns if c not in (*keys, "batch_id")]
    return stored.groupBy(*keys).agg(*((F.max(c) if c in largest else F.sum(c)).alias(c) for c in values))


def add_up_batches(
    stream: DataFrame,
    summarise: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    base: str,
    rocksdb: bool = False,
    largest: Sequence[str] = (),
) -> DataFrame:
    """Totals per key over a whole stream, however late or out of order its rows arrive.

    Each micro-batch is summarised by itself, and the summaries are put together on reading, so no state expires.
    """
    run_until_caught_up(stream, summary_writer(summarise, base), f"{base}/checkpoint", "append", rocksdb=rocksdb)
    return summary_totals(stream.sparkSession, base, keys, largest)


def read_batches(spark: SparkSession, sink: str, schema: str | None = None) -> DataFrame:
    """Everything the writer stored, with its ``batch_id`` column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(sink)


def latest_per_key(updates: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The final value of each key: the row from the highest batch id that emitted it."""
    ordered = updates.withColumn("__neg_batch", -F.col("batch_id"))
    return first_per_key(ordered, list(keys), ["__neg_batch"], list(values))
