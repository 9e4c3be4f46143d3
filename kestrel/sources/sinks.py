"""Writers for job results: text lines, routed and named outputs, JSON lines, JDBC tables, topics.

Every writer replaces what was at its path before (``overwrite``), so a
rerun of a job leaves one copy of its output.  Outputs split by a column
are written in one pass with ``partitionBy``; where the order inside each
output matters the rows are range-sorted first, which keeps the order in
the files without funnelling an output through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.lookup import lookup_column


def write_lines(df: DataFrame, path: str, cols: Sequence[str], sep: str = "\t") -> None:
    """One text line per row: the columns joined by ``sep`` (e.g. ``word<TAB>n``)."""
    df.select(F.concat_ws(sep, *[F.col(c).cast("string") for c in cols]).alias("value")).write.mode(
        "overwrite"
    ).text(path)


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = False) -> None:
    """Delimited text (CSV rules for quoting) replacing the previous output."""
    df.write.mode("overwrite").option("sep", sep).option("header", str(header).lower()).csv(path)


def write_by_lookup(df: DataFrame, col: str, mapping: dict, default: int, path: str, fmt: str = "json") -> None:
    """Route rows to numbered outputs ``<path>/output=<n>`` by looking up a column's value."""
    routed = df.withColumn("output", lookup_column(F.col(col), mapping, default))
    routed.write.mode("overwrite").partitionBy("output").format(fmt).save(path)


def write_named_outputs(df: DataFrame, name_col: str, order: Sequence[Column | str], path: str, fmt: str = "json") -> None:
    """One output per value of ``name_col`` (``<path>/<name_col>=<v>``), each sorted by ``order``, in one pass."""
    df.orderBy(name_col, *order).write.mode("overwrite").partitionBy(name_col).format(fmt).save(path)


def export_json(df: DataFrame, path: str) -> None:
    """JSON lines with null fields omitted and times written as ``yyyy-MM-dd HH:mm:ss``."""
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", "true")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .json(path)
    )


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a relational table's content with the rows (created if absent; ``truncate`` keeps its DDL)."""
    df.write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=properties or {})


def publish_to_topic(df: DataFrame, servers: str, topic: str) -> None:
    """Send (key, value, partition) rows to a Kafka topic (needs the Kafka connector on the classpath)."""
    (
        df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value", "target_partition AS partition")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def publish_to_folder(df: DataFrame, path: str) -> None:
    """A topic stand-in: messages written as JSON lines under ``<path>/target_partition=<n>``."""
    df.write.mode("overwrite").partitionBy("target_partition").json(path)
