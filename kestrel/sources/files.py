"""Readers for raw files: numbered lines, delimited and fixed-width records, JSON, whole documents,
file listings and small-file compaction.

Everything is a DataFrame scan; nothing is read on Spark's driver.  Line
numbers of raw text are computed without a single-task window: each input
split (``_metadata.file_block_start``) counts its lines, the counts are
summed per file in split order, and every row adds its offset within its
split.  Only the per-split counts (one small row per split) are combined.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.functions.parsing import base_name

_RID = "__rid"
_BAD = "__bad_record"


_CHARSET_SETTINGS = ("spark.sql.legacy.javaCharsets", "spark.sql.legacy.codingErrorAction")


def _decoded(spark: SparkSession, raw: DataFrame, encoding: str) -> DataFrame:
    """``raw`` with the bytes of its ``line`` read in any charset Java knows; unreadable bytes become U+FFFD.

    Spark fixes its charset rules in the expression when it is made, so they are only relaxed for that moment.
    """
    if encoding.lower() in ("utf-8", "utf8"):
        return raw
    before = {name: spark.conf.get(name) for name in _CHARSET_SETTINGS}
    try:
        for name in _CHARSET_SETTINGS:
            spark.conf.set(name, "true")
        return raw.withColumn("line", F.decode(F.col("line").cast("binary"), encoding))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _raw_lines(spark: SparkSession, path: str, recursive: bool) -> DataFrame:
    return spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.col("value").alias("line"),
    )


def read_lines(spark: SparkSession, path: str, recursive: bool = True, encoding: str = "UTF-8") -> DataFrame:
    """(file_name, line) for every line of the text files under ``path``: a plain scan, for jobs that need no numbers.

    ``encoding`` may be any charset that writes a line feed as one byte, such as GBK.
    """
    return _decoded(spark, _raw_lines(spark, path, recursive).drop("__block"), encoding)


def read_numbered_lines(spark: SparkSession, path: str, recursive: bool = True, encoding: str = "UTF-8") -> DataFrame:
    """(file_name, line_no, line) for every line of the text files under ``path``; line_no is 1-based."""
    raw = _raw_lines(spark, path, recursive).withColumn(_RID, F.monotonically_increasing_id())
    splits = raw.groupBy("file_name", "__block").agg(F.count(F.lit(1)).alias("__n"), F.min(_RID).alias("__first"))
    earlier = F.sum("__n").over(
        Window.partitionBy("file_name").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = splits.select("file_name", "__block", "__first", F.coalesce(earlier, F.lit(0)).alias("__before"))
    numbered = raw.join(offsets, ["file_name", "__block"]).select(
        "file_name", (F.col("__before") + F.col(_RID) - F.col("__first") + 1).alias("line_no"), "line"
    )
    return _decoded(spark, numbered, encoding)


def load_lines(spark: SparkSession, path: str, encoding: str = "UTF-8", numbered: bool = True) -> DataFrame:
    """Lines of an input: a stored lines table (``*.parquet``: file_name, line_no, line) or raw text files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("file_name", "line_no", "line")
    return (read_numbered_lines if numbered else read_lines)(spark, path, encoding=encoding)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    sep: str = ",",
    encoding: str = "UTF-8",
    comment: str | None = "#",
    bad_records: str = "drop",
) -> DataFrame:
    """Typed rows of delimited text, one record per line (separators of several characters allowed).

    ``encoding`` is as in :func:`read_lines`.  ``bad_records`` is ``drop`` (skip rows that do not fit the
    schema, whichever columns are used later), ``keep`` (nulls in their place) or ``fail``.
    """
    lines = read_lines(spark, path, encoding=encoding).where(F.trim("line") != "")
    if comment:
        lines = lines.where(~F.col("line").startswith(comment))
    if isinstance(schema, StructType):
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    options = {"sep": sep, "mode": "FAILFAST" if bad_records == "fail" else "PERMISSIVE", "columnNameOfCorruptRecord": _BAD}
    rows = lines.select(F.from_csv("line", f"{schema}, {_BAD} string", options).alias("row")).select("row.*")
    return (rows.where(F.col(_BAD).isNull()) if bad_records == "drop" else rows).drop(_BAD)


def fixed_width_fields(lines: DataFrame, layout: dict[str, tuple[int, int | None]], col: str = "line") -> DataFrame:
    """Fields cut by 1-based character positions: ``{name: (first, last or None for the rest)}``."""
    fields = []
    for name, (first, last) in layout.items():
        length = F.length(col) if last is None else F.lit(last - first + 1)
        fields.append(F.substring(F.col(col), F.lit(first), length).alias(name))
    return lines.select("*", *fields)


def route_by_file(lines: DataFrame, prefixes: dict[str, str], default: str) -> dict[str, DataFrame]:
    """Split one folder's lines into tables by the base name prefix of their file; others go to ``default``."""
    name = base_name("file_name")
    out = {}
    matched = F.lit(False)
    for table, prefix in prefixes.items():
        hit = name.startswith(prefix)
        out[table] = lines.filter(hit)
        matched = matched | hit
    out[default] = lines.filter(~matched)
    return out


def read_json_records(spark: SparkSession, path: str, schema: StructType | str, multiline: bool = False) -> DataFrame:
    """JSON files to typed rows; unknown fields are ignored and missing ones are null."""
    return spark.read.schema(schema).option("multiLine", str(multiline).lower()).json(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: (path, text) with its line breaks removed."""
    whole = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return whole.select(F.col("_metadata.file_path").alias("path"), F.regexp_replace("value", "\r?\n", "").alias("text"))


def file_inventory(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """(path, name, length, modified) for every data file under ``root``; paths relative to it.

    A ``binaryFile`` scan that never selects ``content``, so no file is read.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(root)
    full = F.col("path")
    root_uri = F.regexp_replace(full, r"^(.*?)(" + _escape(root.rstrip("/")) + r")/", "")
    return listing.select(
        root_uri.alias("path"),
        F.substring_index(full, "/", -1).alias("name"),
        F.col("length").cast("bigint").alias("length"),
        F.col("modificationTime").alias("modified"),
    )


def _escape(text: str) -> str:
    return "".join("\\" + ch if ch in "\\^$.|?*+()[]{}" else ch for ch in text)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under a path (a file-system metadata call; no data is read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def compact_dataset(spark: SparkSession, src: str, dst: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Copy a Parquet dataset of many small files into about size/target_bytes files; rows unchanged.

    The file count comes from the stored size.  ``coalesce`` merges the
    small input splits into that many tasks without a shuffle, so each task
    reads about ``target_bytes`` of small files and writes one file; nothing
    is moved between executors.
    """
    files = max(1, math.ceil(folder_bytes(spark, src) / target_bytes))
    spark.read.parquet(src).coalesce(files).write.mode("errorifexists").parquet(dst)
    return spark.read.parquet(dst)
