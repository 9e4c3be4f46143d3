"""From raw documents to training tokens: filter, remove repeats and leaks, encode.

Each stage takes the session, the documents that its predecessor kept and the folder of stored
tables.  All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.leaks import without_leaks
from kestrel.llm.lines import remove_repeated_lines
from kestrel.llm.near_copies import one_of_each_group
from kestrel.llm.perplexity import good_texts
from kestrel.llm.sentence_pieces import encode_documents
from kestrel.session import work_path
from kestrel.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return good_texts(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut repeated lines out of the texts; documents that lose all their text go."""
    quoted = lambda name: F.col("`" + name.replace("`", "``") + "`")
    counts = max(docs.columns, key=len) + "_counts"  # longer than every column's name, so it is none of them
    cut = remove_repeated_lines(docs, counts=counts)
    cut = cut.where((quoted(counts)["removed"] == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*map(quoted, docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn the texts into piece numbers."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written to the shared folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
