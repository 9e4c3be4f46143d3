"""Removal of lines that repeat three in a row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text_arrays import document_key
from kestrel.sources.tables import read_table

WINDOW = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """Two hashes (128 bits) of every three consecutive lines that are not all blank, with their place."""
    lines = F.col("lines")
    return (
        docs.where(F.size(lines) >= WINDOW)
        .select("id", "tag", F.posexplode(F.expr(
            f"""transform(sequence(0, size(lines) - {WINDOW}), i -> if(
                trim(concat(lines[i], lines[i + 1], lines[i + 2])) = '', null,
                struct(xxhash64(lines[i], lines[i + 1], lines[i + 2]) as h1, xxhash64(lines[i + 2], lines[i], 7, lines[i + 1]) as h2)))"""
        )).alias("at", "window"))
        .where("window is not null")
        .select("id", "tag", "at", "window.h1", "window.h2")
    )


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", counts: str = "line_counts") -> DataFrame:
    """Remove lines covered by a window of three consecutive lines that also stands earlier in the corpus.

    Earlier means in a document with a smaller id, or before it in the same one.
    Lines end at line feeds.  Windows overlap and are judged on the input; what they cover is merged.
    Returns all columns of ``docs`` with the new text in place, and one more column, ``counts``: ``lines`` and ``removed``;
    it takes the place of a column of ``docs`` that has the same name.

    Null texts, texts under three lines and blank windows stay as they are.  A null id
    counts as larger than any other.  Rows repeated with the same id and text are
    alike, so neither is earlier.
    """
    keyed = docs.select(*document_key(doc_id, text), F.struct("*").alias("row"))
    split = docs.select(*document_key(doc_id, text), F.split(F.col(text), "\n").alias("lines"))
    windows = line_windows(split)
    firsts = (
        windows.groupBy("h1", "h2")
        .agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("h1", "h2", "first")
    )
    repeated = windows.join(firsts, ["h1", "h2"]).where(F.struct("id", "at") > F.col("first"))
    places = repeated.groupBy("id", "tag").agg(F.collect_set("at").alias("places"))
    lines = F.split(F.col("row")[text], "\n")
    cut = (
        keyed.join(places, ["id", "tag"], "left")
        .withColumn("lines", F.when(F.col("places").isNotNull(), lines))
        .withColumn("kept", F.expr(
            f"array_except(sequence(0, size(lines) - 1), flatten(transform(places, p -> sequence(p, p + {WINDOW - 1}))))"
        ))
    )
    new_text = F.when(F.col("places").isNull(), F.col("row")[text]).otherwise(F.expr("array_join(transform(kept, i -> lines[i]), '\n')"))
    removed = F.when(F.col("places").isNull(), F.lit(0)).otherwise(F.size("lines") - F.size("kept"))
    numbers = F.struct(F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("lines"), removed.cast("long").alias("removed"))
    return cut.select(*((new_text if c == text else F.col("row")[c]).alias(c) for c in docs.columns if c != counts), numbers.alias(counts))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines that repeat from elsewhere: its text, and how many lines it had and lost."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", F.col("line_counts.lines").alias("n_lines"), F.col("line_counts.removed").alias("n_removed"), "text")
