"""The stages in a row on a small corpus."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.sources.tables import read_table


def test_stages_keep_clean_documents(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small).cache()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True)
    assert counts[-1] > 0.6 * counts[0]
    labels = read_table(spark, sf_small, "labels")
    assert docs.join(labels, "doc_id").where("quality = 0").count() < 0.3 * labels.where("quality = 0").count()


@pytest.mark.parametrize("rows", [0, 3])
def test_run_on_tiny_tables(spark, scratch_dir, rows):
    data = [(1, None, None, None, None), (None, "", "en", "a", 0), (2, "few words", "en", "b", 9)][:rows]
    spark.createDataFrame(data, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).columns == ["doc_id", "n_tokens", "token_ids"]


def test_line_removal_with_clashing_columns(spark):
    repeated = "one\ntwo\nthree"  # made-up lines
    rows = [(1, repeated, 3, "kept"), (2, repeated + "\nfour", 4, "x"), (3, repeated, 5, "gone"), (4, None, 6, "null")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line_counts int, `a.b` string").withColumn("n_chars", F.lit(0))
    found = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(tuple, found.collect())) == [(1, repeated, 3, "kept", 13), (2, "four", 4, "x", 4), (4, None, 6, "null", None)]
