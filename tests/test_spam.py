"""Spam model quality bars, save/load identity and keyword statistics."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from kestrel.operators.classify import labelled, score, train
from kestrel.plans import spam
from tests.compare import assert_same_rows, duckdb_connection, duckdb_rows, spark_rows


def test_training_accuracy_and_reload(spark, sf_small, scratch_dir):
    path = os.path.join(scratch_dir, "model")
    rows = labelled(spark.read.parquet(os.path.join(sf_small, "sms_messages.parquet")))
    model = train(rows, path)
    before = score(model, rows).select("msg_id", "prediction")
    after = score(PipelineModel.load(path), rows).select("msg_id", "prediction")
    assert spark_rows(before) == spark_rows(after)
    out = spam.spam_model_training(spark, sf_small, os.path.join(scratch_dir, "model2"))
    acc = out.selectExpr("avg(CAST(label = prediction AS DOUBLE)) AS a", "greatest(avg(label), 1 - avg(label)) AS m").first()
    assert acc.a >= 0.95 and acc.a > acc.m


def test_scoring_covers_every_message(spark, sf_small, scratch_dir):
    path = os.path.join(scratch_dir, "model")
    spam.train_and_save(spark, sf_small, path)
    scored = spam.spam_scoring(spark, sf_small, path)
    assert scored.count() == spark.read.parquet(os.path.join(sf_small, "sms_messages.parquet")).count()
    by_content = scored.groupBy("content").agg(F.count_distinct("prediction")).collect()
    assert all(r[1] == 1 for r in by_content)


def test_holdout_beats_majority(spark, sf_small):
    r = spam.spam_model_evaluation(spark, sf_small).first()
    assert r.n_test > 0 and r.accuracy >= 0.95 and r.accuracy > r.majority_accuracy


def test_keyword_stats_match_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_root, folder)
        assert_same_rows(
            spark_rows(spam.keyword_spam_stats(spark, tables)),
            duckdb_rows(duckdb_connection(tables), spam.KEYWORD_SPAM_STATS_SQL),
        )


def test_scoring_uses_the_saved_model(spark, sf_tiny, monkeypatch):
    spam.spam_model_training(spark, sf_tiny).count()
    monkeypatch.setattr(spam, "train_and_save", None)  # a second training would fail
    assert spam.spam_scoring(spark, sf_tiny).count() > 0
