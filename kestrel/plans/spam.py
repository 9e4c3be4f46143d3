"""Spam jobs over the labelled short messages: training, scoring, evaluation and keyword statistics."""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.classify import accuracy, keyword_class_stats, labelled, score, train
from kestrel.session import shared_dir
from kestrel.sources.tables import is_directory, read_table


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sms_messages")


def saved_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the model of a folder of tables is kept unless a path is given."""
    name = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/kestrel/spam-models/{name}"


def train_and_save(spark: SparkSession, tables_dir: str, model_path: str) -> PipelineModel:
    """Fit the spam pipeline on every labelled message and save it to ``model_path``."""
    return train(labelled(_messages(spark, tables_dir)), model_path)


def spam_model_training(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train, save, and report each labelled message's class and the saved model's prediction."""
    saved = train_and_save(spark, tables_dir, model_path or saved_model_path(spark, tables_dir))
    return score(saved, labelled(_messages(spark, tables_dir))).select("msg_id", "label", "prediction")


def spam_scoring(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every message (labelled or not) with the model that training saved; without one, it is trained first."""
    if model_path is None:
        model_path = saved_model_path(spark, tables_dir)
        if not is_directory(spark, model_path):
            train_and_save(spark, tables_dir, model_path)
    model = PipelineModel.load(model_path)
    return score(model, _messages(spark, tables_dir).select("msg_id", "content")).select(
        "msg_id", "content", "prediction"
    )


def holdout_evaluation(labelled_rows: DataFrame, folds: int = 5) -> DataFrame:
    """Train on rows with msg_id mod folds != 0, report accuracy on the rest against the majority class."""
    test_mask = F.pmod(F.col("msg_id"), F.lit(folds)) == 0
    model = train(labelled_rows.filter(~test_mask))
    tested = score(model, labelled_rows.filter(test_mask))
    return tested.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.greatest(F.avg("label"), 1 - F.avg("label")).alias("majority_accuracy"),
        accuracy(tested).alias("accuracy"),
    )


def spam_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of the spam model on a fixed fifth of the labelled messages."""
    return holdout_evaluation(labelled(_messages(spark, tables_dir)))


def keyword_spam_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per keyword: spam and legitimate counts, class totals and the spam share."""
    return keyword_class_stats(labelled(_messages(spark, tables_dir)))


KEYWORD_SPAM_STATS_SQL = r"""
WITH l AS (SELECT msg_id, CASE WHEN label = 'ham' THEN 0 ELSE 1 END AS y, content FROM sms_messages WHERE label IS NOT NULL),
w AS (SELECT DISTINCT msg_id, y, unnest(regexp_split_to_array(lower(content), '\s+')) AS keyword FROM l),
t AS (SELECT count(*) FILTER (WHERE y = 1) AS spam_total, count(*) FILTER (WHERE y = 0) AS ham_total FROM l)
SELECT keyword, count(*) FILTER (WHERE y = 1) AS spam_n, count(*) FILTER (WHERE y = 0) AS ham_n,
       any_value(t.spam_total) AS spam_total, any_value(t.ham_total) AS ham_total,
       count(*) FILTER (WHERE y = 1) / count(*) AS p_spam
FROM w, t WHERE keyword <> '' GROUP BY keyword
"""
