"""Spam classification of short messages with an MLlib pipeline.

Features are hashed term counts (no vocabulary pass, so featurizing is a
single map over the data), and the model is a logistic regression; the
fitted pipeline is saved and loaded as one unit, features included.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import work_path


def class_label(label: Column | str, negative: str = "ham") -> Column:
    """0.0 for exactly ``negative``, 1.0 for any other non-null label, null for null."""
    c = F.col(label) if isinstance(label, str) else label
    return F.when(c.isNull(), F.lit(None).cast("double")).when(c == negative, F.lit(0.0)).otherwise(F.lit(1.0))


def labelled(messages: DataFrame) -> DataFrame:
    """Messages with a non-null label, as (msg_id, content, label double)."""
    return messages.filter(F.col("label").isNotNull()).select("msg_id", "content", class_label("label").alias("label"))


def spam_pipeline(num_features: int = 1000, max_iter: int = 20, reg_param: float = 0.1) -> Pipeline:
    """Lower-case, split on whitespace, hash to term counts, logistic regression."""
    tokens = RegexTokenizer(inputCol="content", outputCol="words", pattern=r"\s+", toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=num_features)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param)
    return Pipeline(stages=[tokens, tf, lr])


def train(labelled_rows: DataFrame, model_path: str | None = None, **params) -> PipelineModel:
    """Fit the pipeline on all given rows, save it (replacing any model at the path) and return the saved model.

    The returned model is the one read back from storage: it scores exactly
    as a later load will, and it carries no training summary, which would
    otherwise tie the model's closures to the fitting session.
    """
    path = model_path or work_path(labelled_rows.sparkSession, "spam-model")
    spam_pipeline(**params).fit(labelled_rows).write().overwrite().save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """Messages with the model's 0.0/1.0 prediction appended."""
    return model.transform(messages).drop("words", "features", "rawPrediction", "probability")


def accuracy(predictions: DataFrame) -> Column:
    return F.avg((F.col("prediction") == F.col("label")).cast("double"))


def keyword_class_stats(labelled_rows: DataFrame) -> DataFrame:
    """Per keyword: messages of each class containing it, class totals and the spam share.

    A keyword counts once per message.  Class totals are scalar subqueries.
    """
    words = F.array_distinct(F.filter(F.split(F.lower("content"), r"\s+", -1), lambda w: w != ""))
    per_message = labelled_rows.select("label", F.explode(words).alias("keyword"))
    counts = per_message.groupBy("keyword").agg(
        F.count_if(F.col("label") == 1.0).alias("spam_n"),
        F.count_if(F.col("label") == 0.0).alias("ham_n"),
    )
    # Class totals are scalar subqueries: computed once and read by every task, with no join.
    spam_total = labelled_rows.agg(F.count_if(F.col("label") == 1.0)).scalar()
    ham_total = labelled_rows.agg(F.count_if(F.col("label") == 0.0)).scalar()
    joined = counts.select("*", spam_total.alias("spam_total"), ham_total.alias("ham_total"))
    return joined.select(
        "keyword", "spam_n", "ham_n", "spam_total", "ham_total",
        (F.col("spam_n") / (F.col("spam_n") + F.col("ham_n"))).alias("p_spam"),
    )
