"""Jobs over the people tables: staff expenses, fan profiles and star searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.lookup import lookup_column
from kestrel.operators.ranking import position_within_groups
from kestrel.operators.relational import first_per_key
from kestrel.sources.tables import read_table

# Province buckets of the expense report: provinces compared exactly as stored; any other value is bucket 0.
PROVINCE_BUCKETS = {"江西": 1, "广东": 2, "北京": 3, "湖南": 4, "上海": 5, "西藏": 6}

# Outputs of the star search report: 'female' goes to output 1, every other gender value to output 0.
GENDER_OUTPUTS = {"female": 1}


def regional_totals(expenses: DataFrame, mapping: dict = PROVINCE_BUCKETS) -> DataFrame:
    """Sum of money per (province bucket, name); nulls skipped, all-null pairs absent."""
    bucketed = expenses.withColumn("bucket", lookup_column(F.col("province"), mapping, 0).cast("int"))
    totals = bucketed.groupBy("bucket", "name").agg(F.sum("money").cast("bigint").alias("total"))
    return totals.filter(F.col("total").isNotNull())


def province_expense_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total expenses per person within each province bucket."""
    return regional_totals(read_table(spark, tables_dir, "staff_expenses"))


PROVINCE_EXPENSE_TOTALS_SQL = """
SELECT CASE province WHEN '江西' THEN 1 WHEN '广东' THEN 2 WHEN '北京' THEN 3 WHEN '湖南' THEN 4
                     WHEN '上海' THEN 5 WHEN '西藏' THEN 6 ELSE 0 END AS bucket,
       name, sum(money)::BIGINT AS total
FROM staff_expenses GROUP BY 1, 2 HAVING sum(money) IS NOT NULL
"""


def totals_by_kind(expenses: DataFrame) -> DataFrame:
    """Sum of money per kind (null when all its amounts are null)."""
    return expenses.groupBy("kind").agg(F.sum("money").cast("bigint").alias("total"))


def expense_totals_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense totals per kind: the table the JDBC export writes."""
    return totals_by_kind(read_table(spark, tables_dir, "staff_expenses"))


EXPENSE_TOTALS_BY_KIND_SQL = "SELECT kind, sum(money)::BIGINT AS total FROM staff_expenses GROUP BY kind"

LEADERBOARD_METRICS = ("fans", "follows", "posts")


def metric_leaderboards(profiles: DataFrame, metrics=LEADERBOARD_METRICS) -> DataFrame:
    """(metric, rank, name, value): each name's smallest non-null value per metric, ranked descending.

    Only a handful of metrics exist, so a window partitioned by metric would
    run in that many tasks; ranks come from a distributed sort instead.
    """
    per_name = profiles.groupBy("name").agg(*[F.min(m).alias(m) for m in metrics])
    long = per_name.unpivot("name", list(metrics), "metric", "value").filter(F.col("value").isNotNull())
    ranked = position_within_groups(long, ["metric"], [F.desc("value"), F.asc("name")], "rank")
    return ranked.select("metric", "rank", "name", "value")


def profile_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One descending leaderboard per profile metric."""
    return metric_leaderboards(read_table(spark, tables_dir, "fan_profiles"))


PROFILE_LEADERBOARDS_SQL = """
WITH p AS (SELECT name, min(fans) AS fans, min(follows) AS follows, min(posts) AS posts FROM fan_profiles GROUP BY name),
l AS (UNPIVOT p ON fans, follows, posts INTO NAME metric VALUE value)
SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY value DESC, name) AS rank, name, value
FROM l WHERE value IS NOT NULL
"""


def argmax_per_group(df: DataFrame, key: str, label: str, score: str) -> DataFrame:
    """Per key value (null is a group): the label with the highest score, smallest label on ties."""
    scored = df.filter(F.col(score).isNotNull()).withColumn("__neg", -F.col(score).cast("bigint"))
    best = first_per_key(scored, [key], ["__neg", label], [label, score])
    return best.select(key, label, score)


def top_star_per_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most-searched name of each gender value as stored."""
    return argmax_per_group(read_table(spark, tables_dir, "star_searches"), "gender", "name", "score")


TOP_STAR_PER_GENDER_SQL = """
SELECT gender, name, score FROM star_searches WHERE score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gender ORDER BY score DESC, name) = 1
"""
