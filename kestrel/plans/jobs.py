"""The batch job runner: run a named job on an input path and replace its output folder.

``run_job(spark, "word_count_job", "hdfs:///input/prose/")`` reads the input
(raw text files, or a stored lines table ``*.parquet``), runs the job,
replaces ``<output_root>/<job name>`` with the result and returns a
:class:`JobResult`.  A job that fails reports ``succeeded=False`` with the
error instead of claiming success; counters that a job gathers in its own
pass (lines read, rejected lines, ...) come back in ``counters``.

Rejected input lines are quarantined next to the result, in
``<output>/_rejects`` (a folder Spark's readers skip when reading the result).
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.graph import adjacency_edges, common_neighbours, invert_adjacency
from kestrel.operators.text import watchlist_counts
from kestrel.operators.validation import enforce
from kestrel.plans import access_logs, people, ratings, responses, shop, stays
from kestrel.plans import text_files as tf
from kestrel.sources.files import load_lines, read_delimited
from kestrel.sources.sinks import export_json, publish_to_folder, write_by_lookup, write_lines, write_named_outputs

log = logging.getLogger(__name__)


@dataclass
class JobResult:
    job: str
    output: str
    succeeded: bool
    error: str | None = None
    counters: dict = field(default_factory=dict)


def _lines(
    spark: SparkSession, input_path: str, folder: str | None, encoding: str = "UTF-8", numbered: bool = True
) -> DataFrame:
    """Input lines; a stored lines table is narrowed to the job's folder, raw files are taken whole."""
    lines = load_lines(spark, input_path, encoding, numbered)
    if folder and input_path.rstrip("/").endswith(".parquet"):
        lines = tf.lines_under(lines, folder)
    return lines


def _table(spark: SparkSession, input_path: str, schema: str, sep: str, encoding: str = "UTF-8") -> DataFrame:
    """A stored table (``*.parquet``) or delimited text with the given schema."""
    if input_path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(input_path)
    return read_delimited(spark, input_path, schema, sep=sep, encoding=encoding, comment=None)


def _rejects(df: DataFrame, out: str) -> None:
    df.write.mode("overwrite").parquet(f"{out}/_rejects")


def _observed(obs: Observation) -> dict:
    return {k: int(v) if v is not None else 0 for k, v in obs.get.items()}


def order_product_join_job(spark, input_path, out, policy="quarantine", encoding="UTF-8", **_):
    checked = enforce(shop.shop_records(_lines(spark, input_path, None, encoding)), policy)
    export_json(shop.join_orders_to_products(checked.good), out)
    if checked.rejects is None:
        return {}
    _rejects(checked.rejects.select("file_name", "line_no", "kind", "reason", "line"), out)
    return {"rejected": spark.read.parquet(f"{out}/_rejects").count()}


def product_catalogue_job(spark, input_path, out, categories, encoding="GBK", **_):
    """``categories`` is the stored category forest."""
    records = shop.shop_records(_lines(spark, input_path, None, encoding))
    export_json(shop.product_catalogue(records, spark.read.parquet(categories)), out)
    _rejects(shop.rejected_lines(records.where("kind = 'product'")), out)
    return {"rejected": spark.read.parquet(f"{out}/_rejects").count()}


def word_count_job(spark, input_path, out, encoding="UTF-8", **_):
    write_lines(tf.word_counts(_lines(spark, input_path, tf.PROSE, encoding, numbered=False)), out, ["word", "n"])
    return {}


def chinese_term_count_job(spark, input_path, out, watchlist=("数据", "分析", "大数据"), encoding="UTF-8", **_):
    counts = tf.segmented_term_counts(_lines(spark, input_path, tf.PROSE, encoding, numbered=False))
    write_lines(counts, out, ["term", "n"])
    stored = spark.read.option("sep", "\t").schema("term string, n bigint").csv(out)
    watched = watchlist_counts(stored, watchlist).collect()
    return {f"watch:{r.term}": int(r.n) for r in watched}


def word_count_with_counters_job(spark, input_path, out, encoding="UTF-8", **_):
    obs = Observation("lines")
    write_lines(tf.single_space_word_counts(_lines(spark, input_path, tf.PROSE, encoding, numbered=False), obs), out, ["word", "n"])
    return _observed(obs)


def yearly_max_temperature_job(spark, input_path, out, encoding="UTF-8", **_):
    readings = tf.weather_readings(_lines(spark, input_path, tf.WEATHER, encoding))
    obs = Observation("weather")
    readings = readings.observe(obs, F.count_if(~F.col("valid")).alias("rejected"))
    write_lines(tf.max_per_year(readings), out, ["year", "max_temperature"])
    return _observed(obs)


_EXPENSE_SCHEMA = "name string, province string, kind string, money int"


def province_expense_totals_job(spark, input_path, out, encoding="UTF-8", **_):
    expenses = _table(spark, input_path, _EXPENSE_SCHEMA, "    ", encoding)
    totals = people.regional_totals(expenses)
    totals.write.mode("overwrite").partitionBy("bucket").json(out)
    return {}


def salary_ranking_job(spark, input_path, out, encoding="UTF-8", **_):
    records = tf.salary_records(_lines(spark, input_path, tf.SALARY, encoding))
    write_lines(tf.rank_by_amount(records), out, ["position", "name", "amount"])
    _rejects(records.filter(~F.col("valid")).select("file_name", "line_no", "reason", "line"), out)
    return {}


_PROFILE_SCHEMA = "name string, handle string, fans bigint, follows bigint, posts bigint"


def profile_leaderboards_job(spark, input_path, out, encoding="UTF-8", **_):
    boards = people.metric_leaderboards(_table(spark, input_path, _PROFILE_SCHEMA, "\t", encoding))
    write_named_outputs(boards, "metric", ["rank"], out)
    return {}


_STAR_SCHEMA = "name string, gender string, score int"


def top_star_per_gender_job(spark, input_path, out, encoding="UTF-8", **_):
    stars = people.argmax_per_group(_table(spark, input_path, _STAR_SCHEMA, "\t", encoding), "gender", "name", "score")
    write_by_lookup(stars, "gender", people.GENDER_OUTPUTS, 0, out)
    return {}


def group_sort_job(spark, input_path, out, encoding="UTF-8", **_):
    pairs = tf.key_value_pairs(_lines(spark, input_path, tf.GROUPSORT, encoding)).filter("valid")
    write_lines(pairs.orderBy("key", "value"), out, ["key", "value"])
    return {}


def top_order_line_job(spark, input_path, out, encoding="UTF-8", **_):
    export_json(shop.largest_line_per_order(shop.shop_records(_lines(spark, input_path, None, encoding))), out)
    return {}


_FRIEND_SCHEMA = "owner string, members string"


def list_inversion_job(spark, input_path, out, **_):
    edges = adjacency_edges(_table(spark, input_path, _FRIEND_SCHEMA, ":"))
    export_json(invert_adjacency(edges), out)
    return {}


def common_friends_job(spark, input_path, out, **_):
    edges = adjacency_edges(_table(spark, input_path, _FRIEND_SCHEMA, ":"))
    export_json(common_neighbours(edges), out)
    return {}


def request_counts_job(spark, input_path, out, **_):
    lines = spark.read.parquet(input_path) if input_path.rstrip("/").endswith(".parquet") else spark.read.text(
        input_path).withColumnRenamed("value", "line")
    obs = Observation("requests")
    write_lines(access_logs.count_requests(lines, obs), out, ["request", "n"])
    return _observed(obs)


def access_log_table_job(spark, input_path, out, **_):
    access_logs.store_access_log(spark.read.parquet(input_path), out, f"{out}/_rejects")
    return {"rejected": spark.read.parquet(f"{out}/_rejects").count()}


def subject_average_scores_job(spark, input_path, out, encoding="UTF-8", **_):
    records = tf.score_records(_lines(spark, input_path, tf.CLASS, encoding))
    obs = Observation("scores")
    records = records.observe(obs, F.count_if(~F.col("valid")).alias("rejected"))
    write_lines(tf.average_scores(records), out, ["name", "total", "average"])
    return _observed(obs)


def count_above_threshold_job(spark, input_path, out, threshold=5, encoding="UTF-8", **_):
    obs = Observation("kept")
    kept = tf.filter_above(tf.number_values(_lines(spark, input_path, tf.NUMBERS, encoding)), threshold, obs)
    write_lines(kept, out, ["file_name", "line_no", "value"])
    return _observed(obs)


def location_stays_job(spark, input_path, out, encoding="UTF-8", **_):
    obs = Observation("stays")
    stays.stays(tf.stay_records(_lines(spark, input_path, tf.STAY, encoding)), obs).write.mode("overwrite").parquet(out)
    return _observed(obs)


def unwrap_responses_job(spark, input_path, out, encoding="UTF-8", **_):
    unwrapped = responses.unwrapped_responses(_lines(spark, input_path, responses.RESPONSES, encoding)).persist()
    try:
        unwrapped.filter("ok").select("file_name", "line_no", "payload").write.mode("overwrite").json(f"{out}/ok")
        unwrapped.filter("NOT ok").select("file_name", "line_no", "error").write.mode("overwrite").json(f"{out}/errors")
    finally:
        unwrapped.unpersist()
    return {}


def normalize_order_dates_job(spark, input_path, out, encoding="UTF-8", **_):
    dates = shop.order_dates(shop.shop_records(_lines(spark, input_path, None, encoding)))
    dates.filter("NOT rejected").drop("rejected").write.mode("overwrite").parquet(out)
    _rejects(dates.filter("rejected").select("source_file", "line_no", "order_date_text"), out)
    return {}


def publish_ratings_job(spark, input_path, out, partitions=6, **_):
    messages = ratings.messages_to_publish(ratings.unique_messages(spark.read.parquet(input_path)), partitions)
    publish_to_folder(messages, out)
    return {}


JOBS: dict[str, Callable[..., dict]] = {
    "order_product_join": order_product_join_job,
    "product_catalogue": product_catalogue_job,
    "word_count_job": word_count_job,
    "chinese_term_count": chinese_term_count_job,
    "word_count_with_counters": word_count_with_counters_job,
    "yearly_max_temperature": yearly_max_temperature_job,
    "province_expense_totals": province_expense_totals_job,
    "salary_ranking": salary_ranking_job,
    "profile_leaderboards": profile_leaderboards_job,
    "top_star_per_gender": top_star_per_gender_job,
    "group_sort_job": group_sort_job,
    "top_order_line": top_order_line_job,
    "list_inversion": list_inversion_job,
    "common_friends": common_friends_job,
    "request_counts": request_counts_job,
    "access_log_table": access_log_table_job,
    "subject_average_scores": subject_average_scores_job,
    "count_above_threshold": count_above_threshold_job,
    "location_stays": location_stays_job,
    "unwrap_responses": unwrap_responses_job,
    "normalize_order_dates": normalize_order_dates_job,
    "publish_ratings": publish_ratings_job,
}


def run_job(
    spark: SparkSession, job_name: str, input_path: str, output_root: str = "/output", **params
) -> JobResult:
    """Run ``job_name`` on ``input_path``, replacing ``<output_root>/<job_name>``; never raises for job errors."""
    out = f"{output_root.rstrip('/')}/{job_name}"
    job = JOBS.get(job_name)
    if job is None:
        return JobResult(job_name, out, False, f"unknown job {job_name!r}; known: {sorted(JOBS)}")
    try:
        counters = job(spark, input_path, out, **params) or {}
    except Exception as exc:
        log.exception("job %s failed", job_name)
        return JobResult(job_name, out, False, f"{type(exc).__name__}: {exc}")
    return JobResult(job_name, out, True, None, counters)
