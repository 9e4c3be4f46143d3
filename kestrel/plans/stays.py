"""How long phones stay at a location, from their location records.

A phone's records are first reduced to runs at one location within each day.  Only a day's first and last run can
go on in another day, so at most two rows per phone and day have to meet in one task, however many
records the phone has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.timezones import instant_from_utc
from kestrel.plans.text_files import STAY, lines_under, stay_records
from kestrel.sources.tables import read_table

_RECORDED_AT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{9}\z"


def _part(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def _unix_seconds(text: Column | str) -> Column:
    """Whole seconds since 1970 of a 'yyyy-MM-dd HH:mm:ss.nnnnnnnnn' text, or null when there is no such time."""
    t = F.col(text) if isinstance(text, str) else text
    second = _part(t, 18, 2)
    wall = F.try_make_timestamp_ntz(
        _part(t, 1, 4), _part(t, 6, 2), _part(t, 9, 2), _part(t, 12, 2), _part(t, 15, 2), second.cast("decimal(8,6)")
    )
    return F.when(t.rlike(_RECORDED_AT) & (second < 60), F.unix_seconds(instant_from_utc(wall)))


def stays(records: DataFrame, observation: Observation | None = None) -> DataFrame:
    """One row per stay: phone, location, arrived_at, left_at, seconds and n_records.

    ``records`` are those of ``stay_records``; ``observation`` gets the number of ``rejected`` ones from the same pass.
    """
    valid = F.col("valid") & _unix_seconds("recorded_at").isNotNull()
    if observation is not None:
        records = records.observe(observation, F.count_if(~F.coalesce(valid, F.lit(False))).alias("rejected"))
    day = F.substring("recorded_at", 1, 10)
    kept = records.where(valid).select("phone", "location", "recorded_at", day.alias("day"))

    in_day = Window.partitionBy("phone", "day").orderBy("recorded_at", "location")
    moved = F.coalesce(F.lag("location").over(in_day) != F.col("location"), F.lit(True)).cast("int")
    runs = kept.withColumn("moved", moved).withColumn("run", F.sum("moved").over(in_day))
    runs = runs.groupBy("phone", "day", "run").agg(
        F.first("location").alias("location"), F.min("recorded_at").alias("arrived_at"), F.count(F.lit(1)).alias("n_records")
    )
    next_today = F.lead("arrived_at").over(Window.partitionBy("phone", "day").orderBy("run"))
    runs = runs.withColumn("next_today", next_today)
    at_edge = (F.col("run") == 1) | F.col("next_today").isNull()
    within = runs.where(~at_edge).select("phone", "location", "arrived_at", F.col("next_today").alias("left_at"), "n_records")

    in_time = Window.partitionBy("phone").orderBy("day", "run")
    goes_on = (F.col("run") == 1) & (F.lag("location").over(in_time) == F.col("location"))
    edges = runs.where(at_edge).withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    edges = edges.withColumn("stay", F.sum("begins").over(in_time))
    joined = edges.groupBy("phone", "stay").agg(
        F.first("location").alias("location"), F.min("arrived_at").alias("arrived_at"),
        F.max("next_today").alias("next_today"), F.sum("n_records").alias("n_records"),
    )
    next_edge = F.lead("arrived_at").over(Window.partitionBy("phone").orderBy("stay"))
    across = joined.select(
        "phone", "location", "arrived_at", F.coalesce("next_today", next_edge).alias("left_at"), "n_records"
    )
    # Nine digits compare as text: a smaller fraction means that the last second is not a whole one.
    borrowed = (F.substring("left_at", 21, 9) < F.substring("arrived_at", 21, 9)).cast("bigint")
    seconds = _unix_seconds("left_at") - _unix_seconds("arrived_at") - borrowed
    return within.unionByName(across).select("phone", "location", "arrived_at", "left_at", seconds.alias("seconds"), "n_records")


def location_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each phone stayed at each of its locations."""
    return stays(stay_records(lines_under(read_table(spark, tables_dir, "text_inputs"), STAY)))


LOCATION_STAYS_SQL = r"""
WITH f AS (
  SELECT string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS p
  FROM text_inputs WHERE starts_with(file_name, 'input/stay/')),
v AS (
  SELECT p[1] AS phone, TRY_CAST(p[2] AS INTEGER) AS location, p[4] || ' ' || p[5] AS recorded_at,
         epoch_us(TRY_CAST(p[4] || ' ' || p[5][:8] AS TIMESTAMP)) // 1000000 AS s, p[5][10:] AS nanos
  FROM f WHERE len(p) = 9 AND regexp_full_match(p[2], '[+-]?[0-9]+') AND regexp_full_match(p[3], '[+-]?[0-9]+')
    AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
    AND regexp_full_match(p[4] || ' ' || p[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{9}')),
m AS (
  SELECT *, row_number() OVER w AS i, coalesce(lag(location) OVER w <> location, true) AS moved
  FROM v WHERE s IS NOT NULL AND location IS NOT NULL WINDOW w AS (PARTITION BY phone ORDER BY recorded_at, location)),
g AS (SELECT *, sum(moved::INTEGER) OVER (PARTITION BY phone ORDER BY i) AS stay FROM m),
r AS (SELECT phone, stay, any_value(location) AS location, min(recorded_at) AS arrived_at, arg_min(s, i) AS s, arg_min(nanos, i) AS nanos,
             count(*) AS n_records FROM g GROUP BY phone, stay)
SELECT phone, location, arrived_at, lead(arrived_at) OVER w AS left_at,
       CAST(lead(s) OVER w - s - (lead(nanos) OVER w < nanos)::INTEGER AS BIGINT) AS seconds, n_records
FROM r WINDOW w AS (PARTITION BY phone ORDER BY stay)
"""
