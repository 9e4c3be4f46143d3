"""Jobs over the small raw input files of the batch jobs (the ``text_inputs`` lines table).

Each input file is stored as numbered lines ``(file_name, line_no, line)``
and each job reads the files below one folder (``input/prose/``,
``input/weather/``, ...).  The folder test is a ``startswith`` filter that
Spark pushes into the Parquet scan, and only the needed columns are read.

Every job has a DataFrame-level function (lines in, result out) used by the
job runner and the streaming code, and a ``(spark, tables_dir)`` entry that
reads the stored table.  Where SQL can state the result exactly, a DuckDB
query over the same tables sits beside the job as a test oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.parsing import strict_int, strict_long, under_folder
from kestrel.operators.ranking import position_within_groups, top_k, with_global_position
from kestrel.operators.text import (
    DEFAULT_TERMS,
    segmented_terms,
    single_space_tokens,
    term_counts,
    whitespace_tokens,
)
from kestrel.sources.tables import read_table

PROSE = "input/prose/"
WEATHER = "input/weather/"
CLASS = "input/class/"
SALARY = "input/salary/"
GROUPSORT = "input/groupsort/"
NUMBERS = "input/numbers/"
STAY = "input/stay/"
USERS = "input/users/"
KV = "input/kv/"


def lines_under(lines: DataFrame, folder: str) -> DataFrame:
    return lines.filter(under_folder("file_name", folder))


def _text_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_inputs")


# --------------------------------------------------------------------------- word counts


def word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each whitespace-separated token (case, punctuation and Unicode kept)."""
    return term_counts(lines.select(F.explode(whitespace_tokens("line")).alias("term")), "word")


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count over the prose files: one row per distinct token with its count."""
    return word_counts(lines_under(_text_inputs(spark, tables_dir), PROSE))


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word
      FROM text_inputs WHERE starts_with(file_name, 'input/prose/'))
WHERE word <> ''
GROUP BY word
"""


def segmented_term_counts(lines: DataFrame, dictionary=DEFAULT_TERMS) -> DataFrame:
    """Counts of dictionary terms (longest match first) and other tokens in unspaced Chinese text."""
    nonblank = lines.filter(F.trim("line") != "")
    return term_counts(segmented_terms(nonblank, dictionary), "term")


def chinese_term_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary segmentation of the prose files and a count per token."""
    return segmented_term_counts(lines_under(_text_inputs(spark, tables_dir), PROSE))


CHINESE_TERM_COUNT_SQL = r"""
SELECT term, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line,
        '(?:数据仓库|数据分析|大数据|仓库|分析|处理|学习|实时|平台|推荐|数据|日志|框架|流式|清洗|用户|画像|离线|系统|计算|调度|集群|[^\s\p{Han}]+|\S)')) AS term
      FROM text_inputs WHERE starts_with(file_name, 'input/prose/') AND trim(line) <> '')
GROUP BY term
"""


def single_space_word_counts(lines: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Word count splitting at every single space; also fills ``observation`` with
    ``lines`` (lines read) and ``empty_lines`` in the same pass."""
    if observation is not None:
        lines = lines.observe(
            observation,
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("line") == "").alias("empty_lines"),
        )
    return term_counts(lines.select(F.explode(single_space_tokens("line")).alias("term")), "word")


def word_count_with_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-space word count of the prose files (empty words included)."""
    return single_space_word_counts(lines_under(_text_inputs(spark, tables_dir), PROSE))


WORD_COUNT_SINGLE_SPACE_SQL = r"""
WITH l AS (SELECT line, rtrim(line, ' ') AS r FROM text_inputs WHERE starts_with(file_name, 'input/prose/')),
t AS (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN r = '' THEN []::VARCHAR[] ELSE string_split(r, ' ') END) AS word
  FROM l)
SELECT word, count(*) AS n FROM t GROUP BY word
"""


def distinct_line_texts(lines: DataFrame) -> DataFrame:
    return lines.select("line").distinct()


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct line texts of the prose files, compared exactly."""
    return distinct_line_texts(lines_under(_text_inputs(spark, tables_dir), PROSE))


DISTINCT_LINES_SQL = """
SELECT DISTINCT line FROM text_inputs WHERE starts_with(file_name, 'input/prose/')
"""

# --------------------------------------------------------------------------- fixed width: weather


def weather_readings(lines: DataFrame) -> DataFrame:
    """Fixed-width weather lines: year in characters 1-4, temperature from character 9 on.

    Adds ``valid``; lines shorter than 9 characters or with a non-integer
    field are invalid.
    """
    year = strict_int(F.substring("line", 1, 4))
    temp = strict_int(F.expr("substring(line, 9)"))
    return lines.select(
        "file_name", "line_no", "line",
        year.alias("year"), temp.alias("temperature"),
        ((F.length("line") >= 9) & year.isNotNull() & temp.isNotNull()).alias("valid"),
    )


def max_per_year(readings: DataFrame) -> DataFrame:
    valid = readings.filter("valid")
    return valid.groupBy("year").agg(F.max("temperature").alias("max_temperature"))


def yearly_max_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest temperature of each year from the fixed-width weather files."""
    return max_per_year(weather_readings(lines_under(_text_inputs(spark, tables_dir), WEATHER)))


YEARLY_MAX_TEMPERATURE_SQL = """
WITH r AS (
  SELECT substr(line, 1, 4) AS y, substr(line, 9) AS t FROM text_inputs
  WHERE starts_with(file_name, 'input/weather/') AND length(line) >= 9)
SELECT TRY_CAST(y AS INTEGER) AS year, max(TRY_CAST(t AS INTEGER)) AS max_temperature
FROM r
WHERE regexp_full_match(y, '[+-]?[0-9]+') AND regexp_full_match(t, '[+-]?[0-9]+')
  AND TRY_CAST(y AS INTEGER) IS NOT NULL AND TRY_CAST(t AS INTEGER) IS NOT NULL
GROUP BY 1
"""

# --------------------------------------------------------------------------- salaries


def salary_records(lines: DataFrame) -> DataFrame:
    """Salary lines: name, four spaces, integer amount; separators at the line end dropped first.

    Adds ``valid`` and ``reason`` (``field_count`` or ``bad_number``).
    """
    body = F.regexp_replace("line", "(    )+$", "")
    fields = F.split(body, "    ", -1)
    amount = strict_long(F.get(fields, 1))
    ok_count = F.size(fields) == 2
    reason = F.when(~ok_count, F.lit("field_count")).when(amount.isNull(), F.lit("bad_number"))
    return lines.select(
        "file_name", "line_no", "line",
        F.get(fields, 0).alias("name"), amount.alias("amount"),
        reason.alias("reason"),
    ).withColumn("valid", F.col("reason").isNull())


def rank_by_amount(records: DataFrame, collapse_ties: bool = False) -> DataFrame:
    """People by amount, highest first, then name; equal amounts all kept unless ``collapse_ties``."""
    valid = records.filter("valid").select("name", "amount", "file_name", "line_no")
    if collapse_ties:
        valid = valid.groupBy("amount").agg(
            F.min("name").alias("name"), F.min("file_name").alias("file_name"), F.min("line_no").alias("line_no")
        )
    ranked = with_global_position(
        valid, [F.desc("amount"), F.asc("name"), F.asc("file_name"), F.asc("line_no")]
    )
    return ranked.select("position", "name", "amount")


def salary_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid salary lines ranked by amount descending, then name; equal amounts keep all rows."""
    return rank_by_amount(salary_records(lines_under(_text_inputs(spark, tables_dir), SALARY)))


SALARY_RANKING_SQL = """
WITH f AS (
  SELECT string_split(regexp_replace(line, '(    )+$', ''), '    ') AS p
  FROM text_inputs WHERE starts_with(file_name, 'input/salary/')),
v AS (
  SELECT p[1] AS name, TRY_CAST(p[2] AS BIGINT) AS amount FROM f
  WHERE len(p) = 2 AND regexp_full_match(p[2], '[+-]?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL)
SELECT row_number() OVER (ORDER BY amount DESC, name) AS position, name, amount FROM v
"""

# --------------------------------------------------------------------------- group sort


def key_value_pairs(lines: DataFrame) -> DataFrame:
    """``key<TAB>value`` integer pairs (each trimmed of spaces); adds ``valid``."""
    fields = F.split("line", "\t", -1)
    key = strict_int(F.trim(F.get(fields, 0)))
    value = strict_int(F.trim(F.get(fields, 1)))
    return lines.select(
        "file_name", "line_no", "line", key.alias("key"), value.alias("value"),
        ((F.size(fields) == 2) & key.isNotNull() & value.isNotNull()).alias("valid"),
    )


def secondary_sort(pairs: DataFrame) -> DataFrame:
    """Values ascending within ascending keys; ``position`` numbers rows within each key."""
    valid = pairs.filter("valid").select("key", "value", "file_name", "line_no")
    ranked = position_within_groups(valid, ["key"], [F.asc("value"), F.asc("file_name"), F.asc("line_no")])
    return ranked.select("key", "position", "value")


def group_sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secondary sort of the integer key/value files, duplicates kept."""
    return secondary_sort(key_value_pairs(lines_under(_text_inputs(spark, tables_dir), GROUPSORT)))


GROUP_SORT_SQL = """
WITH f AS (
  SELECT string_split(line, chr(9)) AS p FROM text_inputs WHERE starts_with(file_name, 'input/groupsort/')),
v AS (
  SELECT TRY_CAST(trim(p[1]) AS INTEGER) AS key, TRY_CAST(trim(p[2]) AS INTEGER) AS value FROM f
  WHERE len(p) = 2 AND regexp_full_match(trim(p[1]), '[+-]?[0-9]+') AND regexp_full_match(trim(p[2]), '[+-]?[0-9]+'))
SELECT key, row_number() OVER (PARTITION BY key ORDER BY value) AS position, value
FROM v WHERE key IS NOT NULL AND value IS NOT NULL
"""

# --------------------------------------------------------------------------- class scores


def score_records(lines: DataFrame) -> DataFrame:
    """``name score`` lines: trimmed, split on runs of spaces, exactly two fields, integer score."""
    fields = F.split(F.trim("line"), " +", -1)
    score = strict_int(F.get(fields, 1))
    return lines.select(
        "file_name", "line_no", "line",
        F.get(fields, 0).alias("name"), score.alias("score"),
        ((F.size(fields) == 2) & score.isNotNull()).alias("valid"),
    )


def average_scores(records: DataFrame, divisor: int | None = 3) -> DataFrame:
    """Each name's total over all files and the total divided by ``divisor`` toward zero.

    ``divisor=3`` keeps the fixed divisor of the original job whatever the
    number of scores; ``None`` gives the true mean (truncated).
    """
    totals = records.filter("valid").groupBy("name").agg(
        F.sum("score").alias("total"), F.count(F.lit(1)).alias("n")
    )
    denominator = F.lit(divisor) if divisor is not None else F.col("n")
    return totals.select(
        "name",
        F.col("total").cast("bigint").alias("total"),
        F.call_function("div", F.col("total"), denominator).alias("average"),
    )


def subject_average_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's total over all subject files and that total integer-divided by three."""
    return average_scores(score_records(lines_under(_text_inputs(spark, tables_dir), CLASS)))


SUBJECT_AVERAGE_SQL = """
WITH f AS (
  SELECT string_split_regex(trim(line), ' +') AS p FROM text_inputs WHERE starts_with(file_name, 'input/class/')),
v AS (SELECT p[1] AS name, TRY_CAST(p[2] AS INTEGER) AS score FROM f
      WHERE len(p) = 2 AND regexp_full_match(p[2], '[+-]?[0-9]+'))
SELECT name, sum(score)::BIGINT AS total,
       (sign(sum(score)) * (abs(sum(score)) // 3))::BIGINT AS average
FROM v WHERE score IS NOT NULL GROUP BY name
"""


def sorted_scores(records: DataFrame) -> DataFrame:
    valid = records.filter("valid").select("file_name", "line_no", "name", "score")
    return with_global_position(
        valid, [F.desc("score"), F.asc("name"), F.asc("file_name"), F.asc("line_no")]
    ).select("position", "file_name", "line_no", "name", "score")


def sort_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total order of the score lines: score descending, then name, file and line."""
    return sorted_scores(score_records(lines_under(_text_inputs(spark, tables_dir), CLASS)))


SORT_SCORES_SQL = """
WITH f AS (
  SELECT file_name, line_no, string_split_regex(trim(line), ' +') AS p
  FROM text_inputs WHERE starts_with(file_name, 'input/class/')),
v AS (SELECT file_name, line_no, p[1] AS name, TRY_CAST(p[2] AS INTEGER) AS score FROM f
      WHERE len(p) = 2 AND regexp_full_match(p[2], '[+-]?[0-9]+'))
SELECT row_number() OVER (ORDER BY score DESC, name, file_name, line_no) AS position,
       file_name, line_no, name, score
FROM v WHERE score IS NOT NULL
"""

# --------------------------------------------------------------------------- numbers


def number_values(lines: DataFrame) -> DataFrame:
    """Lines that hold an integer after trimming, as ``value`` (bigint)."""
    value = strict_long(F.trim("line"))
    return lines.select("file_name", "line_no", value.alias("value")).filter(F.col("value").isNotNull())


def top_numbers(values: DataFrame, k: int = 3) -> DataFrame:
    """The k largest values, duplicates kept, numbered from the largest."""
    return top_k(values.select("value"), [F.desc("value")], k).select("position", "value")


def top_three_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three largest numbers of the number files."""
    return top_numbers(number_values(lines_under(_text_inputs(spark, tables_dir), NUMBERS)))


TOP_THREE_NUMBERS_SQL = """
WITH v AS (SELECT TRY_CAST(trim(line) AS BIGINT) AS value FROM text_inputs
           WHERE starts_with(file_name, 'input/numbers/') AND regexp_full_match(trim(line), '[+-]?[0-9]+'))
SELECT row_number() OVER (ORDER BY value DESC) AS position, value
FROM v WHERE value IS NOT NULL ORDER BY value DESC LIMIT 3
"""


def filter_above(values: DataFrame, threshold: int, observation: Observation | None = None) -> DataFrame:
    """Rows whose value is strictly above ``threshold``; ``observation`` gets ``kept``
    (the number of kept rows) from the same pass."""
    kept = values.filter(F.col("value") > F.lit(threshold))
    if observation is not None:
        kept = kept.observe(observation, F.count(F.lit(1)).alias("kept"))
    return kept


def count_above_threshold(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    """Numbers strictly above a threshold (default 5), one row per line."""
    return filter_above(number_values(lines_under(_text_inputs(spark, tables_dir), NUMBERS)), threshold)


COUNT_ABOVE_THRESHOLD_SQL = """
SELECT file_name, line_no, TRY_CAST(trim(line) AS BIGINT) AS value FROM text_inputs
WHERE starts_with(file_name, 'input/numbers/') AND regexp_full_match(trim(line), '[+-]?[0-9]+')
  AND TRY_CAST(trim(line) AS BIGINT) > 5
"""

# --------------------------------------------------------------------------- stay records


def stay_records(lines: DataFrame) -> DataFrame:
    """Space-aligned phone location lines: phone, location, hour, date, time and four numbers."""
    fields = F.split(F.regexp_replace("line", r"^\s+|\s+$", ""), r"\s+", -1)
    location = strict_int(F.get(fields, 1))
    hour = strict_int(F.get(fields, 2))
    return lines.select(
        "file_name", "line_no",
        F.get(fields, 0).alias("phone"), location.alias("location"), hour.alias("hour"),
        F.concat_ws(" ", F.get(fields, 3), F.get(fields, 4)).alias("recorded_at"),
        ((F.size(fields) == 9) & location.isNotNull() & hour.isNotNull()).alias("valid"),
    )


def latest_first(records: DataFrame) -> DataFrame:
    """Records newest first; the nine-digit fraction is compared as written."""
    valid = records.filter("valid").drop("valid")
    return with_global_position(
        valid, [F.desc("recorded_at"), F.asc("phone"), F.asc("file_name"), F.asc("line_no")]
    ).select("position", "phone", "location", "hour", "recorded_at")


def stay_records_latest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone location records parsed from space-aligned lines, newest first."""
    return latest_first(stay_records(lines_under(_text_inputs(spark, tables_dir), STAY)))


STAY_LATEST_FIRST_SQL = r"""
WITH f AS (
  SELECT file_name, line_no, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS p
  FROM text_inputs WHERE starts_with(file_name, 'input/stay/')),
v AS (SELECT file_name, line_no, p[1] AS phone, TRY_CAST(p[2] AS INTEGER) AS location,
             TRY_CAST(p[3] AS INTEGER) AS hour, p[4] || ' ' || p[5] AS recorded_at
      FROM f WHERE len(p) = 9 AND regexp_full_match(p[2], '[+-]?[0-9]+') AND regexp_full_match(p[3], '[+-]?[0-9]+'))
SELECT row_number() OVER (ORDER BY recorded_at DESC, phone, file_name, line_no) AS position,
       phone, location, hour, recorded_at
FROM v WHERE location IS NOT NULL AND hour IS NOT NULL
"""

# --------------------------------------------------------------------------- whole documents


def documents_from_lines(lines: DataFrame) -> DataFrame:
    """One row per file: its lines in line order joined with nothing between them."""
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return lines.groupBy("file_name").agg(
        F.array_join(F.transform(parts, lambda p: p["line"]), "").alias("text")
    ).withColumnRenamed("file_name", "path")


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every input file as one document (path, text)."""
    return documents_from_lines(_text_inputs(spark, tables_dir))


READ_DOCUMENTS_SQL = """
SELECT file_name AS path, string_agg(line, '' ORDER BY line_no) AS text FROM text_inputs GROUP BY file_name
"""

# --------------------------------------------------------------------------- JSON user records


def json_users(lines: DataFrame) -> DataFrame:
    """JSON user objects to (username, age, address); unknown fields ignored, missing ones null.

    Lines that are not a JSON object are dropped.
    """
    v = F.try_parse_json("line")
    return (
        lines.select("file_name", "line_no", v.alias("v"))
        .filter(F.col("v").isNotNull() & F.schema_of_variant("v").startswith("OBJECT"))
        .select(
            "file_name", "line_no",
            F.try_variant_get("v", "$.username", "string").alias("username"),
            F.try_variant_get("v", "$.age", "int").alias("age"),
            F.try_variant_get("v", "$.address", "string").alias("address"),
        )
    )


READ_JSON_FILES_SQL = """
SELECT file_name, line_no, line::JSON->>'username' AS username, TRY_CAST(line::JSON->>'age' AS INTEGER) AS age,
       line::JSON->>'address' AS address
FROM text_inputs
WHERE starts_with(file_name, 'input/users/') AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
"""


def read_json_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON user records of the users files as typed rows."""
    return json_users(lines_under(_text_inputs(spark, tables_dir), USERS))


# --------------------------------------------------------------------------- key/value records


def kv_records(lines: DataFrame) -> DataFrame:
    """``key\\x01value`` lines split at the first U+0001; integer keys only."""
    at = F.instr("line", "\u0001")
    key = strict_int(F.expr("substring(line, 1, instr(line, '\u0001') - 1)"))
    value = F.expr("substring(line, instr(line, '\u0001') + 1)")
    return lines.select(
        "file_name", "line_no", key.alias("key"), value.alias("value"),
        ((at > 0) & key.isNotNull()).alias("valid"),
    )


def format_rows(records: DataFrame) -> DataFrame:
    """Each valid key/value record as the text ``Key: k, Value: v``."""
    return records.filter("valid").select(
        "file_name", "line_no",
        F.format_string("Key: %d, Value: %s", "key", "value").alias("value"),
    )


def format_kv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key/value records rendered as text lines."""
    return format_rows(kv_records(lines_under(_text_inputs(spark, tables_dir), KV)))


FORMAT_KV_ROWS_SQL = """
WITH v AS (
  SELECT file_name, line_no, substr(line, 1, instr(line, chr(1)) - 1) AS k, substr(line, instr(line, chr(1)) + 1) AS value
  FROM text_inputs WHERE starts_with(file_name, 'input/kv/') AND instr(line, chr(1)) > 0)
SELECT file_name, line_no, 'Key: ' || CAST(TRY_CAST(k AS INTEGER) AS VARCHAR) || ', Value: ' || value AS value
FROM v WHERE regexp_full_match(k, '[+-]?[0-9]+') AND TRY_CAST(k AS INTEGER) IS NOT NULL
"""

