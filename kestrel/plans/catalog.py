"""Catalog jobs: a key/value table session, a join with it, and stored SQL over the cell view.

Tables live in Spark's catalog as Parquet data-source tables under a folder
the caller chooses (by default a fresh folder under the session's shared
folder), so the jobs need no Hive metastore and no database server.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.cells import USER_COLUMNS, row_view
from kestrel.plans.text_files import KV, kv_records, lines_under
from kestrel.session import work_path
from kestrel.sources.tables import read_table


@dataclass
class KvSession:
    """What one key/value session did: the rows below ten, the stored row count and the catalog listing."""

    rows: DataFrame
    total_rows: int
    databases: list[str]
    tables: list[str]
    copy_table: str


def create_kv_table(spark: SparkSession, database: str, location: str, table: str = "src") -> str:
    """Create the database and the table ``src(key int, value string)`` if absent; return its name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    name = f"`{database}`.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (key INT, value STRING) USING parquet")
    return name


def kv_session(spark: SparkSession, lines: DataFrame, database: str, location: str, table: str = "src") -> KvSession:
    """Create (if absent) and append to the key/value table, then query it and store a copy with CTAS."""
    name = create_kv_table(spark, database, location, table)
    valid = kv_records(lines).filter("valid").select("key", "value")
    valid.write.insertInto(name)
    rows = spark.sql(f"SELECT key, value FROM {name} WHERE key < 10 ORDER BY key")
    total = spark.table(name).count()
    copy = f"`{database}`.`{table}_below_ten`"
    spark.sql(f"DROP TABLE IF EXISTS {copy}")  # the copy of an earlier session
    spark.sql(f"CREATE TABLE {copy} USING parquet AS SELECT key, value FROM {name} WHERE key < 10")
    databases = [r[0] for r in spark.sql("SHOW DATABASES").collect()]
    tables = [r.tableName for r in spark.sql(f"SHOW TABLES IN `{database}`").collect()]
    return KvSession(rows, total, databases, tables, copy)


def kv_table_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the key/value input files in a fresh table and return its rows with key < 10, by key."""
    database = f"kv_{uuid.uuid4().hex[:10]}"
    lines = lines_under(read_table(spark, tables_dir, "text_inputs"), KV)
    return kv_session(spark, lines, database, work_path(spark, database)).rows


KV_TABLE_SESSION_SQL = """
WITH v AS (
  SELECT TRY_CAST(substr(line, 1, instr(line, chr(1)) - 1) AS INTEGER) AS key, substr(line, instr(line, chr(1)) + 1) AS value,
         substr(line, 1, instr(line, chr(1)) - 1) AS k
  FROM text_inputs WHERE starts_with(file_name, 'input/kv/') AND instr(line, chr(1)) > 0)
SELECT key, value FROM v WHERE regexp_full_match(k, '[+-]?[0-9]+') AND key IS NOT NULL AND key < 10
"""


def numbered_records(spark: SparkSession, n: int = 100) -> DataFrame:
    """The record view: key i and record_value 'val_<i>' for i = 1..n."""
    ids = spark.range(1, n + 1)
    return ids.select(F.col("id").cast("int").alias("key"), F.concat(F.lit("val_"), F.col("id")).alias("record_value"))


def join_records_with_store(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Inner join on key: every stored copy of a key gives a row."""
    return records.join(stored.select("key", F.col("value").alias("src_value")), "key").select(
        "key", "record_value", "src_value"
    )


def kv_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records 1-100 joined with the stored key/value lines."""
    stored = kv_records(lines_under(read_table(spark, tables_dir, "text_inputs"), KV)).filter("valid")
    return join_records_with_store(numbered_records(spark), stored)


KV_JOIN_SQL = """
WITH v AS (
  SELECT TRY_CAST(substr(line, 1, instr(line, chr(1)) - 1) AS INTEGER) AS key, substr(line, instr(line, chr(1)) + 1) AS value,
         substr(line, 1, instr(line, chr(1)) - 1) AS k
  FROM text_inputs WHERE starts_with(file_name, 'input/kv/') AND instr(line, chr(1)) > 0),
s AS (SELECT key, value FROM v WHERE regexp_full_match(k, '[+-]?[0-9]+') AND key IS NOT NULL),
r AS (SELECT CAST(i AS INTEGER) AS key, 'val_' || i AS record_value FROM range(1, 101) t(i))
SELECT r.key, r.record_value, s.value AS src_value FROM r JOIN s USING (key)
"""

# The stored job: city counts of the user table, written into a summary table.
CITY_SUMMARY_SCRIPT = "INSERT INTO city_summary (city, users) SELECT city, count(*) FROM users GROUP BY city"


def run_sql_job(
    spark: SparkSession,
    script: str,
    views: dict[str, DataFrame],
    database: str,
    location: str,
    ddl: tuple[str, ...] = (),
) -> None:
    """Run one stored SQL statement with DataFrames exposed as views, in its own database.

    ``ddl`` statements (e.g. CREATE TABLE IF NOT EXISTS) run first.  Spark
    parses the script, so a malformed one (such as an unclosed comment)
    raises before anything is written.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        for statement in ddl:
            spark.sql(statement)
        spark.sql(script)
    finally:
        spark.catalog.setCurrentDatabase(previous)


def wide_table_sql_job(spark: SparkSession, tables_dir: str, script: str = CITY_SUMMARY_SCRIPT) -> DataFrame:
    """Expose the cells as view ``users``, run the stored INSERT ... SELECT, return city_summary."""
    database = f"wide_{uuid.uuid4().hex[:10]}"
    users = row_view(read_table(spark, tables_dir, "wide_cells"), USER_COLUMNS)
    run_sql_job(
        spark, script, {"users": users}, database, work_path(spark, database),
        ddl=("CREATE TABLE IF NOT EXISTS city_summary (city STRING, users BIGINT) USING parquet",),
    )
    return spark.table(f"`{database}`.city_summary")
