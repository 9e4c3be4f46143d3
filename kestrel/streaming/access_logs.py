"""Watch the access log as it arrives: requests, server errors and slowest answers per web server and minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.timezones import floor_instant
from kestrel.plans.access_logs import ACCESS_LOG_TABLE_SQL, parsed_requests
from kestrel.session import work_path
from kestrel.sources.tables import stream_table
from kestrel.streaming.runner import add_up_batches, start_stream, summary_totals, summary_writer

KEYS = ("minute", "server")
_MICROS_PER_MINUTE = 60_000_000


def errors_per_minute(lines: DataFrame) -> DataFrame:
    """Requests, answers with a status of 500 to 599 and the slowest answer per UTC minute and server.

    The server is the second folder of the line's file, null for a file that lies less deep.
    """
    folders = F.split("file_name", "/", -1)
    server = F.when(F.size(folders) > 2, F.get(folders, F.lit(1)))
    valid = parsed_requests(lines).where("record is not null")
    return valid.groupBy(floor_instant("record.requested_at", _MICROS_PER_MINUTE).alias("minute"), server.alias("server")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("record.status").between(500, 599)).alias("errors"),
        F.max("record.seconds").alias("slowest"),
    )


def watch_errors(lines: DataFrame, base: str, every: str = "5 seconds") -> StreamingQuery:
    """Keep the figures under ``base`` up to date until the returned query is stopped; started again, it goes on."""
    return start_stream(lines, summary_writer(errors_per_minute, base), f"{base}/checkpoint", "append", every=every)


def watched_errors(spark: SparkSession, base: str) -> DataFrame:
    """The figures that :func:`watch_errors` has gathered so far."""
    return summary_totals(spark, base, KEYS, largest=["slowest"])


def live_error_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitor's figures after one run over everything that has arrived."""
    lines = stream_table(spark, tables_dir, "access_lines")
    return add_up_batches(lines, errors_per_minute, KEYS, work_path(spark, "error-monitor"), largest=["slowest"])


LIVE_ERROR_MONITOR_SQL = f"""
SELECT date_trunc('minute', requested_at) AS minute,
       CASE WHEN len(string_split(file_name, '/')) > 2 THEN string_split(file_name, '/')[2] END AS server,
       count(*) AS requests, count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors, max(seconds) AS slowest
FROM ({ACCESS_LOG_TABLE_SQL}) JOIN access_lines USING (line_id) GROUP BY 1, 2
"""
