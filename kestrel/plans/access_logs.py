"""Web access-log jobs: request counts, daily rankings, clients, latencies and time zones.

The access log is the largest table, so every job here is one scan that
parses fields with JVM-side string functions (no Python), then aggregates
with map-side partial aggregation.  The hot client address (a tenth of all
requests) and the Zipf-distributed hot paths therefore cost one partial row
per task, not a skewed shuffle.  The approximate jobs use Spark's mergeable
sketches (HyperLogLog++ and the Greenwald-Khanna percentile digest), whose
size per group is bounded whatever the group's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.access_log import (
    client_key,
    is_rejected_request,
    log_day,
    log_instant,
    log_record,
    request_text,
    response_seconds,
    status_code,
)
from kestrel.functions.timezones import utc_wall_clock
from kestrel.operators.ranking import top_k, top_k_per_group
from kestrel.operators.sessions import session_blocks, session_summary, with_time_block
from kestrel.sources.tables import read_table


def _access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_lines")


def count_requests(lines: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Hits per request text; ``observation`` gets ``rejected`` (method but no 'HTTP') from the same pass."""
    if observation is not None:
        lines = lines.observe(observation, F.count_if(is_rejected_request("line")).alias("rejected"))
    requests = lines.select(request_text("line").alias("request")).filter(F.col("request").isNotNull())
    return requests.groupBy("request").agg(F.count(F.lit(1)).alias("n"))


def request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per request (method and path) over the whole access log."""
    return count_requests(_access_lines(spark, tables_dir))


# Request text as the log jobs define it, in DuckDB: from the first GET (else POST) to the next HTTP.
_REQUEST_SQL = """
r0 AS (
  SELECT *, CASE WHEN instr(line, 'GET') > 0 THEN instr(line, 'GET') ELSE instr(line, 'POST') END AS st
  FROM access_lines),
r1 AS (SELECT *, substr(line, st) AS rest FROM r0 WHERE st > 0),
r AS (SELECT *, trim(substr(rest, 1, instr(rest, 'HTTP') - 1)) AS request FROM r1 WHERE instr(rest, 'HTTP') > 0)
"""

_DAY_SQL = r"""
dd AS (
  SELECT *, TRY_CAST(try_strptime(regexp_extract(line,
      '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}):([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4})\]', 1), '%d/%b/%Y') AS DATE) AS day
  FROM r)
"""

REQUEST_COUNTS_SQL = "WITH " + _REQUEST_SQL + "SELECT request, count(*) AS n FROM r GROUP BY request"


def frequent_first_fields(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent first fields of non-empty trimmed lines, numbered 1..k."""
    keys = lines.filter(F.trim("line") != "").select(client_key("line").alias("key"))
    counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.desc("n"), F.asc("key")], k).select("position", "key", "n")


def top_frequent_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent client addresses of the access log."""
    return frequent_first_fields(_access_lines(spark, tables_dir))


TOP_FREQUENT_CLIENTS_SQL = """
WITH c AS (SELECT split_part(trim(line), ' ', 1) AS key, count(*) AS n FROM access_lines WHERE trim(line) <> '' GROUP BY 1)
SELECT row_number() OVER (ORDER BY n DESC, key) AS position, key, n FROM c ORDER BY n DESC, key LIMIT 10
"""


def top_requests_per_day(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per local day of the log: the k most requested texts, ranked by hits then text."""
    parsed = lines.select(log_day("line").alias("day"), request_text("line").alias("request"))
    counts = (
        parsed.filter(F.col("day").isNotNull() & F.col("request").isNotNull())
        .groupBy("day", "request")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = top_k_per_group(counts, ["day"], [F.desc("n"), F.asc("request")], k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "request", "n")


def daily_top_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested pages of each day."""
    return top_requests_per_day(_access_lines(spark, tables_dir))


DAILY_TOP_REQUESTS_SQL = "WITH " + _REQUEST_SQL + "," + _DAY_SQL + """
, c AS (SELECT day, request, count(*) AS n FROM dd WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, request) AS INTEGER) AS rank, request, n
FROM c QUALIFY rank <= 10
"""


def distinct_clients_per_day(lines: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct client addresses per local day (1% standard error)."""
    parsed = lines.select(log_day("line").alias("day"), client_key("line").alias("client"))
    return (
        parsed.filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.approx_count_distinct("client", relative_sd).cast("bigint").alias("clients_est"))
    )


def distinct_clients_per_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct clients per day of the access log."""
    return distinct_clients_per_day(_access_lines(spark, tables_dir))


def latency_percentiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact hit count and approximate p50/p95/p99 of response seconds per request.

    ``percentile_approx`` keeps a bounded digest per group (rank error at most
    1/accuracy of the group's size) and merges digests map-side.
    """
    parsed = lines.select(request_text("line").alias("request"), response_seconds("line").alias("seconds"))
    valid = parsed.filter(F.col("request").isNotNull() & F.col("seconds").isNotNull())
    q = F.percentile_approx("seconds", [0.5, 0.95, 0.99], accuracy)
    return valid.groupBy("request").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "request", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99")
    )


def request_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of response seconds per request."""
    return latency_percentiles(_access_lines(spark, tables_dir))


def localized_times(lines: DataFrame, zones: dict[str, str] | None = None) -> DataFrame:
    """Each line's logged time as UTC and as wall clocks of other zones (timestamp_ntz).

    The written time and its numeric offset give the instant; zones apply
    their own rules, daylight saving included.
    """
    zones = zones or {"shanghai_time": "Asia/Shanghai", "new_york_time": "America/New_York"}
    utc = utc_wall_clock(log_instant("line"))
    timed = lines.select("line_id", utc.alias("utc_time")).filter(F.col("utc_time").isNotNull())
    return timed.select(
        "line_id", "utc_time",
        *[F.convert_timezone(F.lit("UTC"), F.lit(z), F.col("utc_time")).alias(name) for name, z in zones.items()],
    )


def localize_access_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-log times as UTC, Shanghai and New York wall clocks."""
    return localized_times(_access_lines(spark, tables_dir))


LOCALIZE_ACCESS_TIMES_SQL = r"""
WITH m AS (
  SELECT line_id, regexp_extract(line, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}):([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4})\]',
                                 ['d', 't', 'o']) AS g FROM access_lines),
p AS (
  SELECT line_id, try_strptime(g.d || ' ' || g.t, '%d/%b/%Y %H:%M:%S') AS local_ts, g.o AS o FROM m WHERE g.d <> ''),
u AS (
  SELECT line_id, local_ts - to_minutes(CAST((CASE WHEN substr(o, 1, 1) = '-' THEN -1 ELSE 1 END)
         * (CAST(substr(o, 2, 2) AS INTEGER) * 60 + CAST(substr(o, 4, 2) AS INTEGER)) AS BIGINT)) AS utc_time
  FROM p WHERE local_ts IS NOT NULL)
SELECT line_id, utc_time,
       timezone('Asia/Shanghai', timezone('UTC', utc_time)) AS shanghai_time,
       timezone('America/New_York', timezone('UTC', utc_time)) AS new_york_time
FROM u
"""

# Exact values that the approximate jobs are checked against.
EXACT_DISTINCT_CLIENTS_SQL = r"""
WITH d AS (
  SELECT TRY_CAST(try_strptime(regexp_extract(line,
      '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}):([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4})\]', 1), '%d/%b/%Y') AS DATE) AS day,
      split_part(trim(line), ' ', 1) AS client
  FROM access_lines)
SELECT day, count(DISTINCT client) AS clients FROM d WHERE day IS NOT NULL GROUP BY day
"""


def status_classes_per_day(lines: DataFrame) -> DataFrame:
    """Requests per local day and status class ('2xx' ... '5xx') of the log; lines without either are left out."""
    parsed = lines.select(log_day("line").alias("day"), status_code("line").alias("status"))
    classes = parsed.filter(F.col("day").isNotNull() & F.col("status").isNotNull()).select(
        "day", F.concat((F.col("status") / 100).cast("int").cast("string"), F.lit("xx")).alias("status_class")
    )
    return classes.groupBy("day", "status_class").agg(F.count(F.lit(1)).alias("n"))


def request_status_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic report: requests per day and HTTP status class."""
    return status_classes_per_day(_access_lines(spark, tables_dir))


REQUEST_STATUS_PER_DAY_SQL = r"""
WITH p AS (
  SELECT TRY_CAST(try_strptime(regexp_extract(line,
           '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}):([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4})\]', 1), '%d/%b/%Y') AS DATE) AS day,
         regexp_extract(line, '"\s+([0-9]{3})\s', 1) AS code
  FROM access_lines)
SELECT day, CAST(CAST(code AS INTEGER) // 100 AS VARCHAR) || 'xx' AS status_class, count(*) AS n
FROM p WHERE day IS NOT NULL AND code <> '' GROUP BY 1, 2
"""


def _session_events(lines: DataFrame) -> DataFrame:
    return lines.filter(F.trim("line") != "").select(
        "line_id", client_key("line").alias("client"), log_instant("line").alias("ts"),
        request_text("line").alias("request"),
    ).filter(F.col("ts").isNotNull())


def client_sessions_from_lines(lines: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Browsing sessions per client: a new session after ``gap_seconds`` without a request.

    Events are lines with a client and a logged time.  The events of a client making a
    tenth of all requests are combined map-side (see :mod:`kestrel.operators.sessions`).
    """
    return session_summary(_session_events(lines).select("client", "ts"), "client", "ts", gap_seconds)


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-client browsing sessions of the access log (30 idle minutes end a session)."""
    return client_sessions_from_lines(_access_lines(spark, tables_dir))


CLIENT_SESSIONS_SQL = r"""
WITH e AS (
  SELECT line_id, split_part(trim(line), ' ', 1) AS client,
         try_strptime(regexp_extract(line, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1),
                      '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM access_lines WHERE trim(line) <> ''),
f AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
  FROM e WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY client ORDER BY ts, line_id)),
g AS (SELECT *, sum(s) OVER (PARTITION BY client ORDER BY ts, line_id ROWS UNBOUNDED PRECEDING) AS session_no FROM f)
SELECT client, session_no::BIGINT AS session_no, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds
FROM g GROUP BY client, session_no
"""


def session_pages_from_lines(lines: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per client session: distinct requested pages, and the first and last page requested.

    Lines without a request still belong to their session (they can start
    or extend it) but name no page.  Each page is first reduced to its earliest and
    latest request per client and stretch of time; sessions are put together from those.
    """
    events = with_time_block(_session_events(lines), "ts", gap_seconds)
    blocks = session_blocks(events, "client", "ts", gap_seconds).select("client", "block", "session_no")
    order = F.struct("ts", "line_id")
    requested = events.groupBy("client", "block", "request").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    named = F.col("request").isNotNull()
    return requested.join(blocks, ["client", "block"]).groupBy("client", "session_no").agg(
        F.count_distinct("request").alias("pages"),
        F.min_by("request", F.when(named, F.col("first"))).alias("entry_page"),
        F.max_by("request", F.when(named, F.col("last"))).alias("exit_page"),
    )


def session_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pages and entry/exit page of every client session of the access log."""
    return session_pages_from_lines(_access_lines(spark, tables_dir))


SESSION_PAGES_SQL = r"""
WITH e AS (
  SELECT line_id, line, split_part(trim(line), ' ', 1) AS client,
         CASE WHEN instr(line, 'GET') > 0 THEN instr(line, 'GET') ELSE instr(line, 'POST') END AS st,
         try_strptime(regexp_extract(line, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1),
                      '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM access_lines WHERE trim(line) <> ''),
f AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
  FROM e WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY client ORDER BY ts, line_id)),
g AS (SELECT *, sum(s) OVER (PARTITION BY client ORDER BY ts, line_id ROWS UNBOUNDED PRECEDING) AS session_no FROM f),
h AS (
  SELECT *, CASE WHEN st > 0 AND instr(substr(line, st), 'HTTP') > 0
                 THEN trim(substr(substr(line, st), 1, instr(substr(line, st), 'HTTP') - 1)) END AS request
  FROM g)
SELECT client, session_no::BIGINT AS session_no, count(DISTINCT request) AS pages,
       arg_min(request, (ts, line_id)) FILTER (WHERE request IS NOT NULL) AS entry_page,
       arg_max(request, (ts, line_id)) FILTER (WHERE request IS NOT NULL) AS exit_page
FROM h GROUP BY client, session_no
"""


def parsed_requests(lines: DataFrame) -> DataFrame:
    """Every column of ``lines`` and ``record``, the typed fields of a valid line or null for a rejected one."""
    return lines.withColumn("record", log_record("line"))


def typed_requests(lines: DataFrame) -> DataFrame:
    """One typed row per valid line of the log."""
    return parsed_requests(lines).where("record is not null").select("line_id", "record.*")


def store_access_log(lines: DataFrame, table: str, rejects: str) -> None:
    """Store valid lines by day under ``table`` and the others under ``rejects``, replacing both.

    Rows are gathered by day before writing, so a day gets few files; Spark splits large days over several tasks.
    """
    typed_requests(lines).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(table)
    rejected = parsed_requests(lines).where("record is null")
    rejected.select("file_name", "line_id", "line").write.mode("overwrite").parquet(rejects)


def access_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The access log as a typed table, for other jobs and for SQL users."""
    return typed_requests(_access_lines(spark, tables_dir))


ACCESS_LOG_TABLE_SQL = r"""
WITH m AS (
  SELECT line_id, regexp_extract(trim(line, ' ' || chr(65279)),
    '^([^ "]+) [^ "]+ [^ "]+ \[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9:]{8}) ([+-][0-9]{4})\] "([^ "]+) ([^ "]+) ([^ "]+)" ([0-9]+) ([0-9]+|-) ([0-9.]+)$',
    ['client', 'at', 'ahead', 'method', 'target', 'protocol', 'status', 'bytes', 'seconds']) AS f
  FROM access_lines),
t AS (SELECT *, try_strptime(f.at, '%d/%b/%Y:%H:%M:%S') AS wall FROM m WHERE f.client <> '')
SELECT line_id, CAST(wall AS DATE) AS day,
       timezone('UTC', wall - to_minutes(CAST((f.ahead[1] || '1')::INTEGER * (f.ahead[2:3]::INTEGER * 60 + f.ahead[4:5]::INTEGER) AS BIGINT))) AS requested_at,
       f.client, f.method, split_part(f.target, '?', 1) AS path,
       CASE WHEN contains(f.target, '?') THEN substr(f.target, instr(f.target, '?') + 1) END AS query, f.protocol,
       TRY_CAST(f.status AS INTEGER) AS status, TRY_CAST(f.bytes AS BIGINT) AS bytes, TRY_CAST(f.seconds AS DOUBLE) AS seconds
FROM t WHERE wall IS NOT NULL
"""
