"""Per-host, per-file and approximate views of the access log, and the
combined traffic-report job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.operators.dedup import first_occurrence
from civitas.operators.lateness import late_rows
from civitas.operators.logparse import UNKNOWN
from civitas.operators.reports import ranking
from civitas.operators.sessions import sessionize
from civitas.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from civitas.plans import weblog_reports as reports
from civitas.plans.weblog_ingest import (ACCESS_LINES, STRICT_REQUESTS_BY_DAY_SQL, STRICT_REQUESTS_SQL,
                                         ingest_strict, strict_requests)
from civitas.session import run_folder
from civitas.sources.tables import read_table

SESSION_GAP_SECONDS = 30 * 60
# percentile_approx accuracy: rank error at most n / 1000, ten times inside
# the one-percent tolerance of the size report.
QUANTILE_ACCURACY = 1000


def log_host_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host's visits: runs of requests with no silence over 30 minutes."""
    return sessionize(strict_requests(spark, tables_dir), "host", "timestamp", SESSION_GAP_SECONDS)


def log_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose time is behind the latest time seen earlier in their file."""
    return late_rows(strict_requests(spark, tables_dir), "log_file", "line_no", "timestamp",
                     stage_dir=run_folder(spark, "log_late_lines"))


def log_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw log file: lines, strict-grammar failures, and time range."""
    req = strict_requests(spark, tables_dir)
    return req.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("protocol") == UNKNOWN, 1).otherwise(0)).cast("bigint").alias("failed"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))


def log_lines_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct raw line, located at its first copy, with copies."""
    lines = read_table(spark, tables_dir, ACCESS_LINES)
    return first_occurrence(lines, "value", ["log_file", "line_no"], copies="copies")


def log_distinct_hosts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and estimated distinct hosts per day (HyperLogLog++, 1% rsd)."""
    req = reports.with_day(strict_requests(spark, tables_dir))
    return req.groupBy("date").agg(F.count(F.lit(1)).alias("requests"),
                                   approx_distinct("host", 0.01).alias("hosts_approx"))


def log_size_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, estimated median and 95th percentile of successful response sizes."""
    req = (reports.with_day(strict_requests(spark, tables_dir))
           .filter((F.col("status") == 200) & F.col("size").isNotNull() & F.col("date").isNotNull()))
    q = approx_quantiles("size", [0.5, 0.95], QUANTILE_ACCURACY)
    agg = req.groupBy("date").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select("date", "n", F.col("__q")[0].alias("p50_size"), F.col("__q")[1].alias("p95_size"))


def log_heavy_hitter_hosts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts sending at least 1% of all requests, with estimated counts, in one pass."""
    return heavy_hitters(strict_requests(spark, tables_dir), "host", support=0.01, epsilon=0.0005)


# The nine questions of the traffic-report job: (report, builder, key column, measure).
TRAFFIC_REPORTS = (
    ("protocols", reports.protocol_counts, "protocol", "count"),
    ("statuses", reports.status_counts, "status", "count"),
    ("methods", reports.method_counts, "method", "count"),
    ("top_resource_by_bytes", lambda r: reports.top_resources_by_bytes(r, 1), "resource", "totalSize"),
    ("top_resource_by_hits", lambda r: reports.top_resources_by_hits(r, 1), "resource", "count"),
    ("busiest_days", lambda r: reports.busiest_days(r, 10), "date", "count"),
    ("top_hosts", lambda r: reports.top_hosts(r, 20), "host", "count"),
    ("busiest_hours", lambda r: reports.busiest_hours(r, 10), "hour", "count"),
    ("not_found_per_day", reports.errors_per_day, "date", "errors"),
)


def traffic_reports(requests: DataFrame) -> DataFrame:
    """The nine traffic reports as one long table: ``report, rank, key, value``.

    ``rank`` follows each report's own order (measure descending, key
    ascending on the key's own type, NULL last); the protocol report, which
    has no order of its own, is ranked the same way.  Every report is a
    small aggregate, so numbering its rows in one window partition is cheap.
    """
    parts = []
    for name, build, key, measure in TRAFFIC_REPORTS:
        rep = build(requests).withColumn("report", F.lit(name))
        order = Window.partitionBy("report").orderBy(*ranking([measure], [key]))
        parts.append(rep.select("report", F.row_number().over(order).cast("int").alias("rank"),
                                F.col(key).cast("string").alias("key"),
                                F.col(measure).cast("bigint").alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weblog_traffic_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the log once into a stored table, then answer the nine traffic
    questions from it: protocols, statuses, methods, top resource by bytes
    and by hits, busiest days and hours, top hosts, 404s per day."""
    requests = ingest_strict(spark, tables_dir, run_folder(spark, "weblog_traffic_reports") + "/requests")
    return traffic_reports(requests)


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL over the raw tables, used by the tests.

_R = f"({STRICT_REQUESTS_SQL}) r"
_RD = f"({STRICT_REQUESTS_BY_DAY_SQL}) r"

FILE_SUMMARY_SQL = f"""
SELECT log_file, count(*) AS lines,
  CAST(sum(CASE WHEN protocol = 'Unknown' THEN 1 ELSE 0 END) AS BIGINT) AS failed,
  min(timestamp) AS first_time, max(timestamp) AS last_time
FROM {_R} GROUP BY log_file
"""

LINES_DEDUP_SQL = """
SELECT value, arg_min(log_file, (log_file, line_no)) AS log_file,
       arg_min(line_no, (log_file, line_no)) AS line_no, count(*) AS copies
FROM access_lines GROUP BY value
"""

LATE_LINES_SQL = f"""
SELECT log_file, line_no, timestamp, CAST(date_diff('second', timestamp, clock) AS BIGINT) AS behind_seconds
FROM (SELECT log_file, line_no, timestamp,
             max(timestamp) OVER (PARTITION BY log_file ORDER BY line_no
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
      FROM {_R}) t
WHERE timestamp < clock
"""

HOST_SESSIONS_SQL = f"""
SELECT host, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS requests
FROM (SELECT host, timestamp,
             sum(CASE WHEN prev IS NULL OR date_diff('second', prev, timestamp) > 1800 THEN 1 ELSE 0 END)
               OVER (PARTITION BY host ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM (SELECT host, timestamp, lag(timestamp) OVER (PARTITION BY host ORDER BY timestamp) AS prev
            FROM {_R} WHERE timestamp IS NOT NULL) a) b
GROUP BY host, sid
"""
