"""Traffic reports over the strictly parsed access log.

Every report is a grouped count or sum over the request table.  Failed lines
stay in and form their own ``''``, ``'Unknown'`` or NULL group.  Ranked
reports order by the measure, largest first, and break ties on the key
ascending with NULL last, so a cut never depends on task timing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.timefmt import day_text, hour_of
from civitas.operators.reports import count_by, rank_desc, top_k_per_group
from civitas.plans.weblog_ingest import STRICT_REQUESTS_BY_DAY_SQL, STRICT_REQUESTS_SQL, strict_requests

NOT_FOUND = 404


def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("date", day_text("timestamp"))


# --- report builders over any request table ---------------------------------

def protocol_counts(requests: DataFrame) -> DataFrame:
    return count_by(requests, "protocol")


def status_counts(requests: DataFrame, n: int | None = None) -> DataFrame:
    return rank_desc(count_by(requests, "status"), "count", "status", n)


def method_counts(requests: DataFrame, n: int | None = None) -> DataFrame:
    return rank_desc(count_by(requests, "method"), "count", "method", n)


def top_resources_by_bytes(requests: DataFrame, n: int | None = 1) -> DataFrame:
    totals = requests.groupBy("resource").agg(F.sum("size").alias("totalSize"))
    return rank_desc(totals, "totalSize", "resource", n)


def top_resources_by_hits(requests: DataFrame, n: int | None = 1) -> DataFrame:
    return rank_desc(count_by(requests, "resource"), "count", "resource", n)


def busiest_days(requests: DataFrame, n: int | None = 10) -> DataFrame:
    return rank_desc(count_by(with_day(requests), "date"), "count", "date", n)


def top_hosts(requests: DataFrame, n: int | None = 20) -> DataFrame:
    return rank_desc(count_by(requests, "host"), "count", "host", n)


def busiest_hours(requests: DataFrame, n: int | None = 10) -> DataFrame:
    hours = requests.withColumn("hour", hour_of("timestamp"))
    return rank_desc(count_by(hours, "hour"), "count", "hour", n)


def errors_by(requests: DataFrame, key: str, status: int = NOT_FOUND, n: int | None = None) -> DataFrame:
    """Rows with ``status`` per ``key``, most first.  NULL status never matches."""
    hits = requests.filter(F.col("status") == status)
    if key == "date":
        hits = with_day(hits)
    return rank_desc(count_by(hits, key, out="errors"), "errors", key, n)


def errors_per_day(requests: DataFrame, status: int = NOT_FOUND, n: int | None = None) -> DataFrame:
    return errors_by(requests, "date", status, n)


# --- the named jobs -----------------------------------------------------------

def log_protocol_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per web protocol (HTTP/V1.0 already recoded to HTTP/1.0)."""
    return protocol_counts(strict_requests(spark, tables_dir))


def log_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTTP status codes, most frequent first."""
    return status_counts(strict_requests(spark, tables_dir))


def log_method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request methods, exact text, most frequent first."""
    return method_counts(strict_requests(spark, tables_dir))


def log_top_resource_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resource that sent the most bytes; all-NULL sizes rank last."""
    return top_resources_by_bytes(strict_requests(spark, tables_dir), 1)


def log_top_resource_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most requested resource."""
    return top_resources_by_hits(strict_requests(spark, tables_dir), 1)


def log_busiest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten days with the most requests."""
    return busiest_days(strict_requests(spark, tables_dir), 10)


def log_top_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty hosts that sent the most requests."""
    return top_hosts(strict_requests(spark, tables_dir), 20)


def log_busiest_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hours of the day with the most requests, all days pooled."""
    return busiest_hours(strict_requests(spark, tables_dir), 10)


def log_404_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'Not found' responses per day, worst day first."""
    return errors_per_day(strict_requests(spark, tables_dir))


def log_404_top_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resources ranked by how often they answered 404."""
    return errors_by(strict_requests(spark, tables_dir), "resource")


def log_404_top_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts ranked by how many 404 responses they received."""
    return errors_by(strict_requests(spark, tables_dir), "host")


def log_bytes_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes sent per day (NULL day included)."""
    return (with_day(strict_requests(spark, tables_dir)).groupBy("date")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("size").alias("bytes")))


def log_requests_by_day_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests for every (day, hour) pair, for traffic curves."""
    req = with_day(strict_requests(spark, tables_dir)).withColumn("hour", hour_of("timestamp"))
    return count_by(req, ["date", "hour"], out="requests")


def log_status_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses per day and status code."""
    return count_by(with_day(strict_requests(spark, tables_dir)), ["date", "status"], out="requests")


def log_distinct_hosts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and exact distinct client hosts per day."""
    return (with_day(strict_requests(spark, tables_dir)).groupBy("date")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("host").alias("hosts")))


# Status classes reported per day: (column, lowest status, highest status).
STATUS_CLASSES = (("share_2xx", 200, 299), ("share_3xx", 300, 399),
                  ("share_4xx", 400, 499), ("share_5xx", 500, 599))


def log_status_class_shares_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the fraction of responses in each status class."""
    req = with_day(strict_requests(spark, tables_dir)).filter(F.col("date").isNotNull())
    n = F.count(F.lit(1))
    shares = [(F.sum(F.when(F.col("status").between(lo, hi), 1).otherwise(0)) / n).alias(name)
              for name, lo, hi in STATUS_CLASSES]
    return req.groupBy("date").agg(n.alias("requests"), *shares)


def log_top_resources_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's five most requested resources, ranked 1 to 5."""
    req = with_day(strict_requests(spark, tables_dir)).filter(F.col("date").isNotNull())
    counts = count_by(req, ["date", "resource"], out="requests")
    top = top_k_per_group(counts, "date", "requests", "resource", 5)
    return top.select("date", F.col("rank").cast("int").alias("rank"), "resource", "requests")


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL over the raw tables, used by the tests.

_R = f"({STRICT_REQUESTS_SQL}) r"
_RD = f"({STRICT_REQUESTS_BY_DAY_SQL}) r"

PROTOCOL_COUNTS_SQL = f"SELECT protocol, count(*) AS count FROM {_R} GROUP BY protocol"
STATUS_COUNTS_SQL = (f"SELECT status, count(*) AS count FROM {_R} GROUP BY status "
                     "ORDER BY count DESC, status ASC NULLS LAST")
METHOD_COUNTS_SQL = (f"SELECT method, count(*) AS count FROM {_R} GROUP BY method "
                     "ORDER BY count DESC, method ASC NULLS LAST")
TOP_RESOURCE_BYTES_SQL = (f"SELECT resource, CAST(sum(size) AS BIGINT) AS totalSize FROM {_R} "
                          "GROUP BY resource ORDER BY totalSize DESC NULLS LAST, resource ASC NULLS LAST LIMIT 1")
TOP_RESOURCE_HITS_SQL = (f"SELECT resource, count(*) AS count FROM {_R} GROUP BY resource "
                         "ORDER BY count DESC, resource ASC NULLS LAST LIMIT 1")
BUSIEST_DAYS_SQL = (f"SELECT date, count(*) AS count FROM {_RD} GROUP BY date "
                    "ORDER BY count DESC, date ASC NULLS LAST LIMIT 10")
TOP_HOSTS_SQL = (f"SELECT host, count(*) AS count FROM {_R} GROUP BY host "
                 "ORDER BY count DESC, host ASC NULLS LAST LIMIT 20")
BUSIEST_HOURS_SQL = (f"SELECT CAST(hour(timestamp) AS INTEGER) AS hour, count(*) AS count FROM {_R} "
                     "GROUP BY 1 ORDER BY count DESC, hour ASC NULLS LAST LIMIT 10")
NOT_FOUND_PER_DAY_SQL = (f"SELECT date, count(*) AS errors FROM {_RD} WHERE status = 404 GROUP BY date "
                         "ORDER BY errors DESC, date ASC NULLS LAST")
NOT_FOUND_TOP_RESOURCES_SQL = (f"SELECT resource, count(*) AS errors FROM {_R} WHERE status = 404 "
                               "GROUP BY resource ORDER BY errors DESC, resource ASC NULLS LAST")
NOT_FOUND_TOP_HOSTS_SQL = (f"SELECT host, count(*) AS errors FROM {_R} WHERE status = 404 "
                           "GROUP BY host ORDER BY errors DESC, host ASC NULLS LAST")
BYTES_PER_DAY_SQL = (f"SELECT date, count(*) AS requests, CAST(sum(size) AS BIGINT) AS bytes FROM {_RD} "
                     "GROUP BY date")
REQUESTS_BY_DAY_HOUR_SQL = (f"SELECT date, CAST(hour(timestamp) AS INTEGER) AS hour, count(*) AS requests "
                            f"FROM {_RD} GROUP BY 1, 2")
STATUS_BY_DAY_SQL = f"SELECT date, status, count(*) AS requests FROM {_RD} GROUP BY date, status"
DISTINCT_HOSTS_PER_DAY_SQL = (f"SELECT date, count(*) AS requests, count(DISTINCT host) AS hosts FROM {_RD} "
                              "GROUP BY date")
STATUS_CLASS_SHARES_PER_DAY_SQL = f"""
SELECT date, count(*) AS requests,
  sum(CASE WHEN status BETWEEN 200 AND 299 THEN 1 ELSE 0 END) / count(*) AS share_2xx,
  sum(CASE WHEN status BETWEEN 300 AND 399 THEN 1 ELSE 0 END) / count(*) AS share_3xx,
  sum(CASE WHEN status BETWEEN 400 AND 499 THEN 1 ELSE 0 END) / count(*) AS share_4xx,
  sum(CASE WHEN status BETWEEN 500 AND 599 THEN 1 ELSE 0 END) / count(*) AS share_5xx
FROM {_RD} WHERE date IS NOT NULL GROUP BY date
"""
TOP_RESOURCES_PER_DAY_SQL = f"""
SELECT date, CAST(rank AS INTEGER) AS rank, resource, requests FROM (
  SELECT date, resource, requests,
         row_number() OVER (PARTITION BY date ORDER BY requests DESC, resource ASC) AS rank
  FROM (SELECT date, resource, count(*) AS requests FROM {_RD} WHERE date IS NOT NULL
        GROUP BY date, resource) c) t
WHERE rank <= 5
"""


# ---------------------------------------------------------------------------
# Further traffic views.

def log_resource_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resources requested under more than one letter case (``/Index.html``
    and ``/index.html``), with their spellings and requests, for cleaning
    URL reports.  Spellings are counted first, so only distinct spellings
    are gathered per lower-cased resource."""
    req = strict_requests(spark, tables_dir).filter(F.col("protocol") != "Unknown")
    spellings = count_by(req, "resource", out="__n").withColumn("folded", F.lower("resource"))
    grouped = spellings.groupBy("folded").agg(
        F.count(F.lit(1)).alias("n_spellings"), F.sum("__n").alias("requests"),
        F.array_sort(F.collect_list("resource")).alias("spellings"))
    return grouped.filter(F.col("n_spellings") >= 2)


def log_error_rates_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wall-clock hour of day (all days pooled): requests and the share
    answered with a client (4xx) or server (5xx) error."""
    req = strict_requests(spark, tables_dir).withColumn("hour", hour_of("timestamp"))
    req = req.filter(F.col("hour").isNotNull())
    n = F.count(F.lit(1))
    return req.groupBy("hour").agg(
        n.alias("requests"),
        (F.sum(F.when(F.col("status").between(400, 499), 1).otherwise(0)) / n).alias("client_error_share"),
        (F.sum(F.when(F.col("status").between(500, 599), 1).otherwise(0)) / n).alias("server_error_share"))


RESOURCE_SPELLINGS_SQL = f"""
SELECT lower(resource) AS folded, count(*) AS n_spellings, CAST(sum(n) AS BIGINT) AS requests,
       list_sort(list(resource)) AS spellings
FROM (SELECT resource, count(*) AS n FROM {_R} WHERE protocol <> 'Unknown' GROUP BY resource) s
GROUP BY lower(resource) HAVING count(*) >= 2
"""

ERROR_RATES_BY_HOUR_SQL = f"""
SELECT CAST(hour(timestamp) AS INTEGER) AS hour, count(*) AS requests,
  sum(CASE WHEN status BETWEEN 400 AND 499 THEN 1 ELSE 0 END) / count(*) AS client_error_share,
  sum(CASE WHEN status BETWEEN 500 AND 599 THEN 1 ELSE 0 END) / count(*) AS server_error_share
FROM {_R} WHERE timestamp IS NOT NULL GROUP BY 1
"""
