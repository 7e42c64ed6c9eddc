"""How visitors use the site over time: length of visits, returning hosts, and
hours with unusual traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.timefmt import day_text, epoch_seconds
from civitas.operators.intervals import open_per_minute
from civitas.operators.quantiles import exact_quantiles
from civitas.plans.weblog_activity import HOST_SESSIONS_SQL, log_host_sessions
from civitas.plans.weblog_ingest import STRICT_REQUESTS_SQL, strict_requests
from civitas.session import run_folder
from civitas.sources.files import stage

SESSION_PERCENTS = (10, 25, 50, 75, 90, 95, 99, 100)
# Sketches of 2**14 counters: a relative standard error of 0.8 %.
SKETCH_BITS = 14


def log_session_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quantiles of the visits' durations and numbers of requests."""
    duration = epoch_seconds("session_end") - epoch_seconds("session_start")
    visits = log_host_sessions(spark, tables_dir).select(duration.alias("duration_seconds"), "requests")
    return exact_quantiles(visits, ["duration_seconds", "requests"], SESSION_PERCENTS)


def log_host_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the hosts first seen on a day, how many sent requests so many days later."""
    days = (strict_requests(spark, tables_dir).filter(F.col("timestamp").isNotNull())
            .select("host", F.col("timestamp").cast("date").alias("date")).distinct())
    first = days.withColumn("first", F.min("date").over(Window.partitionBy("host")))
    return (first.groupBy(F.col("first").cast("string").alias("first_date"),
                          F.date_diff("date", "first").alias("days_later"))
            .agg(F.count(F.lit(1)).alias("hosts")))


def log_traffic_vs_usual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's requests beside the median of that hour of the day.

    Hours without requests count too, from the first hour of the log to the last.
    """
    hour = F.floor(epoch_seconds("timestamp") / 3600)
    counts = (strict_requests(spark, tables_dir).filter(F.col("timestamp").isNotNull())
              .groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("n")))
    span = counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    days = span.select("*", F.explode(F.expr("sequence(floor(first / 24), floor(last / 24))")).alias("day"))
    hours = (days.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("of_day"))
             .select("first", "last", "of_day", (F.col("day") * 24 + F.col("of_day")).alias("hour"))
             .filter("hour BETWEEN first AND last"))
    every = hours.join(counts, "hour", "left").select("hour", "of_day", F.coalesce("n", F.lit(0)).alias("requests"))
    usual = every.groupBy("of_day").agg(F.median("requests").alias("usual"))
    return every.join(usual, "of_day").select(
        F.expr("timestampadd(HOUR, hour, TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias("hour_start"),
        "requests", "usual", F.try_divide("requests", "usual").alias("ratio"))


def log_open_visits_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits open in each minute, and the most open at the same second."""
    return open_per_minute(log_host_sessions(spark, tables_dir), "session_start", "session_end",
                           run_folder(spark, "log_open_visits_per_minute"), touching="visits")


def daily_host_sketches(requests: DataFrame) -> DataFrame:
    """One mergeable summary (``hosts``) of the hosts of each ``date``."""
    return (requests.where(F.col("timestamp").isNotNull()).groupBy(day_text("timestamp").alias("date"))
            .agg(F.hll_sketch_agg("host", F.lit(SKETCH_BITS)).alias("hosts")))


def hosts_in_ranges(sketches: DataFrame) -> DataFrame:
    """Estimated distinct hosts from any date of ``sketches`` to any later one.

    For each first date, one running union takes in day after day, so a range
    costs one merge, however long it is.
    """
    until_then = Window.orderBy("date")  # over one row per day
    starts = sketches.select("date", "hosts", F.collect_list("date").over(until_then).alias("firsts")).select(
        "date", "hosts", F.explode("firsts").alias("first_date"))
    union = F.hll_union_agg("hosts").over(Window.partitionBy("first_date").orderBy("date"))
    return starts.select("first_date", F.col("date").alias("last_date"), F.hll_sketch_estimate(union).alias("hosts_approx"))


def log_hosts_any_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct hosts of every range of days, from stored daily summaries."""
    return hosts_in_ranges(stage(daily_host_sketches(strict_requests(spark, tables_dir)),
                                 run_folder(spark, "log_hosts_any_date_range") + "/days"))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL over the raw tables, used by the tests.

SESSION_LENGTH_QUANTILES_SQL = f"""
WITH s AS (SELECT date_diff('second', session_start, session_end) AS d, requests AS r FROM ({HOST_SESSIONS_SQL}) h),
ranked AS (SELECT list(d ORDER BY d) AS ds, list(r ORDER BY r) AS rs, count(*) AS n FROM s)
SELECT p AS percent, ds[(p * n + 99) // 100] AS duration_seconds, rs[(p * n + 99) // 100] AS requests
FROM ranked, (SELECT unnest({list(SESSION_PERCENTS)}) AS p) WHERE n > 0
"""

HOST_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT host, CAST(timestamp AS DATE) AS day FROM ({STRICT_REQUESTS_SQL}) r WHERE timestamp IS NOT NULL),
f AS (SELECT host, min(day) AS first FROM d GROUP BY host)
SELECT CAST(first AS VARCHAR) AS first_date, CAST(day - first AS INTEGER) AS days_later, count(*) AS hosts
FROM d JOIN f USING (host) GROUP BY ALL
"""

TRAFFIC_VS_USUAL_SQL = f"""
WITH c AS (SELECT date_trunc('hour', timestamp) AS h, count(*) AS n FROM ({STRICT_REQUESTS_SQL}) r
           WHERE timestamp IS NOT NULL GROUP BY 1),
every AS (SELECT s.h, coalesce(n, 0) AS n
          FROM (SELECT unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM c) s LEFT JOIN c USING (h))
SELECT h AS hour_start, n AS requests, u AS usual, n / nullif(u, 0) AS ratio
FROM (SELECT h, n, median(n) OVER (PARTITION BY hour(h)) AS u FROM every) e
"""

# Every second of every visit, one by one.
OPEN_VISITS_PER_MINUTE_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS visit, session_start, session_end FROM ({HOST_SESSIONS_SQL}) h),
seconds AS (SELECT visit, unnest(generate_series(session_start, session_end, INTERVAL 1 SECOND)) AS t FROM s),
levels AS (SELECT t, count(*) AS n FROM seconds GROUP BY t),
visits AS (SELECT date_trunc('minute', t) AS m, count(DISTINCT visit) AS visits FROM seconds GROUP BY 1)
SELECT m AS minute_start, visits, max(n) AS peak FROM visits JOIN levels ON date_trunc('minute', t) = m GROUP BY ALL
"""
