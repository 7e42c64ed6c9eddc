"""Reports over access logs that also carry referrer and user agent: crawler
traffic, broken links, the sites that bring visitors, and a log for publication."""

from __future__ import annotations

import secrets
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions.pseudonyms import pseudonym
from civitas.functions.timefmt import day_text
from civitas.operators.logparse import parse_log_combined
from civitas.plans.weblog_ingest import STRICT_REQUESTS_SQL
from civitas.session import run_folder
from civitas.sources.files import stage
from civitas.sources.tables import read_table

# Words in the user agents of crawlers, in any letter case.
CRAWLER_PATTERN = "(?i)(?:bot|crawl|spider)"


def combined_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed request table with referrer and user agent, parsed on the fly."""
    return parse_log_combined(read_table(spark, tables_dir, "combined_lines"))


def weblog_combined_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request table with referrer and user agent, stored as Parquet."""
    return stage(combined_requests(spark, tables_dir), run_folder(spark, "weblog_combined_ingest") + "/requests")


def weblog_pseudonymous_export(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """The typed request table for publication, stored as Parquet: a pseudonym
    (``visitor``) in place of the host, and addresses without their queries.

    Pass the ``secret`` of an earlier export to give its visitors the same
    pseudonyms again.  Without one, a new secret is drawn and not kept.
    """
    bare = {name: F.substring_index(name, "?", 1) for name in ("resource", "referrer")}
    visitor = pseudonym("host", secret or secrets.token_bytes(32)).alias("visitor")
    rows = combined_requests(spark, tables_dir).withColumns(bare).select(
        "log_file", "line_no", visitor, "timestamp", "method", "resource", "protocol", "status", "size", "referrer", "user_agent")
    return stage(rows, run_folder(spark, "weblog_pseudonymous_export") + "/requests")


def log_bot_traffic_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the share of requests from crawler hosts: those that name
    themselves a crawler in more than half of all their requests.

    Requests are counted per host and day first, so the window over a host
    holds one row per day, however busy the host.
    """
    marked = F.count_if(F.col("user_agent").rlike(CRAWLER_PATTERN))
    days = (combined_requests(spark, tables_dir).filter(F.col("timestamp").isNotNull())
            .groupBy("host", day_text("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("n"), marked.alias("marked")))
    host = Window.partitionBy("host")
    crawler = 2 * F.sum("marked").over(host) > F.sum("n").over(host)
    per_day = (days.withColumn("crawler", crawler).groupBy("date")
               .agg(F.sum("n").alias("requests"),
                    F.sum(F.when(F.col("crawler"), F.col("n")).otherwise(0)).alias("crawler_requests")))
    return per_day.withColumn("crawler_share", F.col("crawler_requests") / F.col("requests"))


def log_broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that link to missing resources, with how often and how lately
    visitors followed the link."""
    missing = combined_requests(spark, tables_dir).filter((F.col("status") == 404) & (F.col("referrer") != ""))
    return missing.groupBy("referrer", "resource").agg(F.count(F.lit(1)).alias("requests"),
                                                       F.max("timestamp").alias("last_time"))


def log_referring_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct hosts that each linking web site brought."""
    site = F.translate(F.regexp_extract("referrer", "^(?i:https?)://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)
    return (combined_requests(spark, tables_dir).select("host", site.alias("site")).filter(F.col("site") != "")
            .groupBy("site").agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("host").alias("hosts")))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL over the raw tables, used by the tests.

# The two quoted texts at the end of a line, after the status and the size.
_TAIL = r''' \d{3} \S+( "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)")$'''

COMBINED_REQUESTS_SQL = f"""
WITH cut AS (
  SELECT log_file, line_no, value AS line, regexp_extract(value, '{_TAIL}', 1, 's') AS tail FROM combined_lines),
access_lines AS (
  SELECT log_file, line_no, line, tail, left(line, length(line) - length(tail)) AS value FROM cut),
parsed AS ({STRICT_REQUESTS_SQL})
SELECT parsed.*,
  CASE WHEN tail <> '' AND host <> '' THEN nullif(regexp_extract(line, '{_TAIL}', 2, 's'), '-') END AS referrer,
  CASE WHEN tail <> '' AND host <> '' THEN nullif(regexp_extract(line, '{_TAIL}', 3, 's'), '-') END AS user_agent
FROM parsed JOIN access_lines USING (log_file, line_no)
"""

BOT_TRAFFIC_SHARE_SQL = f"""
WITH r AS (SELECT * FROM ({COMBINED_REQUESTS_SQL}) c WHERE timestamp IS NOT NULL),
crawlers AS (
  SELECT host FROM r GROUP BY host
  HAVING 2 * count(*) FILTER (regexp_matches(user_agent, 'bot|crawl|spider', 'i')) > count(*))
SELECT strftime(timestamp, '%Y-%m-%d') AS date, count(*) AS requests,
  count(*) FILTER (host IN (FROM crawlers)) AS crawler_requests,
  count(*) FILTER (host IN (FROM crawlers)) / count(*) AS crawler_share
FROM r GROUP BY 1
"""

BROKEN_LINKS_SQL = f"""
SELECT referrer, resource, count(*) AS requests, max(timestamp) AS last_time
FROM ({COMBINED_REQUESTS_SQL}) r WHERE status = 404 AND referrer <> '' GROUP BY ALL
"""

REFERRING_SITES_SQL = f"""
SELECT lower(regexp_extract(referrer, '^(?i:https?)://([^/?#]+)', 1)) AS site, count(*) AS requests,
  count(DISTINCT host) AS hosts
FROM ({COMBINED_REQUESTS_SQL}) r WHERE regexp_matches(referrer, '^(?i:https?)://[^/?#]') GROUP BY 1
"""
