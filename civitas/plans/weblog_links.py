"""The site's resources over time: links that broke, pages ranked by the links
between them, and resources used in the same visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators.asof import with_last_time
from civitas.operators.pagerank import page_rank
from civitas.operators.together import used_together
from civitas.plans.weblog_activity import SESSION_GAP_SECONDS
from civitas.plans.weblog_ingest import STRICT_REQUESTS_SQL, strict_requests
from civitas.plans.weblog_referrers import COMBINED_REQUESTS_SQL, combined_requests
from civitas.session import run_folder
from civitas.sources.files import stage

# Address of the logged site: referrers that begin with it are its own pages.
SITE = "http://www.observatorio.example"


def log_link_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each 'not found' answer with the last time its resource was still there."""
    answers = strict_requests(spark, tables_dir).where("status = 404 OR status BETWEEN 200 AND 399")
    answers = stage(answers.select("log_file", "line_no", "resource", "timestamp", "status"), run_folder(spark, "log_link_breaks") + "/answers")
    missing = answers.where("status = 404").drop("status")
    return with_last_time(missing, answers.where("status <> 404"), "resource", "timestamp", "last_good_time")


def followed_links(requests: DataFrame, site: str = SITE) -> DataFrame:
    """How often visitors went from one page of ``site`` to another (``source``,
    ``target``, ``times``)."""
    followed = requests.where(F.col("status").between(200, 399) & F.col("referrer").startswith(f"{site}/"))
    page = F.substring("referrer", F.lit(len(site) + 1), F.length("referrer"))
    return followed.groupBy(page.alias("source"), F.col("resource").alias("target")).agg(F.count("*").alias("times"))


def log_page_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site's pages ranked by the links that visitors follow between them."""
    return page_rank(followed_links(combined_requests(spark, tables_dir)), run_folder(spark, "log_page_rank"), page="resource")


def log_pages_visited_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resources that at least one visit in a thousand uses both, to suggest related pages."""
    got = F.when(F.col("status").isin(200, 304), F.col("resource"))
    requests = strict_requests(spark, tables_dir).select("host", "timestamp", got.alias("resource"))
    return used_together(requests, "host", "timestamp", "resource", run_folder(spark, "log_pages_visited_together"), SESSION_GAP_SECONDS)


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL over the raw tables, used by the tests.

LINK_BREAKS_SQL = f"""
WITH r AS ({STRICT_REQUESTS_SQL}),
good AS (SELECT DISTINCT resource, timestamp FROM r WHERE status BETWEEN 200 AND 399 AND timestamp IS NOT NULL)
SELECT f.log_file, f.line_no, f.resource, f.timestamp, good.timestamp AS last_good_time
FROM (SELECT * FROM r WHERE status = 404) f
ASOF LEFT JOIN good ON f.resource = good.resource AND f.timestamp >= good.timestamp
"""

# A hundred and fifty turns: what is left of the start by then is 0.85 to that power.
PAGE_RANK_SQL = f"""
WITH RECURSIVE links AS (
  SELECT substr(referrer, {len(SITE) + 1}) AS source, resource AS target, count(*) AS times FROM ({COMBINED_REQUESTS_SQL}) r
  WHERE status BETWEEN 200 AND 399 AND starts_with(referrer, '{SITE}/') GROUP BY ALL),
shares AS (SELECT source, target, times / sum(times) OVER (PARTITION BY source) AS share FROM links),
pages AS (SELECT source AS page FROM links UNION SELECT target FROM links),
steps AS (SELECT source, target, share FROM shares UNION ALL SELECT page, page, 0 FROM pages),
turns AS (
  SELECT 0 AS turn, page, CAST(1 AS DOUBLE) AS rank FROM pages
  UNION ALL
  SELECT turn + 1, target, 1 + 0.85 * sum(rank * share) FROM turns JOIN steps ON source = page WHERE turn < 150 GROUP BY ALL)
SELECT page AS resource, rank / sum(rank) OVER () AS rank FROM turns WHERE turn = 150
"""

PAGES_VISITED_TOGETHER_SQL = f"""
WITH o AS (SELECT host, timestamp, status, resource, lag(timestamp) OVER (PARTITION BY host ORDER BY timestamp) AS prev
           FROM ({STRICT_REQUESTS_SQL}) r WHERE timestamp IS NOT NULL),
s AS (SELECT host, status, resource, sum(CASE WHEN date_diff('second', prev, timestamp) <= 1800 THEN 0 ELSE 1 END)
             OVER (PARTITION BY host ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o),
v AS (SELECT count(*) AS total FROM (SELECT DISTINCT host, sid FROM s)),
u AS (SELECT DISTINCT host, sid, resource FROM s WHERE status IN (200, 304)),
n AS (SELECT resource, count(*) AS n FROM u GROUP BY resource),
p AS (SELECT a.resource AS a, b.resource AS b, count(*) AS visits
      FROM u a JOIN u b ON a.host = b.host AND a.sid = b.sid AND a.resource < b.resource GROUP BY ALL)
SELECT a AS resource_a, b AS resource_b, visits, visits * total / (na.n * nb.n) AS lift
FROM p JOIN n na ON a = na.resource JOIN n nb ON b = nb.resource, v WHERE visits * 1000 >= total
"""
