"""Visits and alerts from a log that streams in.

What must be remembered from one micro-batch to the next is kept in small
tables: visits that may still go on, and recent errors.  A batch reads what
the batch before it stored and writes its own state and results to folders of
its own number.  So a batch that is repeated after a failure writes the same
again, and a restart neither loses nor repeats a result.  State alternates
between two folders; it never grows beyond the time that late lines reach back.

Lines come in the order of their log file's clock, the latest time written so
far.  A line more than ``LATEST_SECONDS`` behind it is too late: it is set
aside in a table of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.timefmt import day_text
from civitas.operators.bursts import burst_times
from civitas.operators.lateness import with_clock
from civitas.operators.logparse import parse_log_strict
from civitas.operators.sessions import merge_sessions, sessionize
from civitas.plans.weblog_activity import HOST_SESSIONS_SQL, LATE_LINES_SQL, SESSION_GAP_SECONDS
from civitas.plans.weblog_ingest import ACCESS_LINES, STRICT_REQUESTS_SQL
from civitas.session import run_folder
from civitas.sources.files import stage
from civitas.sources.tables import stream_table

LATEST_SECONDS = 4 * 3600
BURST_ERRORS, BURST_SECONDS = 20, 600

VISITS = "host string, session_start timestamp_ntz, session_end timestamp_ntz, requests bigint"
LATE = "log_file string, line_no bigint, host string, timestamp timestamp_ntz, behind_seconds bigint"
ERRORS = "host string, timestamp timestamp_ntz, errors bigint"
ALERTS = "host string, date string, alert_time timestamp_ntz"
CLOCK = "batch bigint, clock timestamp_ntz"


class BatchTables:
    """The tables that one micro-batch reads and writes under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, batch: int):
        self.spark, self.folder, self.batch = spark, folder, batch

    def before(self, name: str, schema: str) -> DataFrame:
        """State ``name`` as the batch before left it; empty for the first batch."""
        if self.batch == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/state/{name}/slot={(self.batch - 1) % 2}")

    def keep(self, name: str, state: DataFrame) -> DataFrame:
        """Store state ``name`` for the next batch."""
        return stage(state, f"{self.folder}/state/{name}/slot={self.batch % 2}")

    def put_out(self, name: str, rows: DataFrame) -> None:
        """Write rows of the result ``name``, which are final."""
        rows.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch={self.batch}")


def put_out_rows(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """All rows of the result ``name`` so far."""
    return spark.read.schema(schema).parquet(f"{folder}/{name}").drop("batch")


def timely_requests(lines: DataFrame, tables: BatchTables) -> tuple[DataFrame, dt.datetime | None]:
    """The batch's requests that are not too late, and the clock after it.
    Those too late go to the result ``late``."""
    clock = tables.before("clock", CLOCK).select(F.max("clock")).first()[0]
    timed = parse_log_strict(lines).where(F.col("timestamp").isNotNull())
    requests = tables.keep("requests", timed.select("log_file", "line_no", "host", "timestamp", "status"))
    # No line comes before one with an earlier clock, so the clock of all earlier batches is a floor for every file's.
    ahead = F.greatest("clock", F.lit(clock).cast("timestamp_ntz"))
    judged = with_clock(requests, "log_file", "line_no", "timestamp").withColumn(
        "behind_seconds", F.timestamp_diff("SECOND", F.col("timestamp"), ahead))
    late = F.col("behind_seconds") > LATEST_SECONDS
    tables.put_out("late", judged.where(late).select("log_file", "line_no", "host", "timestamp", "behind_seconds"))
    newest = requests.select(F.max("timestamp")).first()[0]
    clock = max((t for t in (clock, newest) if t), default=None)
    return judged.where(~late).select("host", "timestamp", "status"), clock


def keep_clock(tables: BatchTables, clock: dt.datetime | None) -> None:
    tables.keep("clock", tables.spark.createDataFrame([(tables.batch, clock)], CLOCK))


def end_visits(lines: DataFrame, tables: BatchTables) -> None:
    """Join the batch's requests to the visits still going on, and put out
    those that no timely line can reach any more."""
    requests, clock = timely_requests(lines, tables)
    going_on = tables.before("visits", VISITS + ", over boolean").where("NOT over").drop("over")
    visits = merge_sessions(sessionize(requests, "host", "timestamp", SESSION_GAP_SECONDS).unionByName(going_on), "host", SESSION_GAP_SECONDS)
    reach = F.timestamp_diff("SECOND", F.col("session_end"), F.lit(clock).cast("timestamp_ntz"))
    over = F.coalesce(reach > LATEST_SECONDS + SESSION_GAP_SECONDS, F.lit(False))
    visits = tables.keep("visits", visits.withColumn("over", over))
    tables.put_out("visits", visits.where("over").drop("over"))
    keep_clock(tables, clock)


def raise_alerts(lines: DataFrame, tables: BatchTables) -> None:
    """Put out one alert per host and day on which an error completes a burst."""
    requests, clock = timely_requests(lines, tables)
    errors = (requests.where(F.col("status").between(400, 599)).groupBy("host", "timestamp").agg(F.count("*").alias("errors"))
              .unionByName(tables.before("errors", ERRORS)).groupBy("host", "timestamp").agg(F.sum("errors").alias("errors")))
    behind = F.timestamp_diff("SECOND", F.col("timestamp"), F.lit(clock).cast("timestamp_ntz"))
    # A line may still come LATEST_SECONDS behind, and counts errors before it.
    recent = F.coalesce(behind <= LATEST_SECONDS + BURST_SECONDS, F.lit(True))
    errors = stage(errors.withColumn("recent", recent), f"{tables.folder}/state/all_errors/slot={tables.batch % 2}")
    tables.keep("errors", errors.where("recent").drop("recent"))
    known = tables.before("alerts", ALERTS + ", fresh boolean").drop("fresh")
    bursts = (burst_times(errors, "host", "timestamp", "errors", BURST_ERRORS, BURST_SECONDS)
              .groupBy("host", day_text("timestamp").alias("date")).agg(F.min("timestamp").alias("alert_time")))
    fresh = bursts.join(known, ["host", "date"], "left_anti")
    # Errors in reach lie on the last days only, and so do the alerts worth remembering.
    first_day = F.lit(clock).cast("timestamp_ntz") - F.expr(f"INTERVAL '{LATEST_SECONDS + BURST_SECONDS}' SECOND")
    alerts = tables.keep("alerts", fresh.withColumn("fresh", F.lit(True)).unionByName(
        known.where(F.coalesce(F.col("date") >= day_text(first_day), F.lit(True))).withColumn("fresh", F.lit(False))))
    tables.put_out("alerts", alerts.where("fresh").drop("fresh"))
    keep_clock(tables, clock)


def run_batches(lines: DataFrame, folder: str, handle) -> None:
    """Give every micro-batch of ``lines`` to ``handle`` until none is left."""
    def batch(rows: DataFrame, number: int) -> None:
        handle(rows, BatchTables(rows.sparkSession, folder, number))

    (lines.writeStream.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True)
     .foreachBatch(batch).start().awaitTermination())


def visits_going_on(spark: SparkSession, folder: str) -> DataFrame:
    """Visits that later lines may still change."""
    last = spark.read.schema(CLOCK).parquet(f"{folder}/state/clock").select(F.max("batch")).first()[0]
    return BatchTables(spark, folder, last + 1).before("visits", VISITS + ", over boolean").where("NOT over").drop("over")


def log_sessions_stream(spark: SparkSession, tables_dir: str, folder: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Each visit once it is over, while the log streams in.  When the stream
    has ended, the visits still going on count as over too.  ``late_requests``
    gives the lines that came too late.  Started again with the same
    ``folder``, it goes on where it stopped."""
    folder = folder or run_folder(spark, "log_sessions_stream")
    run_batches(stream_table(spark, tables_dir, ACCESS_LINES, max_files_per_trigger), folder, end_visits)
    return put_out_rows(spark, folder, "visits", VISITS).unionByName(visits_going_on(spark, folder))


def late_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that a stream in ``folder`` set aside as too late."""
    return put_out_rows(spark, folder, "late", LATE)


def log_error_burst_alerts_stream(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Hosts with 20 errors within ten minutes, one alert a day, raised while
    the log streams in.  Started again with the same ``folder``, it goes on
    where it stopped."""
    folder = folder or run_folder(spark, "log_error_burst_alerts_stream")
    run_batches(stream_table(spark, tables_dir, ACCESS_LINES, max_files_per_trigger), folder, raise_alerts)
    return put_out_rows(spark, folder, "alerts", ALERTS)


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL over the raw tables, used by the tests.

_TIMELY = f"""(SELECT * FROM ({STRICT_REQUESTS_SQL}) a ANTI JOIN (
  SELECT log_file, line_no FROM ({LATE_LINES_SQL}) l WHERE behind_seconds > {LATEST_SECONDS}) USING (log_file, line_no))"""

TIMELY_SESSIONS_SQL = HOST_SESSIONS_SQL.replace(f"({STRICT_REQUESTS_SQL})", _TIMELY)

# Which of a day's errors gives the alert its time is left open, so the time is not part of it.
ERROR_BURST_DAYS_SQL = f"""
WITH e AS (SELECT host, timestamp FROM {_TIMELY} r WHERE status BETWEEN 400 AND 599 AND timestamp IS NOT NULL)
SELECT DISTINCT host, strftime(timestamp, '%Y-%m-%d') AS date FROM (
  SELECT host, timestamp, count(*) OVER (PARTITION BY host ORDER BY timestamp
    RANGE BETWEEN INTERVAL 599 SECOND PRECEDING AND CURRENT ROW) AS n FROM e) b
WHERE n >= 20
"""
