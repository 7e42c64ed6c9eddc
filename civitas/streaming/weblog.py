"""Streaming access-log jobs.

* ``stream_ingest``: parse lines as they arrive and append them to a Parquet
  table through the file sink, whose commit log makes appends exactly-once.
* ``stream_counts``: running counts per key (day of 404s, hour window).  The
  state holds one row per key, a number bounded by the time span the log
  covers, so each micro-batch writes a full snapshot of the counts.  Snapshots
  take two folders in turn; a replayed batch rewrites its own, and readers
  take the newest.
* ``stream_dedup``: pass each distinct line on once, located at its first
  occurrence.  The table of lines passed on is also what is remembered: a
  micro-batch adds the lines that no batch before it has stored, in whatever
  order files arrive.  So nothing is held in memory from batch to batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.timefmt import day_text
from civitas.operators.logparse import parse_log_strict
from civitas.plans.weblog_ingest import ACCESS_LINES, REQUEST_SCHEMA, STRICT_REQUESTS_SQL
from civitas.session import run_folder
from civitas.sources.files import stage
from civitas.sources.tables import stream_table

POSITION = ("log_file", "line_no")


def _run(writer, available_now: bool = True, timeout: float | None = None):
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination(timeout) if timeout else query.awaitTermination()
    return query


def stream_ingest(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Append strictly parsed lines to the Parquet table ``out``."""
    parsed = parse_log_strict(lines)
    writer = (parsed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out))
    return _run(writer, available_now)


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The committed rows of a streamed table (the sink's log is honoured)."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(out)


def _snapshot_writer(out: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/slot={batch_id % 2}")
    return write


def stream_counts(rows: DataFrame, keys: list, out: str, checkpoint: str, count: str,
                  available_now: bool = True):
    """Keep ``count`` per ``keys`` current, one snapshot per micro-batch."""
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(count))
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_snapshot_writer(out)))
    return _run(writer, available_now)


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete snapshot written by ``stream_counts``."""
    snaps = spark.read.parquet(out)
    newest = snaps.select(F.max("batch")).scalar()
    return snaps.filter(F.col("batch") == newest).drop("batch", "slot")


def stream_dedup(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Emit each distinct ``value`` once, with the smallest position it has in
    the micro-batch that first brings it.

    A batch is compared with the batches before it only, so a replayed batch
    writes the same rows again.  Its lines are stored first: when they are few,
    Spark then sends them to the table's lines and need not shuffle the table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.groupBy("value").agg(F.min(F.struct(*POSITION)).alias("first")).select("value", "first.*")
        if batch_id:
            fresh = stage(fresh, f"{out}/arrived")
            before = batch.sparkSession.read.parquet(f"{out}/rows").where(F.col("batch") < batch_id)
            repeated = _with_value_in(before.select("value"), fresh, "left_semi")
            fresh = _with_value_in(fresh, repeated, "left_anti")
        fresh.write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(writer, available_now)


def _with_value_in(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on ``value``, NULL equal to NULL."""
    return rows.alias("r").join(others.alias("o"), F.col("r.value").eqNullSafe(F.col("o.value")), how)


def read_deduped(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/rows").drop("batch")


# --- the named jobs -----------------------------------------------------------
# Each keeps its table and its progress under ``folder``.  Started again with the
# same folder, it goes on where it stopped; without one it starts afresh.

def _folders(spark: SparkSession, job: str, folder: str | None) -> tuple[str, str]:
    base = folder or run_folder(spark, job)
    return f"{base}/table", f"{base}/checkpoint"


def weblog_stream_ingest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Parse the log as a stream and append it to the typed request table."""
    out, ck = _folders(spark, "weblog_stream_ingest", folder)
    stream_ingest(stream_table(spark, tables_dir, ACCESS_LINES), out, ck)
    return read_ingested(spark, out)


def log_404_per_day_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """404 responses per day, kept current while lines stream in."""
    out, ck = _folders(spark, "log_404_per_day_stream", folder)
    parsed = parse_log_strict(stream_table(spark, tables_dir, ACCESS_LINES))
    hits = parsed.filter(F.col("status") == 404).withColumn("date", day_text("timestamp"))
    stream_counts(hits, ["date"], out, ck, "errors")
    return latest_snapshot(spark, out).select("date", "errors")


def log_hourly_counts_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Requests per wall-clock hour, kept current while lines stream in.

    No watermark: a late line is counted in its own hour however late it
    arrives.  The state is one row per hour of the span covered.
    """
    out, ck = _folders(spark, "log_hourly_counts_stream", folder)
    parsed = parse_log_strict(stream_table(spark, tables_dir, ACCESS_LINES))
    timed = parsed.filter(F.col("timestamp").isNotNull())
    hours = timed.select(F.window("timestamp", "1 hour").start.alias("window_start"))
    stream_counts(hours, ["window_start"], out, ck, "requests")
    return latest_snapshot(spark, out).select("window_start", "requests")


def log_dedup_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Each distinct log line passed on once, at its first occurrence."""
    out, ck = _folders(spark, "log_dedup_stream", folder)
    stream_dedup(stream_table(spark, tables_dir, ACCESS_LINES), out, ck)
    return read_deduped(spark, out)


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL over the raw tables, used by the tests.

HOURLY_COUNTS_SQL = f"""
SELECT date_trunc('hour', timestamp) AS window_start, count(*) AS requests
FROM ({STRICT_REQUESTS_SQL}) r WHERE timestamp IS NOT NULL GROUP BY 1
"""

DEDUP_SQL = """
SELECT value, arg_min(log_file, (log_file, line_no)) AS log_file,
       arg_min(line_no, (log_file, line_no)) AS line_no
FROM access_lines GROUP BY value
"""
