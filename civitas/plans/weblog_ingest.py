"""Access-log ingestion: raw lines to the typed request table, exports, and
the quarantine of lines that fail the strict grammar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from civitas.functions.timefmt import day_text
from civitas.operators.logparse import (PARSED_FIELDS, STRICT_LOG_PATTERN, parse_log_lenient,
                                        parse_log_strict, strict_failures)
from civitas.operators.reports import count_by
from civitas.operators.templates import text_templates
from civitas.session import run_folder
from civitas.sources.files import read_parquet_back, stage, write_csv, write_parquet
from civitas.sources.tables import read_lines, read_table

ACCESS_LINES = "access_lines"

REQUEST_SCHEMA = StructType([
    StructField("log_file", StringType()), StructField("line_no", LongType()),
    StructField("host", StringType()), StructField("timestamp", TimestampNTZType()),
    StructField("method", StringType()), StructField("resource", StringType()),
    StructField("protocol", StringType()), StructField("status", IntegerType()),
    StructField("size", LongType()),
])
REQUEST_BY_DAY_SCHEMA = StructType(REQUEST_SCHEMA.fields + [StructField("date", StringType())])


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ACCESS_LINES)


def strict_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed request table, parsed on the fly from ``access_lines``."""
    return parse_log_strict(_lines(spark, tables_dir))


def lenient_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request table parsed field by field (damaged lines keep what they can)."""
    return parse_log_lenient(_lines(spark, tables_dir))


def ingest_strict(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Parse ``access_lines`` strictly, store it as Parquet at ``out``, and
    return the stored table.  Later reports read the stored table, so the
    log is parsed once however many reports follow."""
    write_parquet(strict_requests(spark, tables_dir), out, mode="overwrite")
    return read_parquet_back(spark, out, REQUEST_SCHEMA)


def weblog_strict_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request table from raw log lines (strict grammar), stored as Parquet."""
    return ingest_strict(spark, tables_dir, run_folder(spark, "weblog_strict_ingest") + "/requests")


def ingest_text_files(spark: SparkSession, logs: str, out: str) -> DataFrame:
    """Typed request table from the plain-text log files in folder ``logs``,
    stored as Parquet at ``out``: one row per line, whatever the files' names
    and order."""
    return stage(parse_log_strict(read_lines(spark, logs)), out)


def export_lenient_csv(spark: SparkSession, tables_dir: str, out: str, stage_dir: str) -> DataFrame:
    """Parse leniently and export the seven fields as comma-separated files
    with a header row; fails, writing nothing, if ``out`` exists.

    The parsed table is stored once under ``stage_dir``, with the requests per
    protocol beside it (``protocol_counts``); the export, the report and the
    returned table all read it, so the log is parsed a single time.
    """
    if _exists(spark, out):
        raise FileExistsError(f"export target already exists: {out}")
    parsed = stage(lenient_requests(spark, tables_dir), f"{stage_dir}/lenient_requests")
    write_csv(parsed.select(*PARSED_FIELDS), out, header=True, mode="errorifexists")
    stage(count_by(parsed, "protocol"), f"{stage_dir}/protocol_counts")
    return parsed


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def weblog_lenient_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient field-by-field parse, exported as CSV with a header row."""
    base = run_folder(spark, "weblog_lenient_csv_export")
    return export_lenient_csv(spark, tables_dir, base + "/requests_csv", base)


def log_protocol_counts_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per protocol in the leniently parsed log (no recode)."""
    return count_by(lenient_requests(spark, tables_dir), "protocol")


def export_by_day(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Store the strict request table as Parquet with one folder per request
    day (``date=yyyy-MM-dd``), replacing earlier contents, and read it back.
    Reports that filter on ``date`` then read only the matching folders.

    Rows are rebalanced by day first: each folder gets a few files of a useful
    size, and a busy day is written by several tasks.
    """
    parsed = strict_requests(spark, tables_dir).withColumn("date", day_text("timestamp"))
    write_parquet(parsed, out, partition_by=["date"], mode="overwrite")
    return read_parquet_back(spark, out, REQUEST_BY_DAY_SCHEMA)


def weblog_parsed_by_day_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict request table stored as Parquet partitioned by day."""
    return export_by_day(spark, tables_dir, run_folder(spark, "weblog_parsed_by_day_export") + "/requests")


def log_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines that fail the strict grammar, for inspection and repair."""
    lines = read_table(spark, tables_dir, ACCESS_LINES)
    return strict_failures(lines).select("log_file", "line_no", "value")


def log_failure_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shapes of the lines that fail the strict grammar, to repair it."""
    return text_templates(log_parse_failures(spark, tables_dir), "value", ["log_file", "line_no"],
                          run_folder(spark, "log_failure_templates"))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL over the raw tables, used by the tests.

_P = STRICT_LOG_PATTERN


def _g(i: int) -> str:
    return f"regexp_extract(value, '{_P}', {i})"


# Strictly parsed request table.
STRICT_REQUESTS_SQL = f"""
SELECT log_file, line_no,
  {_g(1)} AS host,
  CASE WHEN regexp_matches({_g(2)}, '^[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
       THEN try_strptime({_g(2)}, '%d/%b/%Y:%H:%M:%S') END AS timestamp,
  CASE WHEN {_g(3)} = '' THEN 'Unknown' ELSE {_g(3)} END AS method,
  {_g(4)} AS resource,
  CASE WHEN {_g(5)} = '' THEN 'Unknown' WHEN {_g(5)} = 'HTTP/V1.0' THEN 'HTTP/1.0'
       ELSE {_g(5)} END AS protocol,
  TRY_CAST(NULLIF({_g(6)}, '') AS INTEGER) AS status,
  CASE WHEN regexp_matches({_g(7)}, '^[+-]?[0-9]+$') THEN TRY_CAST({_g(7)} AS BIGINT) END AS size
FROM access_lines
"""

# Strict table with its day text.
STRICT_REQUESTS_BY_DAY_SQL = f"""
SELECT *, strftime(timestamp, '%Y-%m-%d') AS date FROM ({STRICT_REQUESTS_SQL}) r
"""


def _lx(pattern: str) -> str:
    return f"regexp_extract(value, '{pattern}', 1)"


# Leniently parsed request table.
LENIENT_REQUESTS_SQL = f"""
SELECT log_file, line_no,
  {_lx(r'^(\S+) ')} AS host,
  CASE WHEN regexp_matches({_lx(r'\[([\w:/]+)\s[\-]\d{4}\]')}, '^[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
       THEN try_strptime({_lx(r'\[([\w:/]+)\s[\-]\d{4}\]')}, '%d/%b/%Y:%H:%M:%S') END AS timestamp,
  {_lx(r'"(\S+) ')} AS method,
  {_lx(r'"\S+ (\S+)')} AS resource,
  {_lx(r'(\S*)" ')} AS protocol,
  TRY_CAST(NULLIF({_lx(r' (\d{3}) ')}, '') AS INTEGER) AS status,
  CASE WHEN regexp_matches({_lx(r' (\S+)$')}, '^[+-]?[0-9]+$') THEN TRY_CAST({_lx(r' (\S+)$')} AS BIGINT) END AS size
FROM access_lines
"""

LENIENT_PROTOCOL_COUNTS_SQL = f"""
SELECT protocol, count(*) AS count FROM ({LENIENT_REQUESTS_SQL}) r GROUP BY protocol
"""

PARSE_FAILURES_SQL = f"""
SELECT log_file, line_no, value FROM access_lines WHERE NOT regexp_matches(value, '{_P}')
"""

FAILURE_TEMPLATES_SQL = f"""
WITH f AS (SELECT *, string_split(value, ' ') AS parts FROM ({PARSE_FAILURES_SQL}) p),
texts AS (SELECT log_file, line_no, len(parts) AS size, unnest(parts) AS part, generate_subscripts(parts, 1) AS place FROM f),
starred AS (
  SELECT log_file, line_no, place, CASE WHEN count(DISTINCT part) OVER (PARTITION BY size, place) > 10 THEN '*' ELSE part END AS part
  FROM texts),
lines AS (SELECT log_file, line_no, string_agg(part, ' ' ORDER BY place) AS template FROM starred GROUP BY ALL)
SELECT template, count(*) AS lines, arg_min(value, (log_file, line_no)) AS example
FROM lines JOIN f USING (log_file, line_no) GROUP BY template
"""
