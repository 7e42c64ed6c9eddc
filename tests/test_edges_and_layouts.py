"""Line endings and quotes at the edges of the grammars, and plans that hold
at every size.  The lines are made up for the tests."""

from __future__ import annotations

import os

from civitas.operators.logparse import parse_log_lenient, parse_log_strict
from civitas.plans import census_load, census_reports, weblog_activity
from civitas.plans.weblog_ingest import strict_requests
from tests.conftest import data_root

GOOD = 'h - - [01/Jul/2026:10:00:00 -0400] "GET /a HTTP/1.0" 200 10'


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_line_ending_in_a_terminator_fails_the_grammars(spark):
    lines = spark.createDataFrame([(GOOD, "f", 1), (GOOD + "\r", "f", 2), (GOOD + "\n", "f", 3)],
                                  "value string, log_file string, line_no bigint")
    assert {r.line_no: r.host for r in parse_log_strict(lines).collect()} == {1: "h", 2: "", 3: ""}
    assert [r["size"] for r in parse_log_lenient(lines).collect()] == [10, None, None]


def test_quotes_in_register_fields(spark):
    numbers = ';"1";"{}";"2";"3";"4";"5";"6";"7"'
    names = {'"A ""X"" B"': 'A "X" B', '"AB\\"': "AB\\", 'A "X" B': 'A "X" B'}
    rows = [(f'"1";{name}' + numbers.format("C") , "e", i + 2) for i, name in enumerate(names)]
    lines = spark.createDataFrame(rows, "value string, export_file string, line_no bigint")
    assert [r.DESC_DISTRITO for r in census_load.load_census_lines(lines, census_load.CENSUS_HEADER).collect()] == [*names.values()]
    assert census_load.load_rejects(lines, census_load.CENSUS_HEADER).count() == 0


def test_pivot_over_all_districts_can_be_stored(spark, scratch_dir):
    tables = os.path.join(data_root(), "sf0.01")
    out = os.path.join(scratch_dir, "pivot")
    table = census_reports.census_pivot_all_districts(spark, tables)
    table.write.parquet(out)
    districts = census_reports.trimmed_census(spark, tables).select("DESC_DISTRITO").distinct().count()
    assert len(spark.read.parquet(out).columns) == districts + 1


def test_lines_are_parsed_where_the_scan_puts_them(spark):
    assert "Exchange" not in _plan(strict_requests(spark, os.path.join(data_root(), "sf0.01")))


def test_sessions_need_no_join_and_repeats_no_sort_of_raw_lines(spark):
    tables = os.path.join(data_root(), "sf0.01")
    assert "Join" not in _plan(weblog_activity.log_host_sessions(spark, tables))
    steps = [x for x in _plan(weblog_activity.log_lines_dedup(spark, tables)).splitlines() if "Aggregate" in x]
    assert "HashAggregate" in steps[-1] and "HashAggregate" in steps[-2]  # those next to the scan
    assert "Python" not in _plan(weblog_activity.log_heavy_hitter_hosts_approx(spark, tables))
