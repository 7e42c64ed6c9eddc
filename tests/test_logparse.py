"""Strict and lenient log parsing on hand-written lines.

All log lines here are made up for the tests.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from civitas.functions.timefmt import log_timestamp, wall_clock_timestamp
from civitas.operators.logparse import parse_log_combined, parse_log_lenient, parse_log_strict, strict_failures

PREFIX = 'h1 - - [05/Mar/2024:01:02:03 -0400]'
T = datetime.datetime(2024, 3, 5, 1, 2, 3)
BASE = ("h1", T, "GET", "/a", "HTTP/1.0", 200, 10)
FAILED = ("", None, "Unknown", "", "Unknown", None, None)

# (line, strict result, lenient result)
CASES = [
    (f'{PREFIX} "GET /a HTTP/1.0" 200 10', BASE, BASE),
    (f'{PREFIX} "GET /a HTTP/1.0" 404 -', BASE[:5] + (404, None), BASE[:5] + (404, None)),
    (f'{PREFIX} "GET /a HTTP/V1.0" 200 10', BASE, BASE[:4] + ("HTTP/V1.0",) + BASE[5:]),
    (f'{PREFIX} "GET /a" 200 10', FAILED, ("h1", T, "GET", '/a"', "/a", 200, 10)),
    (f'{PREFIX} "GET /a 123 b HTTP/1.0" 200 10', FAILED, BASE[:5] + (123, 10)),
    (f'{PREFIX} "-" 400 0', FAILED, ("h1", T, '-"', "400", '"-', 400, 0)),
    ('h1 - - [05/Mar/2024:01:02:03 +0200] "GET /a HTTP/1.0" 200 10', FAILED, ("h1", None) + BASE[2:]),
    ('h1 - - [05/Mar/2024:01:02:03 -0800] "GET /a HTTP/1.0" 200 10', BASE, BASE),
    ('h1 - - [31/Feb/2024:01:02:03 -0400] "GET /a HTTP/1.0" 200 10', ("h1", None) + BASE[2:], ("h1", None) + BASE[2:]),
    (f'{PREFIX} "GET /a HTTP/1.0" 200 10 ', FAILED, BASE[:6] + (None,)),
    (f'{PREFIX} "GET /a HTTP/1.0" 200 3000000000', BASE[:6] + (3000000000,), BASE[:6] + (3000000000,)),
    ("garbage", FAILED, ("", None, "", "", "", None, None)),
    ("", FAILED, ("", None, "", "", "", None, None)),
    (f'{PREFIX} "get /A HTTP/1.1" 304 -', ("h1", T, "get", "/A", "HTTP/1.1", 304, None),
     ("h1", T, "get", "/A", "HTTP/1.1", 304, None)),
    (f'{PREFIX} "GET /a HTTP/1.0" 200 12.5', BASE[:6] + (None,), BASE[:6] + (None,)),
    (f'{PREFIX} "GET /a HTTP/1.0" 200 10\t', FAILED, BASE[:6] + (None,)),
    ('h1 - - [05/jul/2024:01:02:03 -0400] "GET /a HTTP/1.0" 200 10',
     ("h1", datetime.datetime(2024, 7, 5, 1, 2, 3)) + BASE[2:], ("h1", datetime.datetime(2024, 7, 5, 1, 2, 3)) + BASE[2:]),
]


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no bigint, value string")


def test_strict_parse_edge_lines(spark):
    got = parse_log_strict(_lines(spark, [c[0] for c in CASES])).orderBy("line_no").collect()
    for row, (line, strict, _) in zip(got, CASES):
        assert tuple(row)[1:] == strict, line


def test_lenient_parse_edge_lines(spark):
    got = parse_log_lenient(_lines(spark, [c[0] for c in CASES])).orderBy("line_no").collect()
    for row, (line, _, lenient) in zip(got, CASES):
        assert tuple(row)[1:] == lenient, line


def test_failures_are_exactly_the_unknown_protocol_rows(spark):
    lines = _lines(spark, [c[0] for c in CASES])
    failed = {r.line_no for r in strict_failures(lines).collect()}
    unknown = {r.line_no for r in parse_log_strict(lines).filter(F.col("protocol") == "Unknown").collect()}
    assert failed == unknown == {i for i, c in enumerate(CASES) if c[1] == FAILED}


def test_parse_keeps_row_count_and_key_columns(spark):
    lines = _lines(spark, [c[0] for c in CASES] * 3)
    parsed = parse_log_strict(lines)
    assert parsed.count() == lines.count()
    assert parsed.columns[:1] == ["line_no"]
    assert dict(parsed.dtypes)["timestamp"] == "timestamp_ntz"
    assert dict(parsed.dtypes)["size"] == "bigint"
    assert dict(parsed.dtypes)["status"] == "int"


@pytest.mark.parametrize("zone", ["UTC", "Europe/Madrid", "America/New_York"])
def test_wall_clock_times_ignore_session_zone(spark, zone):
    texts = ["31/Mar/2024:02:30:00", "27/Oct/2024:02:30:00", "10/Mar/2024:02:30:00", "01/Jul/2026:23:59:59"]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = df.select(log_timestamp("t").cast("string").alias("a"),
                        wall_clock_timestamp("t").cast("string").alias("b")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    want = ["2024-03-31 02:30:00", "2024-10-27 02:30:00", "2024-03-10 02:30:00", "2026-07-01 23:59:59"]
    assert [r.a for r in got] == want
    assert [r.b for r in got] == want


def test_fixed_field_time_reading_equals_pattern_parser(spark):
    texts = ["01/Jul/2026:00:04:59", "31/Jun/2026:01:00:00", "01/JUL/2026:00:04:59", "1/Jul/2026:00:04:59",
             "29/Feb/2026:00:00:00", "29/Feb/2024:00:00:00", "01/Jul/2026:24:00:00", "01/Jul/2026:23:59:60",
             "01/Jul/2026:23:60:00", "00/Jul/2026:10:00:00", "01/Jly/2026:10:00:00", "01/July/2026:10:00:00",
             "32/Jul/2026:00:00:00", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(log_timestamp("t").cast("string").alias("a"),
                     wall_clock_timestamp("t").cast("string").alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_ansi_off_gives_same_parse(spark):
    lines = _lines(spark, [c[0] for c in CASES])
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = parse_log_strict(lines).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert [tuple(r)[1:] for r in got] == [c[1] for c in CASES]


def test_combined_lines_keep_quoted_texts_as_written(spark):
    # Made-up log lines; the last one has a quote that is not escaped.
    first = 'h - - [05/Jul/2026:10:00:00 -0400] "GET /a HTTP/1.0" 200 10'
    long = "x" * 50_000
    cases = [(first, None, None), (f'{first} "-" ""', None, ""), (f'{first} "a \\" b" "c \\\\"', 'a \\" b', "c \\\\"),
             (f'{first} "{long}" "{long}"', long, long), (f'{first} "a"', None, None), (f'{first} "a" b" "c"', None, None)]
    lines = spark.createDataFrame([(i, line) for i, (line, _, _) in enumerate(cases)], "line_no int, value string")
    rows = parse_log_combined(lines).orderBy("line_no").collect()
    assert [(r.referrer, r.user_agent) for r in rows] == [(a, b) for _, a, b in cases]
    assert [r.host for r in rows] == ["h", "h", "h", "h", "", ""]
