"""Visits and alerts from a stream that comes in many batches with restarts.

The log lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pandas as pd
import pytest

from civitas.streaming import visits as V
from tests.compare import assert_same_rows

START = dt.datetime(2026, 7, 1)


def made_lines(rng, errors):
    """Two log files with visits, bursts of errors and lines up to six hours late, by their file's clock."""
    rows = []
    for log_file in ("a.log", "b.log"):
        second, clock = 0, 0
        for line_no in range(1, 400):
            second += rng.choice([1, 20, 60, 1800, 1801]) if rng.random() < (0.05 if errors else 0.3) else 10
            late = rng.choice([0] * 20 + [100, 3000, 14_400, 14_401, 21_000])
            own = max(0, second - late)
            clock = max(clock, own)
            time = (START + dt.timedelta(seconds=own)).strftime("%d/%b/%Y:%H:%M:%S")
            status = rng.choice([200, 404, 500]) if errors else 200
            value = f'h{rng.randrange(4) ** 2 // 4} - - [{time} -0400] "GET /x HTTP/1.0" {status} 1' if rng.random() < 0.98 else "junk"
            rows.append((clock, value, log_file, line_no))
    return sorted(rows, key=lambda r: (r[0], r[2], r[3]))


def add_file(folder, number, rows):
    table = os.path.join(folder, "access_lines.parquet")
    os.makedirs(table, exist_ok=True)
    path = os.path.join(table, f"part-{number:04d}.parquet")
    pd.DataFrame([r[1:] for r in rows], columns=["value", "log_file", "line_no"]).to_parquet(path, index=False)
    os.utime(path, (1_700_000_000 + number * 10,) * 2)


def expected(folder, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW access_lines AS SELECT * FROM read_parquet('{folder}/access_lines.parquet/*.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("seed", [1, 2])
def test_visits_come_out_once_whatever_the_batches(spark, scratch_dir, seed):
    rows, folder = made_lines(random.Random(seed), errors=False), f"{scratch_dir}/run"
    cuts = [0, 90, 91, 400, 600, len(rows)]
    final: set = set()
    for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
        add_file(scratch_dir, number, rows[start:end])
        if number in (1, 4):  # two starts, with several batches each
            visits = V.log_sessions_stream(spark, scratch_dir, folder, max_files_per_trigger=1)
            put_out = {tuple(r) for r in V.put_out_rows(spark, folder, "visits", V.VISITS).collect()}
            assert final <= put_out
            final = put_out
    assert_same_rows(visits, expected(scratch_dir, V.TIMELY_SESSIONS_SQL))
    late, taken = V.late_requests(spark, folder).count(), sum(r.requests for r in visits.collect())
    assert late > 0 and late + taken == sum("junk" not in r[1] for r in rows) and final


def test_alerts_are_raised_once_whatever_the_batches(spark, scratch_dir):
    rows, folder = made_lines(random.Random(3), errors=True), f"{scratch_dir}/run"
    cuts = [0, 100, 350, 352, len(rows)]
    for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
        add_file(scratch_dir, number, rows[start:end])
        if number != 1:
            alerts = V.log_error_burst_alerts_stream(spark, scratch_dir, folder, max_files_per_trigger=1)
    want = expected(scratch_dir, V.ERROR_BURST_DAYS_SQL)
    assert want
    assert_same_rows(alerts.select("host", "date"), want)


def test_a_batch_repeated_after_a_failure_changes_nothing(spark, scratch_dir):
    rows = made_lines(random.Random(4), errors=True)
    frames = [spark.createDataFrame([r[1:] for r in part], "value string, log_file string, line_no bigint") for part in (rows[:300], rows[300:])]
    for handle, name, schema in ((V.end_visits, "visits", V.VISITS), (V.raise_alerts, "alerts", V.ALERTS)):
        results = []
        for order in ([0, 1], [0, 0, 1, 1]):
            folder = f"{scratch_dir}/{name}-{len(order)}"
            for number in order:
                handle(frames[number], V.BatchTables(spark, folder, number))
            results.append(V.put_out_rows(spark, folder, name, schema).collect())
        assert_same_rows(V.put_out_rows(spark, folder, name, schema), results[0])
