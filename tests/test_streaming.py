"""Streaming jobs: results after every row has arrived equal the batch
results, whatever the batch sizes and however often the job restarts.

The log lines are made up for the tests.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from civitas.functions.timefmt import day_text
from civitas.operators.logparse import parse_log_strict
from civitas.sources.tables import stream_table
from civitas.streaming import weblog as S
from tests.compare import assert_same_rows

LINE = 'h{h} - - [{d:02d}/Jul/2026:{hh:02d}:00:00 -0400] "GET /r{r} HTTP/1.0" {s} {z}'


def _file_rows(log_file, start, n, seed):
    rows = []
    for i in range(n):
        k = (seed * 31 + i * 7) % 13
        value = LINE.format(h=k % 4, d=1 + k % 3, hh=k % 24, r=k % 5, s=404 if k % 3 == 0 else 200, z=k * 10)
        if i % 5 == 4:
            value = rows[-2][0]          # a repeated line a little later
        if i % 11 == 10:
            value = "garbage"
        rows.append((value, log_file, start + i))
    return rows


def _write_files(folder, files):
    table = os.path.join(folder, "access_lines.parquet")
    os.makedirs(table, exist_ok=True)
    for i, rows in files:
        path = os.path.join(table, f"part-{i:04d}.parquet")
        pd.DataFrame(rows, columns=["value", "log_file", "line_no"]).to_parquet(path, index=False)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return table


def _all_files():
    files = []
    for i in range(4):
        files.append((i, _file_rows(f"log-{i // 2}.log", 1 + (i % 2) * 20, 20, i)))
    return files


def _batch_lines(spark, files):
    rows = [r for _, rs in files for r in rs]
    return spark.createDataFrame(rows, "value string, log_file string, line_no bigint")


def test_stream_ingest_survives_restarts(spark, scratch_dir):
    files = _all_files()
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _write_files(scratch_dir, files[:2])
    S.stream_ingest(stream_table(spark, scratch_dir, "access_lines", max_files_per_trigger=1), out, ck)
    _write_files(scratch_dir, files[2:])
    S.stream_ingest(stream_table(spark, scratch_dir, "access_lines", max_files_per_trigger=1), out, ck)
    S.stream_ingest(stream_table(spark, scratch_dir, "access_lines", max_files_per_trigger=3), out, ck)
    want = parse_log_strict(_batch_lines(spark, files)).collect()
    assert_same_rows(S.read_ingested(spark, out), want)


def test_stream_404_counts_survive_restarts(spark, scratch_dir):
    files = _all_files()
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")

    def run():
        parsed = parse_log_strict(stream_table(spark, scratch_dir, "access_lines", max_files_per_trigger=1))
        hits = parsed.filter(F.col("status") == 404).withColumn("date", day_text("timestamp"))
        S.stream_counts(hits, ["date"], out, ck, "errors")

    _write_files(scratch_dir, files[:1])
    run()
    _write_files(scratch_dir, files[1:])
    run()
    batch = parse_log_strict(_batch_lines(spark, files)).filter(F.col("status") == 404)
    want = batch.groupBy(day_text("timestamp").alias("date")).agg(F.count(F.lit(1)).alias("errors")).collect()
    assert_same_rows(S.latest_snapshot(spark, out).select("date", "errors"), want)


def test_stream_dedup_keeps_first_occurrence_across_batches(spark, scratch_dir):
    files = _all_files()
    # The second file of each log starts with the last lines of the first.
    files[1] = (1, [(v, "log-0.log", 21 + i) for i, (v, _, _) in enumerate(files[0][1][-3:])] + files[1][1])
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _write_files(scratch_dir, files[:3])
    S.stream_dedup(stream_table(spark, scratch_dir, "access_lines", max_files_per_trigger=1), out, ck)
    _write_files(scratch_dir, files[3:])
    S.stream_dedup(stream_table(spark, scratch_dir, "access_lines", max_files_per_trigger=2), out, ck)
    first = {}
    for _, rows in files:
        for value, log_file, line_no in rows:
            key = (log_file, line_no)
            if value not in first or key < first[value]:
                first[value] = key
    want = [(v, f, n) for v, (f, n) in first.items()]
    got = S.read_deduped(spark, out).select("value", "log_file", "line_no")
    assert_same_rows(got, want)


def _one_line_files(folder, files):
    """One file for each (name, log file, line, age in days), made up for the test."""
    table = os.path.join(folder, "access_lines.parquet")
    os.makedirs(table, exist_ok=True)
    for name, log_file, value, age in files:
        path = os.path.join(table, f"{name}.parquet")
        pd.DataFrame([(value, log_file, 1)], columns=["value", "log_file", "line_no"]).to_parquet(path, index=False)
        os.utime(path, (1_700_000_000 - age * 86_400,) * 2)


def test_dedup_job_resumes_and_keeps_files_that_sort_or_date_earlier(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "job")
    _one_line_files(scratch_dir, [("a", "weblog-jul.log", "july", 0)])
    S.log_dedup_stream(spark, scratch_dir, folder)
    _one_line_files(scratch_dir, [("b", "weblog-aug.log", "august", -1), ("c", "weblog-jun.log", "june", 30),
                                  ("d", "weblog-sep.log", "july", -2)])
    got = S.log_dedup_stream(spark, scratch_dir, folder)
    assert sorted(r.value for r in got.collect()) == ["august", "july", "june"]


def test_dedup_remembers_lines_in_its_table_and_repeats_a_batch_alike(spark, scratch_dir):
    """Memory does not grow with the lines seen, and a batch that was stopped
    before it was committed gives the same rows when it runs again."""
    folder = os.path.join(scratch_dir, "job")
    _write_files(scratch_dir, [(0, [("one", "1.log", 1), (None, "2.log", 1)]), (1, [("one", "0.log", 1)])])
    S.log_dedup_stream(spark, scratch_dir, folder)
    _write_files(scratch_dir, [(2, [(None, "0.log", 2), ("two", "4.log", 1), ("two", "3.log", 1)])])
    want = [("one", "0.log", 1), (None, "2.log", 1), ("two", "3.log", 1)]
    assert_same_rows(S.log_dedup_stream(spark, scratch_dir, folder), want)
    for commit in ("1", ".1.crc"):
        os.remove(os.path.join(folder, "checkpoint", "commits", commit))
    assert_same_rows(S.log_dedup_stream(spark, scratch_dir, folder), want)
    assert not os.path.exists(os.path.join(folder, "checkpoint", "state"))


def test_ingest_job_resumes_on_its_folder(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "job")
    _one_line_files(scratch_dir, [("a", "x.log", "one", 0)])
    S.weblog_stream_ingest(spark, scratch_dir, folder)
    _one_line_files(scratch_dir, [("b", "w.log", "two", 40)])
    assert sorted(r.log_file for r in S.weblog_stream_ingest(spark, scratch_dir, folder).collect()) == ["w.log", "x.log"]
