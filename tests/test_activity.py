"""Sessions, late lines, duplicates and sketches against brute-force answers
computed in plain Python on rows the tests build.

The hosts, times and log rows here are made up for the tests.
"""

from __future__ import annotations

import datetime
import random
from collections import Counter

from pyspark.sql import functions as F

from civitas.operators.dedup import count_copies, first_occurrence
from civitas.operators.lateness import late_rows
from civitas.operators.sessions import sessionize
from civitas.operators.sketches import heavy_hitters
from tests.compare import assert_same_rows

T0 = datetime.datetime(2026, 7, 1)


def _events():
    rng = random.Random(3)
    rows = []
    # A hot host active for days with gaps around the threshold, equal times and bursts.
    t = 0
    for _ in range(3000):
        t += rng.choice([0, 1, 5, 60, 1799, 1800, 1801, 3600, 7200])
        rows.append(("hot", T0 + datetime.timedelta(seconds=t)))
    for h in range(30):
        t = rng.randint(0, 86400)
        for _ in range(rng.randint(1, 20)):
            t += rng.choice([10, 900, 1800, 1801, 5000])
            rows.append((f"h{h}", T0 + datetime.timedelta(seconds=t)))
    rows.append(("h0", None))
    rng.shuffle(rows)
    return rows


def _brute_sessions(rows, gap=1800):
    by_host = {}
    for h, t in rows:
        if t is not None:
            by_host.setdefault(h, []).append(t)
    out = []
    for h, ts in by_host.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((h, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((h, start, prev, n))
    return out


def test_sessions_match_brute_force(spark, scratch_dir):
    rows = _events()
    df = spark.createDataFrame(rows, "host string, timestamp timestamp_ntz")
    want = _brute_sessions(rows)
    assert_same_rows(sessionize(df, "host", "timestamp"), want)
    assert_same_rows(sessionize(df, "host", "timestamp"), want)


def test_late_rows_match_brute_force_across_blocks(spark, scratch_dir):
    rng = random.Random(5)
    rows = []
    for f in ("a.log", "b.log"):
        t = T0
        for i in range(1, 400):
            t += datetime.timedelta(seconds=rng.randint(0, 120))
            ts = t - datetime.timedelta(seconds=rng.choice([0, 0, 0, 30, 4000]))
            rows.append((f, i, None if i % 37 == 0 else ts))
    df = spark.createDataFrame(rows, "log_file string, line_no bigint, timestamp timestamp_ntz")
    want = []
    for f in ("a.log", "b.log"):
        clock = None
        for _, i, ts in sorted(r for r in rows if r[0] == f):
            if ts is not None and clock is not None and ts < clock:
                want.append((f, i, ts, int((clock - ts).total_seconds())))
            if ts is not None and (clock is None or ts > clock):
                clock = ts
    assert_same_rows(late_rows(df, "log_file", "line_no", "timestamp", block=16), want)
    assert_same_rows(late_rows(df, "log_file", "line_no", "timestamp", block=7, stage_dir=scratch_dir), want)


def test_first_occurrence_and_copies(spark):
    rows = [("x", "b.log", 1), ("x", "a.log", 9), ("y", "a.log", 2), ("x", "a.log", 3), ("", "c.log", 1)]
    df = spark.createDataFrame(rows, "value string, log_file string, line_no bigint")
    got = first_occurrence(df, "value", ["log_file", "line_no"])
    assert_same_rows(got, [("x", "a.log", 3, 3), ("y", "a.log", 2, 1), ("", "c.log", 1, 1)])
    dup = spark.createDataFrame([(1, None), (1, None), (2, "a")], "a int, b string")
    assert_same_rows(count_copies(dup), [(1, None, 2), (2, "a", 1)])


def test_heavy_hitters_meet_their_guarantees(spark, scratch_dir):
    rng = random.Random(11)
    hosts = ["proxy"] * 3000 + ["big"] * 400 + ["edge"] * 96 + ["near"] * 85
    hosts += [f"c{rng.randint(0, 5000)}" for _ in range(6419)]
    rng.shuffle(hosts)
    df = spark.createDataFrame([(h,) for h in hosts], "host string").repartition(6)
    n = len(hosts)
    exact = Counter(hosts)
    got = {r.host: r.count_approx for r in heavy_hitters(df, "host").collect()}
    for h, c in exact.items():
        if c >= 0.01 * n:
            assert h in got
        if c < 0.009 * n:
            assert h not in got
    for h, est in got.items():
        assert abs(est - exact[h]) <= 0.001 * n


def test_approx_distinct_within_five_percent(spark):
    rows = [(d, f"h{i % (d * 700 + 50)}") for d in range(1, 6) for i in range(8000)]
    df = spark.createDataFrame(rows, "d int, host string")
    got = df.groupBy("d").agg(F.approx_count_distinct("host", 0.01).alias("a"),
                              F.count_distinct("host").alias("e")).collect()
    for r in got:
        assert abs(r.a - r.e) <= 0.05 * r.e
