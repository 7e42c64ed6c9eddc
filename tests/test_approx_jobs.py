"""Approximate log jobs checked against exact answers on the test tables."""

from __future__ import annotations

import bisect
import math
import os

import pytest
from pyspark.sql import functions as F

from civitas.plans import weblog_activity as WA
from civitas.plans import weblog_reports as WR
from civitas.plans.weblog_ingest import strict_requests
from tests.conftest import data_root

DATASETS = ("sf0.01", "odd")


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_hosts_estimate_within_five_percent(spark, dataset):
    tables = os.path.join(data_root(), dataset)
    exact = {r.date: (r.requests, r.hosts) for r in WR.log_distinct_hosts_per_day(spark, tables).collect()}
    approx = {r.date: (r.requests, r.hosts_approx) for r in WA.log_distinct_hosts_approx(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    for d, (n, hosts) in exact.items():
        assert approx[d][0] == n
        assert abs(approx[d][1] - hosts) <= 0.05 * hosts


@pytest.mark.parametrize("dataset", DATASETS)
def test_size_quantiles_sit_at_the_right_ranks(spark, dataset):
    tables = os.path.join(data_root(), dataset)
    req = WR.with_day(strict_requests(spark, tables)).filter(
        (F.col("status") == 200) & F.col("size").isNotNull() & F.col("date").isNotNull())
    sizes = {}
    for r in req.select("date", "size").collect():
        sizes.setdefault(r.date, []).append(r.size)
    got = WA.log_size_quantiles_approx(spark, tables).collect()
    assert {r.date for r in got} == set(sizes)
    for r in got:
        s = sorted(sizes[r.date])
        n = len(s)
        assert r.n == n
        for value, q in ((r.p50_size, 0.5), (r.p95_size, 0.95)):
            lo, hi = bisect.bisect_left(s, value) + 1, bisect.bisect_right(s, value)
            assert lo <= hi, "estimate must be a size that occurs"
            target = q * n
            candidates = [lo, hi] + [min(max(p, lo), hi) for p in (math.floor(target), math.ceil(target))]
            assert min(abs(p - target) for p in candidates) <= 0.01 * n


@pytest.mark.parametrize("dataset", DATASETS)
def test_heavy_hitter_hosts_meet_bounds(spark, dataset):
    tables = os.path.join(data_root(), dataset)
    counts = {r.host: r["count"] for r in strict_requests(spark, tables).groupBy("host").count().collect()}
    n = sum(counts.values())
    got = {r.host: r.count_approx for r in WA.log_heavy_hitter_hosts_approx(spark, tables).collect()}
    for h, c in counts.items():
        if c >= 0.01 * n:
            assert h in got
        if c < 0.009 * n:
            assert h not in got
    for h, est in got.items():
        assert abs(est - counts[h]) <= 0.001 * n
