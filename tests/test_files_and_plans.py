"""File layouts and round trips, and the shape of the physical plans.

The rows here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from civitas.plans import census_load as CL
from civitas.plans import weblog_activity as WA
from civitas.plans import weblog_ingest as WI
from civitas.plans import weblog_reports as WR
from tests.compare import assert_same_rows
from tests.conftest import data_root

SMALL = "sf0.001"


def _tables():
    return os.path.join(data_root(), SMALL)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partitioned_parquet_layout_and_overwrite(spark, scratch_dir):
    out = os.path.join(scratch_dir, "padron")
    first = CL.export_partitioned_parquet(spark, _tables(), out)
    districts = sorted(d for d in os.listdir(out) if not d.startswith(("_", ".")))
    assert districts and all(d.startswith("DESC_DISTRITO=") for d in districts)
    inner = [d for d in os.listdir(os.path.join(out, districts[-1])) if not d.startswith(("_", "."))]
    assert inner and all(d.startswith("DESC_BARRIO=") for d in inner)
    assert first.columns[-2:] == ["DESC_DISTRITO", "DESC_BARRIO"]
    n = first.count()
    again = CL.export_partitioned_parquet(spark, _tables(), out)
    assert again.count() == n
    raw = spark.read.parquet(os.path.join(_tables(), "census.parquet"))
    assert n == raw.count()


def test_partitioned_csv_round_trip(spark, scratch_dir):
    out = os.path.join(scratch_dir, "padron_csv")
    back = CL.export_partitioned_csv(spark, _tables(), out)
    raw = spark.read.parquet(os.path.join(_tables(), "census.parquet"))
    want = raw.select(*[c for c in back.columns if not c.startswith("DESC_")],
                      F.trim("DESC_DISTRITO").alias("DESC_DISTRITO"), F.trim("DESC_BARRIO").alias("DESC_BARRIO"))
    assert_same_rows(back, want.collect())
    with open(next(os.path.join(r, f) for r, _, fs in os.walk(out) for f in fs if f.endswith(".csv"))) as fh:
        first_line = fh.readline()
    assert not first_line.startswith("COD_DISTRITO")


def test_lenient_export_refuses_existing_target(spark, scratch_dir):
    target = os.path.join(scratch_dir, "csv")
    parsed = WI.export_lenient_csv(spark, _tables(), target, os.path.join(scratch_dir, "stage1"))
    files = [f for f in os.listdir(target) if f.endswith(".csv")]
    assert files
    with open(os.path.join(target, files[0])) as fh:
        assert fh.readline().strip() == "host,timestamp,method,resource,protocol,status,size"
    assert parsed.count() == spark.read.parquet(os.path.join(_tables(), "access_lines.parquet")).count()
    report = spark.read.parquet(os.path.join(scratch_dir, "stage1", "protocol_counts"))
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, WI.log_protocol_counts_lenient(spark, _tables()).collect()))
    with pytest.raises(Exception):
        WI.export_lenient_csv(spark, _tables(), target, os.path.join(scratch_dir, "stage2"))


def test_by_day_export_prunes_partitions(spark, scratch_dir):
    out = os.path.join(scratch_dir, "by_day")
    table = WI.export_by_day(spark, _tables(), out)
    assert any(d == "date=__HIVE_DEFAULT_PARTITION__" for d in os.listdir(out))
    one_day = table.filter(F.col("date") == "2026-07-04")
    scan = [line for line in _plan(one_day).splitlines() if "FileScan" in line][0]
    assert "PartitionFilters: [" in scan and "2026-07-04" in scan.split("PartitionFilters: [")[1].split("]")[0]
    assert dict(table.dtypes)["date"] == "string"
    assert table.filter(F.col("date").isNull()).count() == table.filter(F.col("timestamp").isNull()).count()


def test_top_k_reports_use_take_ordered(spark):
    plan = _plan(WR.log_top_hosts(spark, _tables()))
    assert "TakeOrderedAndProject" in plan


def test_top_per_day_limits_before_shuffle(spark):
    df = WR.log_top_resources_per_day(spark, _tables())
    df.collect()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [WR.log_404_per_day, WR.log_status_by_day, WA.log_file_summary,
                                 WI.log_parse_failures, WR.log_distinct_hosts_per_day])
def test_core_reports_stay_in_the_jvm(spark, job):
    plan = _plan(job(spark, _tables()))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_report_scans_read_only_needed_columns(spark):
    plan = _plan(WR.log_protocol_counts(spark, _tables()))
    assert "ReadSchema: struct<value:string" in plan
    census_plan = _plan(CL.census_month_change(spark, _tables()))
    assert "PushedFilters: [IsNotNull(COD_SECCION)]" in census_plan


def test_parse_counts_are_observed(spark):
    from civitas.operators.logparse import parse_log_strict
    lines = spark.createDataFrame([("garbage",), ('h - - [01/Jul/2026:00:00:00 -0400] "GET / HTTP/1.0" 200 1',)],
                                  "value string")
    parsed = parse_log_strict(lines, metrics="test_parse_metrics")
    parsed.collect()
    assert parsed.count() == 2


def test_group_total_avoids_window_partitions(spark):
    from civitas.operators import census as C
    rows = [("A", "x", 1), ("A", "x", 2), ("B", None, 5)]
    df = spark.createDataFrame(rows, "DESC_DISTRITO string, DESC_BARRIO string, ESPANOLESHOMBRES int")
    joined = C.with_group_total(df, ["DESC_BARRIO", "DESC_DISTRITO"], "ESPANOLESHOMBRES")
    windowed = C.with_group_total(df, ["DESC_BARRIO", "DESC_DISTRITO"], "ESPANOLESHOMBRES", method="window")
    assert "Window" not in _plan(joined) and "HashAggregate" in _plan(joined)
    assert "Window" in _plan(windowed)


def test_sessions_order_only_bounded_partitions(spark):
    plan = _plan(WA.log_host_sessions(spark, _tables()))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("__b" in line for line in windows)
