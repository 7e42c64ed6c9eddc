"""The combined report jobs agree with the single reports they bundle."""

from __future__ import annotations

import os

from civitas.plans import census_exercises as CE
from civitas.plans import census_load as CL
from civitas.plans import census_reports as CR
from civitas.plans import weblog_activity as WA
from civitas.plans.weblog_ingest import strict_requests
from civitas.sources.tables import read_table
from tests.conftest import data_root


def test_traffic_reports_bundle_the_nine_reports(spark):
    tables = os.path.join(data_root(), "sf0.01")
    requests = strict_requests(spark, tables)
    long = WA.traffic_reports(requests).collect()
    for name, build, key, measure in WA.TRAFFIC_REPORTS:
        want = [(None if r[key] is None else str(r[key]), r[measure]) for r in build(requests).collect()]
        got = sorted(((r.key, r.value) for r in long if r.report == name), key=str)
        assert got == sorted(want, key=str), name
        ranks = sorted(r.rank for r in long if r.report == name)
        assert ranks == list(range(1, len(want) + 1))


def test_exercise_manifest_counts_match_single_jobs(spark, scratch_dir):
    tables = os.path.join(data_root(), "sf0.01")
    lines = read_table(spark, tables, "census_lines")
    manifest = {(r.exercise, r.report): r.rows for r in CE.run_census_exercises(spark, lines, scratch_dir).collect()}
    loaded = CL.census_csv_load(spark, tables)
    assert manifest[("6.6", "constant_column")] == loaded.count()
    assert manifest[("6.16", "partitioned_csv")] == loaded.count()
    assert manifest[("6.17", "partitioned_parquet")] == loaded.count()
    assert manifest[("6.4", "count_distinct_barrios")] == 1
    assert manifest[("6.14", "pivot_women_by_age")] == CR.women_by_age(loaded).count()
    assert manifest[("6.9", "held_in_memory")] == loaded.count() and manifest[("6.11", "left_in_memory")] == 0
    assert manifest[("6.10", "population_totals")] == loaded.select("DESC_DISTRITO", "DESC_BARRIO").distinct().count()
    assert len(manifest) == 16


def test_pivot_all_districts_matches_grouped_sums(spark):
    from pyspark.sql import functions as F
    tables = os.path.join(data_root(), "odd")
    table = CR.census_pivot_all_districts(spark, tables)
    trimmed = CR.trimmed_census(spark, tables)
    districts = sorted(r[0] for r in trimmed.select("DESC_DISTRITO").distinct().collect())
    # A name that repeats an earlier one but for letter case has a numbered suffix.
    lower = [d.lower() for d in districts]
    names = [d + (f"_{lower[:i].count(d.lower()) + 1}" if d.lower() in lower[:i] else "") for i, d in enumerate(districts)]
    assert table.columns == ["COD_EDAD_INT"] + names
    cells = {(r.COD_EDAD_INT, r.DESC_DISTRITO): r.s for r in
             trimmed.groupBy("COD_EDAD_INT", "DESC_DISTRITO").agg(F.sum("ESPANOLESMUJERES").alias("s")).collect()}
    rows = table.collect()
    assert [r.COD_EDAD_INT for r in rows] == sorted({a for a, _ in cells}, key=lambda a: (a is not None, a))
    for r in rows:
        for name, d in zip(names, districts):
            assert r[name] == cells.get((r.COD_EDAD_INT, d))
