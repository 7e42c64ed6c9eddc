"""Census loading, totals, joins, pivots and shares on a hand-written export.

The register rows here are made up for the tests.
"""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from civitas.operators import census as C
from civitas.plans.census_exercises import exercise_reports
from civitas.plans.census_load import load_census_lines, load_rejects
from civitas.plans.census_reports import women_by_age
from civitas.sources.delimited import CENSUS_HEADER

HEADER = ("DESC_DISTRITO;COD_BARRIO;DESC_BARRIO;COD_EDAD_INT;ESPANOLESHOMBRES;ESPANOLESMUJERES;"
          "EXTRANJEROSHOMBRES;EXTRANJEROSMUJERES")
RECORDS = [
    '"CENTRO  ";"1";"NORTE  ";"0";"2";"1";"1";""',
    '"RETIRO  ";"2";"NORTE  ";"0";"3";"1";"4";"0"',
    '"BARAJAS ";"3";"SUR    ";"0";"5";"1";"";',
    '"CENTRO  ";"1";"NORTE  ";"1";"7";"4";"1";"0"',
    '"CENTRO  ";"1";"NORTE  ";"2";"0";"0";"0";"0"',
    '"RETIRO  ";"2";"NORTE  ";"2";"0";"";"0";"0"',
    '"BARAJAS ";"3";"SUR    ";"2";"0";"0";"0";',
]


def _export(spark, records=RECORDS, header=HEADER):
    rows = [("f1.csv", 1, header)] + [("f1.csv", i + 2, r) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "export_file string, line_no bigint, value string")


def _padron(spark):
    return load_census_lines(_export(spark))


def test_load_reads_quoted_empty_as_zero_and_unquoted_as_null(spark):
    rows = _padron(spark).collect()
    assert len(rows) == 7
    barajas = [r for r in rows if r.DESC_DISTRITO == "BARAJAS"]
    assert [r.EXTRANJEROSMUJERES for r in barajas] == [None, None]
    assert barajas[0].EXTRANJEROSHOMBRES == 0
    assert rows[0].EXTRANJEROSMUJERES == 0
    assert {r.DESC_BARRIO for r in rows} == {"NORTE", "SUR"}
    assert rows[0].COD_DISTRITO is None and rows[0].COD_SECCION is None


def test_load_pads_numbers_cuts_short_records_and_ignores_extra_fields(spark):
    records = ['"1";"A  ";"2";" B ";"100";"3";"7  ";" 8";"";"x"',
               '"1";"A";"2"',
               '"1";"A";"2";"B";"100";"3";"1";"2";"3";"4";"EXTRA"',
               '']
    rows = load_census_lines(_export(spark, records, CENSUS_HEADER)).collect()
    assert len(rows) == 3
    first, short, extra = rows
    assert (first.DESC_DISTRITO, first.DESC_BARRIO) == ("A", "B")
    assert (first.ESPANOLESHOMBRES, first.ESPANOLESMUJERES, first.EXTRANJEROSHOMBRES) == (7, 8, 0)
    assert first.EXTRANJEROSMUJERES is None
    assert short.COD_BARRIO == 2 and short.DESC_BARRIO is None and short.EXTRANJEROSMUJERES is None
    assert extra.EXTRANJEROSMUJERES == 4


def test_rejects_flag_invalid_records_but_not_the_header(spark):
    records = ['"1";"A";"2";"B";"100";"3";"1";"2";"3";"4"',
               '"1";"A";"2";"B";"100";"3";"1";"2";"3";"4";"X"',
               '"1";"A"',
               '',
               '"1";"A";"2";"B";"100";"3";"1.5";"2";"3";"4"',
               '"1";"A;B";"2";"B";"100";"3";"";"  2 ";;"4"']
    # The whole line must be a record, to its last character.
    records += [records[0] + "\n", "x" + records[0]]
    lines = _export(spark, records, CENSUS_HEADER)
    bad = sorted(r.line_no for r in load_rejects(lines).collect())
    assert bad == [3, 4, 5, 6, 8, 9]


def test_neighbourhood_pairs_and_names(spark):
    p = _padron(spark)
    assert p.select("COD_BARRIO", "DESC_BARRIO").distinct().count() == 3
    assert p.select(F.count_distinct("DESC_BARRIO")).first()[0] == 2


def test_population_totals_order(spark):
    p = _padron(spark)
    totals = C.population_totals(p).orderBy(
        F.col("total_extranjerosmujeres").desc_nulls_last(), F.col("total_extranjeroshombres").desc_nulls_last())
    assert [tuple(r) for r in totals.collect()] == [
        ("RETIRO", "NORTE", 3, 1, 4, 0), ("CENTRO", "NORTE", 9, 5, 2, 0), ("BARAJAS", "SUR", 5, 1, 0, None)]


def test_join_by_name_repeats_and_full_key_equals_window(spark):
    p = _padron(spark)
    keys = ["DESC_BARRIO", "DESC_DISTRITO"]
    by_name = C.join_group_total(p, keys, "ESPANOLESHOMBRES", on=["DESC_BARRIO"])
    assert by_name.count() == 12
    assert by_name.columns[-2:] == ["DESC_DISTRITO_group", "total_espanoleshombres"]
    full = C.join_group_total(p, keys, "ESPANOLESHOMBRES")
    window = C.with_group_total(p, keys, "ESPANOLESHOMBRES", method="window")
    joined = C.with_group_total(p, keys, "ESPANOLESHOMBRES")
    assert full.count() == 7
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, window.collect())) \
        == sorted(map(tuple, joined.collect()))


def test_full_key_join_matches_null_names(spark):
    rows = [("A", None, 1), ("A", None, 2), (None, "X", 5), ("A", "X", 7)]
    df = spark.createDataFrame(rows, "DESC_DISTRITO string, DESC_BARRIO string, ESPANOLESHOMBRES int")
    got = C.with_group_total(df, ["DESC_BARRIO", "DESC_DISTRITO"], "ESPANOLESHOMBRES").collect()
    assert sorted((r.DESC_DISTRITO or "", r.DESC_BARRIO or "", r.total_espanoleshombres) for r in got) == [
        ("", "X", 5), ("A", "", 3), ("A", "", 3), ("A", "X", 7)]
    by_name = C.join_group_total(df, ["DESC_BARRIO", "DESC_DISTRITO"], "ESPANOLESHOMBRES", on=["DESC_BARRIO"])
    assert by_name.count() == 4


def test_pivot_and_shares(spark):
    table = women_by_age(_padron(spark))
    assert table.columns == ["COD_EDAD_INT", "BARAJAS", "CENTRO", "RETIRO"]
    assert [tuple(r) for r in table.collect()] == [(0, 1, 1, 1), (1, None, 4, None), (2, 0, 0, 0)]
    shares = C.with_row_shares(table).collect()
    assert shares[0][4:] == (33.33, 33.33, 33.33)
    assert shares[1][4:] == (None, None, None)
    assert shares[2][4:] == (None, None, None)


def test_pivot_keeps_absent_district_column(spark):
    p = _padron(spark).filter(F.col("DESC_DISTRITO") != "RETIRO")
    table = women_by_age(p)
    assert table.columns == ["COD_EDAD_INT", "BARAJAS", "CENTRO", "RETIRO"]
    assert all(r.RETIRO is None for r in table.collect())


def test_rounded_percent_is_exact_half_up(spark):
    rng = random.Random(7)
    pairs = [(23, 4000), (1, 8), (1, 3), (2, 3), (0, 5), (5, 0), (None, 3)]
    pairs += [(rng.randint(0, 10 ** 6), rng.randint(1, 10 ** 7)) for _ in range(2000)]
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    got = df.select(C.rounded_percent(F.col("a"), F.col("b")).alias("r")).collect()
    for (a, b), row in zip(pairs, got):
        if a is None or b == 0:
            assert row.r is None
            continue
        want = (Decimal(100 * a) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) \
            if b < 10 ** 4 else None
        hundredths, rest = divmod(10000 * a, b)
        rounded = hundredths + (1 if 2 * rest >= b else 0)
        assert row.r == rounded / 100, (a, b)
        if want is not None:
            assert row.r == float(want), (a, b)
    assert got[0].r == 0.58


def test_trim_removes_only_spaces(spark):
    df = spark.createDataFrame([("  A\t ", " B  ", 1)], "DESC_DISTRITO string, DESC_BARRIO string, n int")
    row = C.trim_strings(df).first()
    assert (row.DESC_DISTRITO, row.DESC_BARRIO, row.n) == ("A\t", "B ", 1)
    assert C.trim_strings(df, ["desc_distrito"]).first().DESC_BARRIO == " B  "


def test_exercise_answers_build(spark):
    answers = exercise_reports(spark, _padron(spark))
    names = [n for _, n, _ in answers]
    assert "women_shares_by_age" in names and "join_by_name" in names
    counts = {n: df.count() for _, n, df in answers}
    assert counts["neighbourhoods"] == 3 and counts["join_by_name"] == 12 and counts["window_total"] == 7
