"""Readers and layout helpers on small files the tests write.

The file contents are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from civitas.operators import census as C
from civitas.operators.layout import cached, repartition_by_keys
from civitas.operators.logparse import parse_log_strict
from civitas.sources.delimited import read_delimited
from civitas.sources.tables import query_view, read_lines

CSV = """DESC_DISTRITO;COD_BARRIO;DESC_BARRIO;COD_EDAD_INT;ESPANOLESHOMBRES;ESPANOLESMUJERES;EXTRANJEROSHOMBRES;EXTRANJEROSMUJERES
"CENTRO  ";"1";"NORTE  ";"0";"2";"1";"1";""
"RETIRO  ";"2";"NORTE  ";"0";"3";"1";"4";"0"
"BARAJAS ";"3";"SUR    ";"0";"5";"1";"";
"""


def test_read_delimited_with_header_and_empty_values(spark, scratch_dir):
    path = os.path.join(scratch_dir, "padron.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(CSV)
    df = read_delimited(spark, path, schema=C.census_schema_ddl().replace("COD_DISTRITO INT, ", "")
                        .replace("COD_SECCION BIGINT, ", ""))
    rows = C.trim_strings(df).collect()
    assert len(rows) == 3
    assert rows[0].EXTRANJEROSMUJERES == 0
    assert rows[2].EXTRANJEROSHOMBRES == 0 and rows[2].EXTRANJEROSMUJERES is None
    assert rows[1].DESC_DISTRITO == "RETIRO"
    inferred = read_delimited(spark, path)
    assert dict(inferred.dtypes)["COD_BARRIO"] == "int"


def test_read_lines_keeps_one_row_per_line(spark, scratch_dir):
    path = os.path.join(scratch_dir, "access.log")
    lines = ['h - - [01/Jul/2026:00:00:00 -0400] "GET / HTTP/1.0" 200 1', "", "junk"]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    df = read_lines(spark, path)
    assert df.columns == ["value"]
    assert [r.value for r in df.collect()] == lines
    assert parse_log_strict(df).filter(F.col("protocol") == "Unknown").count() == 2


def test_query_view_and_layout_change_no_result(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "k string, v int")
    want = sorted(map(tuple, df.groupBy("k").sum("v").collect()))
    assert sorted(map(tuple, repartition_by_keys(df, ["k"]).groupBy("k").sum("v").collect())) == want
    with cached(df) as hot:
        assert sorted(map(tuple, hot.groupBy("k").sum("v").collect())) == want
        assert hot.storageLevel.useMemory
    assert not df.storageLevel.useMemory
    got = query_view(df, "kv", "SELECT count(DISTINCT k) AS n FROM kv").first().n
    assert got == 2
