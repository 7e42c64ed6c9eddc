"""Tables made for publication tell nothing that they must keep."""

from __future__ import annotations

import hashlib
import hmac
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitas.functions.pseudonyms import pseudonym
from civitas.plans.census_checks import census_small_count_protection
from civitas.plans.weblog_referrers import combined_requests, weblog_pseudonymous_export
from tests.conftest import data_root, duck_for

SECRET = b"made up for this test only"


def test_pseudonyms_are_keyed_hashes(spark):
    names = ["", "a.example", "A.example", "señal", None]
    got = spark.createDataFrame([(n,) for n in names], "name string").select("name", pseudonym("name", SECRET)).collect()
    assert dict(got) == {n: None if n is None else hmac.new(SECRET, n.encode(), hashlib.sha256).hexdigest() for n in names}
    with pytest.raises(ValueError):
        pseudonym("name", b"short")


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_visitors_stand_for_hosts_and_queries_are_gone(spark, dataset):
    tables_dir = os.path.join(data_root(), dataset)
    out, requests = weblog_pseudonymous_export(spark, tables_dir, SECRET), combined_requests(spark, tables_dir)
    same = ["log_file", "line_no", "timestamp", "method", "protocol", "status", "size", "user_agent"]
    assert out.select(same).exceptAll(requests.select(same)).isEmpty() and out.count() == requests.count()
    keys = ["log_file", "line_no"]
    pairs = out.select(*keys, "visitor").join(requests.select(*keys, "host").distinct(), keys).select("host", "visitor").distinct()
    assert pairs.count() == pairs.select("host").distinct().count() == pairs.select("visitor").distinct().count() > 1
    assert out.where(F.col("resource").contains("?") | F.col("referrer").contains("?")).isEmpty()
    assert out.where("referrer is null").count() == requests.where("referrer is null").count()
    other = weblog_pseudonymous_export(spark, tables_dir)
    assert other.join(out, "visitor", "left_semi").isEmpty()


def totals_of(tables):
    """Cells, row totals, column totals and grand total of many tables at once."""
    return np.concatenate([tables.reshape(len(tables), -1), tables.sum(2), tables.sum(1), tables.sum((1, 2))[:, None]], axis=1)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_published_register_shows_true_totals(spark, dataset):
    tables_dir = os.path.join(data_root(), dataset)
    rows = {tuple(r)[:4]: r.foreign for r in census_small_count_protection(spark, tables_dir).collect()}
    want = duck_for(tables_dir).execute("""
        WITH c AS (SELECT COD_DISTRITO AS d, COD_BARRIO AS b, CASE WHEN COD_EDAD_INT > 100 THEN 100 ELSE CAST(floor(COD_EDAD_INT / 5) * 5 AS INT) END AS a,
                     greatest(coalesce(EXTRANJEROSHOMBRES, 0), 0) + greatest(coalesce(EXTRANJEROSMUJERES, 0), 0) AS n FROM census)
        SELECT 'cell', d, b, a, sum(n) FROM c GROUP BY ALL UNION ALL SELECT 'barrio', d, b, NULL, sum(n) FROM c GROUP BY ALL
        UNION ALL SELECT 'age', NULL, NULL, a, sum(n) FROM c GROUP BY ALL UNION ALL SELECT 'city', NULL, NULL, NULL, sum(n) FROM c""").fetchall()
    assert len(rows) == len(want)
    for *key, n in want:
        shown = rows[tuple(key)]
        assert shown is None if 1 <= n < 5 else shown in (None, n)
    assert sum(n is None for n in rows.values()) < len(rows)
