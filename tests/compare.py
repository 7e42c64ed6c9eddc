"""Order-insensitive comparison of a Spark result with expected rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_df, duck_rows, ordered: bool = False):
    got = [tuple(r) for r in spark_df.collect()]
    want = [tuple(r) for r in duck_rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if ordered:
        g = [tuple(_norm(x) for x in r) for r in got]
        w = [tuple(_norm(x) for x in r) for r in want]
        assert g == w
    else:
        gc, wc = normalized(got), normalized(want)
        if gc != wc:
            missing = list((wc - gc).items())[:5]
            extra = list((gc - wc).items())[:5]
            raise AssertionError(f"rows differ; missing {missing}; unexpected {extra}")
