"""Duplicate handling: keep one row per distinct value, counting copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_copies(df: DataFrame, cols: Sequence[str] | None = None, out: str = "copies") -> DataFrame:
    """One row per distinct row of ``cols`` (default all), NULL equal to NULL,
    with the number of rows equal to it."""
    cols = list(cols or df.columns)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(out))


def first_occurrence(df: DataFrame, value: str | Sequence[str], order: Sequence[str],
                     copies: str | None = "copies") -> DataFrame:
    """One row per distinct ``value`` with the ``order`` columns of its first
    occurrence (smallest in that column order) and, optionally, its copies.

    Repeats that agree in all but the last of ``order`` are folded first, by
    hash; only one row of each such group goes into the minimum of a struct,
    which needs a sort.
    """
    value = [value] if isinstance(value, str) else list(value)
    *before, last = order
    folded = df.groupBy(*value, *before).agg(F.min(last).alias(last), F.count(F.lit(1)).alias("__copies"))
    aggs = [F.min(F.struct(*order)).alias("__first")] + ([F.sum("__copies").alias(copies)] if copies else [])
    grouped = folded.groupBy(*value).agg(*aggs)
    return grouped.select(*value, *[F.col("__first")[c].alias(c) for c in order],
                          *([copies] if copies else []))
