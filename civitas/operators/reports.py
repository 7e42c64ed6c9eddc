"""Grouped counts and ranked reports.

Every report is a hash aggregation with map-side partial aggregation, so a
hot key (one proxy host, one busy day) is pre-counted in each task before
the shuffle.  A ranked report with a cut becomes ``TakeOrderedAndProject``:
each task keeps its own top rows and no full sort happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str] | str, out: str = "count") -> DataFrame:
    """Rows per distinct key (NULL forms its own group)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def ranking(by: Sequence[str], ties: Sequence[str]) -> list[Column]:
    """Sort order: ``by`` descending with NULLs after numbers, then ``ties``
    ascending with NULLs last, so equal measures come in a fixed order."""
    return ([F.col(c).desc_nulls_last() for c in by]
            + [F.col(c).asc_nulls_last() for c in ties])


def rank_desc(df: DataFrame, by: Sequence[str] | str, ties: Sequence[str] | str = (),
              n: int | None = None) -> DataFrame:
    """Order by ``by`` descending, break ties on ``ties``; keep the top ``n``."""
    by = [by] if isinstance(by, str) else list(by)
    ties = [ties] if isinstance(ties, str) else list(ties)
    ordered = df.orderBy(*ranking(by, ties))
    return ordered.limit(n) if n is not None else ordered


def top_k_per_group(df: DataFrame, group: Sequence[str] | str, by: str, ties: Sequence[str] | str,
                    k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` best rows of each group, numbered 1..k without gaps.

    The filter on ``row_number`` lets Spark insert a partial per-group limit
    before the shuffle, so no group ships more than ``k`` rows from a task.
    """
    group = [group] if isinstance(group, str) else list(group)
    ties = [ties] if isinstance(ties, str) else list(ties)
    w = Window.partitionBy(*group).orderBy(*ranking([by], ties))
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k))
