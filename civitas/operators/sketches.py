"""Approximate summaries for very large logs.

* ``approx_distinct``: HyperLogLog++ distinct counts (JVM aggregate).
* ``approx_quantiles``: ``percentile_approx`` quantile digests (JVM aggregate).
* ``heavy_hitters``: frequent-item sketches of fixed size (JVM aggregate).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_GROUPS = 64


def approx_distinct(col: str, rsd: float = 0.01) -> Column:
    """Aggregate: estimated distinct values of ``col`` (HyperLogLog++).

    The relative standard error is ``rsd``; 0.01 keeps a 5% error bound five
    standard errors away.  Each task ships one fixed-size sketch per group.
    """
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(col: str, quantiles: Sequence[float], accuracy: int = 1000) -> Column:
    """Aggregate: estimated quantiles of ``col`` as an array.  Each answer is
    a value that occurs in the group, at a rank within ``n / accuracy`` of
    its target; partial digests are merged, so no group is sorted whole."""
    return F.percentile_approx(col, list(quantiles), accuracy)


def heavy_hitters(df: DataFrame, col: str, support: float = 0.01, epsilon: float = 0.0005,
                  out: str = "count_approx") -> DataFrame:
    """Values of ``col`` held by at least ``support`` of all rows, with
    estimated counts, from one pass over ``df``.

    Estimates are off by at most ``epsilon`` of all rows, so every value with
    ``support`` is returned and none with less than ``support - 2 * epsilon``.
    Sketches are combined in two levels, so no task merges all of them.
    """
    # The sketch's error is 3.5 / items tracked, and it takes powers of two well.
    items = 1 << math.ceil(math.log2(3.5 / epsilon))
    group = F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("group")
    parts = df.select(group, F.col(col).cast("string").alias(col)).groupBy("group").agg(
        F.expr(f"approx_top_k_accumulate({col}, {items})").alias("sketch"), F.count(F.lit(1)).alias("rows"))
    whole = parts.agg(F.expr(f"approx_top_k_combine(sketch, {items})").alias("sketch"), F.sum("rows").alias("rows"))
    top = whole.select("rows", F.explode(F.expr(f"approx_top_k_estimate(sketch, {math.ceil(1 / (support - epsilon))})")).alias("top"))
    return top.select(F.col("top.item").alias(col), F.col("top.count").alias(out), "rows").where(
        F.col(out) >= F.lit(support - epsilon) * F.col("rows")).drop("rows")
