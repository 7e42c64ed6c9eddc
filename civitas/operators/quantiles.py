"""Exact quantiles of whole numbers, without sorting rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUES_PER_BLOCK = 4096


def exact_quantiles(df: DataFrame, columns: Sequence[str], percents: Sequence[int]) -> DataFrame:
    """One row per ``percent`` with, for each column, the smallest value that at
    least so many percent of its values do not exceed.  NULLs are left out;
    without any value there are no rows.

    Values are counted first.  Blocks of neighbouring values are then added up
    in order, and the values inside each block counted on from there.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("bigint").alias("value"))
                                 for c in columns]))
    counts = (df.select(values.alias("v")).select("v.*").filter("value IS NOT NULL")
              .groupBy("name", "value", F.floor(F.col("value") / VALUES_PER_BLOCK).alias("block"))
              .agg(F.count(F.lit(1)).alias("n")))
    column = Window.partitionBy("name")
    blocks = (counts.groupBy("name", "block").agg(F.sum("n").alias("in_block"))
              .select("name", "block", F.sum("in_block").over(column).alias("total"),
                      (F.sum("in_block").over(column.orderBy("block")) - F.col("in_block")).alias("before")))
    inside = Window.partitionBy("name", "block").orderBy("value")
    reached = counts.join(blocks, ["name", "block"]).select(
        "name", "value", "total", (F.col("before") + F.sum("n").over(inside)).alias("up_to"))
    percent = F.explode(F.filter(F.array(*map(F.lit, percents)), lambda p: F.col("up_to") * 100 >= p * F.col("total")))
    return (reached.select("name", "value", percent.alias("percent")).groupBy("percent")
            .agg(*[F.min(F.when(F.col("name") == c, F.col("value"))).alias(c) for c in columns]))
