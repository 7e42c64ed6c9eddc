"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.session import run_folder
from civitas.sources.files import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for every
    linked node but the roots themselves.

    ``edges`` has whole numbers ``a`` and ``b``.  In turn, every node ties its
    larger neighbours, then its smaller ones, to the smallest neighbour it
    knows, until nothing changes; the number of turns grows with the logarithm
    of the longest chain.  Each turn is one stored table.
    """
    folder = run_folder(edges.sparkSession, "components")
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    pairs, before, turn = stage(pairs, f"{folder}/0"), None, 0
    while True:
        state = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return pairs
        before, turn = state, turn + 1
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("low", "node"))
        larger = (both.where("root > node").join(lowest, "node")
                  .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").select(F.explode(F.array(
            F.struct(F.col("root").alias("node"), F.col("low").alias("root")),
            F.struct("node", F.col("low").alias("root")))).alias("pair")).select("pair.*")
        pairs = stage(smaller.where("node <> root").distinct(), f"{folder}/{turn}")
