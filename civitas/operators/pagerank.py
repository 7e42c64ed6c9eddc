"""Rank the nodes of a link graph by a random walk along its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.sources.files import stage

STEPS_AT_ONCE = 8


def page_rank(links: DataFrame, folder: str, damping: float = 0.85, tolerance: float = 1e-5, page: str = "page") -> DataFrame:
    """``page`` and ``rank`` for all pages in ``links`` (``source``, ``target``, ``times``).

    A visitor follows one of a page's links with probability ``damping``, as
    often as ``times`` says, and else goes on at any page; from a page without
    links always at any page.  Ranks are the shares of time spent, and add up
    to 1.  No links give no pages.

    What visitors do on pages without links only scales all ranks alike.  So
    they are left out while ``rank = 1 + damping * (rank of linking pages by
    their share of links)`` is repeated, from 1, and the sum is set to 1 at
    the end.  Ranks only ever grow; it stops when none grew by more than
    ``tolerance`` of itself over several steps.  Links and ranks are stored
    under ``folder``, so a lost executor costs a re-read.
    """
    weight = damping * F.col("times") / F.sum("times").over(Window.partitionBy("source"))
    pages = links.select(F.explode(F.array("source", "target")).alias("source")).distinct()
    # A link without weight from each page to itself keeps pages that nothing links to.
    steps = stage(links.select("source", "target", weight.alias("weight"))
                  .unionByName(pages.select("source", F.col("source").alias("target"), F.lit(0.0).alias("weight"))), f"{folder}/links")
    ranks, turn = stage(steps.where("weight = 0").select("source", F.lit(1.0).alias("rank")), f"{folder}/0"), 0
    while True:
        turn, later = turn + 1, ranks
        for _ in range(STEPS_AT_ONCE):
            later = (steps.join(later, "source").groupBy(F.col("target").alias("source"))
                     .agg((1 + F.sum(F.col("weight") * F.col("rank"))).alias("rank")))
        later = stage(later, f"{folder}/{turn}")
        growth = later.join(ranks.withColumnRenamed("rank", "before"), "source").agg(F.max(1 - F.col("before") / F.col("rank"))).first()[0]
        ranks = later
        if growth is None or growth <= tolerance:
            break
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select(F.col("source").alias(page), (F.col("rank") / F.lit(total)).alias("rank"))
