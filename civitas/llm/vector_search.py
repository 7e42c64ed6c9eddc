"""Exact search for the highest inner products.

Vectors are cut into blocks of falling length.  A query first meets the block
of the longest vectors, which gives it a score to beat.  It then visits only
blocks whose longest vector could still reach that score; inside a block the
cosine needed decides how vectors are ruled out: by their length when little
is needed, by the query's strongest coordinate when much is.  What is left is
scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.session import run_folder
from civitas.sources.files import stage

# Vectors in a block, and queries that meet a block in one task.
BLOCK_ROWS = 4096
QUERY_ROWS = 2048
# Cosine above which one coordinate rules out more vectors than their length.
COORDINATE_COSINE = 0.5
SLACK = 1e-6  # for rounding in the bounds; scores themselves are exact


def block_matches(queries: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of one block for each query that can still use them.

    ``queries`` has ``vec_id``, ``vector`` and ``least``, the score to reach.
    Products are exact while they stay below 2**53.  Of rows with one id only
    the best takes a place.
    """
    ids = block["vec_id"].to_numpy()
    repeated = len(np.unique(ids)) < len(ids)
    vectors = np.stack(block["vector"].to_numpy()).astype(np.float64)
    length = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-length, kind="stable")
    ids, vectors, length = ids[order], vectors[order], length[order]
    unit = vectors / np.maximum(length, 1e-300)[:, None]
    out = []
    for query, vector, least in zip(queries["vec_id"], queries["vector"], queries["least"]):
        vector = np.asarray(vector, dtype=np.float64)
        own = np.linalg.norm(vector)
        needed = least / max(own * length[0], 1e-300) if np.isfinite(least) else -1.0
        if needed > 1 + SLACK:
            continue
        # Longest first, so the vectors long enough are the first ones.
        reach = len(ids) if least <= 0 else int(np.searchsorted(-length * own * (1 + SLACK), -least, side="right"))
        rows = np.arange(reach)
        if needed > COORDINATE_COSINE:
            strongest = int(np.abs(vector).argmax())
            at = vector[strongest] / own
            spread = np.sqrt(max(0.0, (1 - min(needed, 1) ** 2) * (1 - at ** 2)))
            beside = unit[:reach, strongest]
            # A vector within the needed angle of the query lies this near it in every coordinate.
            low = at * needed - spread if at > 0 else -1.0
            high = at * needed + spread if at < 0 else 1.0
            rows = np.flatnonzero((beside >= low - SLACK) & (beside <= high + SLACK))
        scores = vectors[rows] @ vector
        good = (scores >= least) & (ids[rows] != query)
        scores, found = scores[good], ids[rows[good]]
        if repeated:
            by_id = np.lexsort((-scores, found))
            by_id = by_id[np.unique(found[by_id], return_index=True)[1]]
            scores, found = scores[by_id], found[by_id]
        if len(scores) > k:  # only scores that reach the k-th best take part in the ordering
            good = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
            scores, found = scores[good], found[good]
        best = np.lexsort((found, -scores))[:k]
        out.append(pd.DataFrame({"query_id": query, "vec_id": found[best], "score": scores[best].astype(np.int64)}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)


def _search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Meet ``queries``, each with its ``group`` and the ``block`` to visit, with
    the blocks of ``vectors``, which go to the groups from ``first_group`` to ``last_group``."""
    sent = vectors.withColumn("group", F.explode(F.sequence("first_group", "last_group")))

    def match(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        return block_matches(left, right, k)

    return (queries.groupBy("block", "group").cogroup(sent.groupBy("block", "group"))
            .applyInPandas(match, "query_id bigint, vec_id bigint, score bigint"))


def _visits(queries: DataFrame, longest: list[tuple[int, float]]) -> DataFrame:
    """One row for each query and block that could still improve its result."""
    blocks = np.array([b for b, _ in longest], dtype=np.int32)
    lengths = np.array([x for _, x in longest])  # falling

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            reach = [int((lengths * own * (1 + SLACK) >= least).sum())
                     for own, least in zip(batch["length"], batch["least"])]
            for start in range(0, len(batch), 100):
                part, own = batch.iloc[start:start + 100], reach[start:start + 100]
                rows = part.loc[part.index.repeat(own), ["vec_id", "vector", "least", "group"]]
                yield rows.assign(block=np.concatenate([blocks[:n] for n in own]))

    return queries.mapInPandas(visit, "vec_id bigint, vector array<bigint>, least double, group int, block int")


def _best(matches: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    pairs = matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have ``vec_id`` and ``vector`` (an array of whole numbers, all
    of one size); a row never matches its own ``vec_id``.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``, and a query has fewer rows if there are fewer others.
    Rows with the same ``vec_id`` count as one, equal or not: a pair scores as
    its best rows do.  Null vectors and ids take no part; empty tables give no rows.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "vector_search")
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    vectors = vectors.where(usable).select("vec_id", "vector", length.alias("length"))
    queries = queries.where(usable).select("vec_id", "vector", length.alias("length")).distinct()
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    blocked = stage(vectors.repartitionByRange(blocks, F.desc("length"), "vec_id")
                    .withColumn("block", F.spark_partition_id()), f"{folder}/blocks")
    # One number per block of thousands of vectors.
    longest = [(r["block"], r["longest"]) for r in
               blocked.groupBy("block").agg(F.max("length").alias("longest")).orderBy("block").collect()]
    if not longest:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    first = longest[0][0]
    hashed = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(groups)).cast("int")
    start = stage(_best(_search(
        queries.withColumns({"block": F.lit(first), "least": F.lit(float("-inf")), "group": hashed}),
        blocked.where(F.col("block") == first).withColumns({"first_group": F.lit(0), "last_group": F.lit(groups - 1)}), k), k), f"{folder}/first")
    if len(longest) > 1:
        least = start.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("least"))
        # The length a vector must have to matter.  Queries that need alike form a
        # group, so a block goes only to the first groups, those that can use it.
        needed = F.when(F.col("length") > 0, F.col("least") / F.col("length")).otherwise(float("-inf"))
        waiting = stage(queries.join(least, "vec_id", "left")
                        .select("vec_id", "vector", "length", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
                        .withColumn("needed", needed).repartitionByRange(groups, "needed", "vec_id")
                        .withColumn("group", F.spark_partition_id()), f"{folder}/waiting")
        needs = waiting.groupBy("group").agg(F.min("needed").alias("needed")).orderBy("group").collect()
        reach = [(block, max((r["group"] for r in needs if r["needed"] <= length * (1 + 2 * SLACK)), default=-1))
                 for block, length in longest[1:]]
        # Groups are numbered in a row, but not always from 0.
        useful = spark.createDataFrame([(block, needs[0]["group"], last) for block, last in reach if last >= 0],
                                       "block int, first_group int, last_group int")
        rest = _search(_visits(waiting, longest[1:]), blocked.join(useful, "block"), k)
        start = _best(start.drop("rank").unionByName(rest), k)
    return start.select("query_id", "rank", "vec_id", "score")
