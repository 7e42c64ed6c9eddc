"""Whitening of embedding vectors by the polarisation identity.

The variance of a sum of two dimensions holds their covariance:
``2 cov(a, b) = var(a + b) - var(a) - var(b)``.  So one pass over the vectors
only adds up squares, of every dimension and of every sum of two, and all of
them are whole numbers: the covariance matrix is exact whatever the order in
which tasks finish.  It has one row per dimension and is solved on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def centred_squares(vectors: DataFrame, centre: np.ndarray) -> list[int]:
    """Sums over all ``vectors`` of the squares of ``x[a] - centre[a]`` and of
    ``(x[a] - centre[a]) + (x[b] - centre[b])``: for each dimension ``a`` first
    its own, then those with every later ``b``."""
    size = len(centre)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * (size + 1) // 2, dtype=object)
        for batch in batches:
            x = _matrix(batch.column(0), size) - centre
            squares = []
            for a in range(size):
                both = x[:, a, None] + x[:, a:]
                both[:, 0] = x[:, a]
                squares.append((both * both).sum(axis=0))
            total += np.concatenate(squares)
        yield pa.RecordBatch.from_arrays([pa.array([[Decimal(int(s)) for s in total]], pa.list_(pa.decimal128(38, 0)))], ["squares"])

    sums = (vectors.select("vector").mapInArrow(add_up, "squares array<decimal(38,0)>").select(F.posexplode("squares"))
            .groupBy("pos").agg(F.sum("col").cast("decimal(38,0)").alias("total")))
    return [int(row["total"]) for row in sums.orderBy("pos").collect()]


def covariances(squares: list[int], rest: list[int], n: int) -> np.ndarray:
    """The covariance matrix (divisor ``n``) from ``centred_squares``; ``rest``
    is what the sum of each dimension exceeds ``n`` times its centre by."""
    size = len(rest)
    cells = iter(squares)
    alone, joint = {}, {}
    for a in range(size):
        alone[a] = n * next(cells) - rest[a] ** 2
        for b in range(a + 1, size):
            joint[a, b] = n * next(cells) - (rest[a] + rest[b]) ** 2
    matrix = np.zeros((size, size))
    for a in range(size):
        matrix[a, a] = alone[a] / n ** 2
        for b in range(a + 1, size):
            matrix[a, b] = matrix[b, a] = (joint[a, b] - alone[a] - alone[b]) / (2 * n ** 2)
    return matrix


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Project ``vectors`` (``vec_id``, ``vector``: an array of whole numbers)
    on their strongest directions, scaled to variance one.

    Returns for each row and ``component`` (from 1, by falling variance) the
    value ``whitened``, with ``n`` vectors in all, ``deviation`` (the exact
    squared distance of ``n`` times the vector from the sum of all; null
    beyond 64 bits), ``explained`` (the component's share of all variance)
    and ``identity_error`` (how far the covariance of the whitened values is
    from the identity).

    Null vectors take no part, nor do vectors of another size than most (the
    longer size in a tie).  Directions without variance have no component, so
    equal vectors, like an empty table, give no rows.  Repeated rows and rows
    without ``vec_id`` count like all others; other columns are ignored.
    Numbers may differ from their mean by up to 2**24.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("size(vector) > 0").select("vec_id", "vector")
    size = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if not size:
        return spark.createDataFrame([], WHITENED)
    size, n = size["size"], size["count"]
    vectors = vectors.where(F.size("vector") == size)
    sums = [int(row["total"]) for row in vectors.select(F.posexplode("vector")).groupBy("pos")
            .agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("total")).orderBy("pos").collect()]
    centre = [(2 * s + n) // (2 * n) for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre)]
    centre, mean_rest = np.array(centre, dtype=np.int64), np.array([r / n for r in rest])
    matrix = covariances(centred_squares(vectors, centre), rest, n)

    values, directions = np.linalg.eigh(matrix)
    strongest = np.argsort(-values, kind="stable")[:components]
    strongest = strongest[values[strongest] > values.max() * size * np.finfo(float).eps]
    if not len(strongest):
        return spark.createDataFrame([], WHITENED)
    scaled = directions[:, strongest] / np.sqrt(values[strongest])
    explained = values[strongest] / np.trace(matrix)
    error = float(np.abs(scaled.T @ matrix @ scaled - np.eye(len(strongest))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(strongest)
        whole_rest = np.array(rest, dtype=object)
        for batch in batches:
            x = _matrix(batch.column(1), size) - centre
            far = n * (np.abs(x).max(initial=0) + 1.0)
            if size * far * far < 2.0 ** 62:
                distance = ((n * x - whole_rest.astype(np.int64)) ** 2).sum(axis=1).tolist()
            else:
                distance = [d if d < 2 ** 63 else None for d in ((n * x.astype(object) - whole_rest) ** 2).sum(axis=1)]
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), n)), pa.array(distance, pa.int64()).take(pa.array(each)),
                 pa.array(((x - mean_rest) @ scaled).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(F.col("vec_id").cast("bigint"), "vector").mapInArrow(project, WHITENED)
