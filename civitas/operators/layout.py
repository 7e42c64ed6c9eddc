"""Data layout helpers: hash partitioning by keys and scoped caching."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def repartition_by_keys(df: DataFrame, keys: Sequence[str], partitions: int | None = None,
                        split_skew: bool = False) -> DataFrame:
    """Hash-partition rows by ``keys`` (contents unchanged).  Worth it only
    when several later steps group or join on the same keys, or before a
    write partitioned by them.

    ``split_skew=True`` asks adaptive execution to rebalance instead: rows
    still go by the keys, but a hot key is split over several partitions and
    small partitions are merged, which suits a write; later steps then do
    not rely on the partitioning.
    """
    if split_skew:
        return df.hint("rebalance", *keys)
    return df.repartition(partitions, *keys) if partitions else df.repartition(*keys)


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` cached for the actions inside the ``with`` block, then
    release it.  Results needed after the block must be computed (or
    written) inside it, since a lazy DataFrame built on the cache would run
    after the cache is gone.  A lost executor only drops cached blocks,
    which Spark recomputes from the lineage."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
