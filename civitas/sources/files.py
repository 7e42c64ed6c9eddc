"""File sinks and read-back helpers.

Partitioned writes ask adaptive execution to rebalance rows by the partition
columns first: each folder then gets a few files of a useful size instead of
one small file per task, and a hot key (one district or one busy day) is
split across several writer tasks rather than landing on one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# How rows are laid out before a partitioned write:
#   "rebalance" - adaptive execution sizes writer tasks and splits hot keys;
#   "none"      - write as the rows come, for inputs already clustered by the
#                 partition columns.
LAYOUTS = ("rebalance", "none")


def _laid_out(df: DataFrame, partition_by: Sequence[str], layout: str) -> DataFrame:
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}")
    if not partition_by or layout == "none":
        return df
    return df.hint("rebalance", *partition_by)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists",
              partition_by: Sequence[str] = (), sep: str = ",", layout: str = "rebalance") -> None:
    """Write comma-separated files.  The default mode fails if ``path`` exists."""
    writer = _laid_out(df, partition_by, layout).write.mode(mode).option("header", str(header).lower())
    writer = writer.option("sep", sep)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  mode: str = "overwrite", layout: str = "rebalance") -> None:
    """Write Parquet, optionally one folder per value of ``partition_by``.

    ``layout`` (see ``LAYOUTS``) says how rows are arranged first; ``"none"``
    skips the shuffle when the input is already clustered by the partition
    columns (log lines arrive in time order, so each task holds one or two
    days) and a full shuffle would cost more than the files it saves.
    """
    writer = _laid_out(df, partition_by, layout).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet_back(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a written Parquet folder.  With ``schema``, partition values keep
    the given types instead of being re-inferred (``'01'`` stays text)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_csv_back(spark: SparkSession, path: str, schema: StructType, header: bool = False,
                  sep: str = ",") -> DataFrame:
    """Read written comma-separated files with an explicit schema."""
    return (spark.read.schema(schema).option("header", str(header).lower())
            .option("sep", sep).csv(path))


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored table.

    Used where a plan reads the same intermediate result more than once:
    the result is computed a single time, later branches read it back, and
    a lost executor costs a re-read rather than a recomputation.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
