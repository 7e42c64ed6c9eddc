"""Keep the history of a table as periods in which each row was valid.

States are numbered from 1.  A row of the history holds from state
``valid_from`` to state ``valid_to``, or until now where that is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD = ("valid_from", "valid_to")


def first_state(state: DataFrame) -> DataFrame:
    """A history that begins with ``state``; equal rows count once."""
    return state.distinct().select("*", F.lit(1).alias("valid_from"), F.lit(None).cast("int").alias("valid_to"))


def with_state(history: DataFrame, state: DataFrame, number: int) -> DataFrame:
    """``history`` with ``state`` added as state ``number``.

    Rows that are still there stay as they are, rows that are gone end with
    the state before, and others begin now.  Rows are compared in all columns,
    NULL equal to NULL, so a state without changes changes nothing.  Only rows
    valid until now are compared; closed periods are copied.
    """
    columns = state.columns
    until_now = history.where("valid_to IS NULL")
    marked = (until_now.select(*columns, "valid_from", F.lit(False).alias("__now"))
              .unionByName(state.select(*columns, F.lit(None).cast("int").alias("valid_from"), F.lit(True).alias("__now"))))
    merged = marked.groupBy(*columns).agg(F.coalesce(F.min("valid_from"), F.lit(number)).alias("valid_from"), F.max("__now").alias("__now"))
    ends = F.when(~F.col("__now"), F.lit(number - 1)).cast("int")
    return history.where("valid_to IS NOT NULL").unionByName(merged.withColumn("valid_to", ends).drop("__now"))


def state_at(history: DataFrame, number: int) -> DataFrame:
    """The table as it was in state ``number``."""
    return history.where((F.col("valid_from") <= number) & (F.coalesce("valid_to", F.lit(number)) >= number)).drop(*PERIOD)
