"""Sessionization without one task per key.

A session of a key (a host) is a run of its events in which no silence is
longer than ``gap`` seconds.  The classic plan orders all of a key's events
in one window partition, which pins a hot key to a single task.  Here the
time line is cut into buckets ``gap`` seconds wide:

* two events in one bucket are never more than ``gap`` apart, so no session
  begins inside a bucket after its first event;
* so one row per key and active bucket - first and last second, number of
  events - says all there is to know.  These rows grow with the time span
  covered, not with the events, and a window over them numbers the sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions.timefmt import epoch_seconds


def session_buckets(df: DataFrame, keys: list[str], ts: str, gap_seconds: int, start: str, end: str, count: str, *more: Column) -> DataFrame:
    """First and last time, number of events and ``more`` aggregates for all ``keys`` and bucket ``__b``."""
    bucket = F.floor(epoch_seconds(ts) / F.lit(gap_seconds)).alias("__b")
    return (df.filter(F.col(ts).isNotNull()).groupBy(*keys, bucket)
            .agg(F.min(ts).alias(start), F.max(ts).alias(end), F.count(F.lit(1)).alias(count), *more))


def number_sessions(buckets: DataFrame, key: str, gap_seconds: int, start: str, end: str) -> DataFrame:
    """Add ``__sid``, the number of the session among its key's, to one row per key and bucket."""
    over_key = Window.partitionBy(key).orderBy("__b")
    silence = epoch_seconds(start) - F.lag(epoch_seconds(end)).over(over_key)
    starts = buckets.withColumn("__starts", F.when(silence <= gap_seconds, 0).otherwise(1))
    return starts.withColumn("__sid", F.sum("__starts").over(over_key))


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int = 1800,
               start: str = "session_start", end: str = "session_end",
               count: str = "requests") -> DataFrame:
    """One row per session: ``key``, first and last time, number of events.

    Events with NULL time are left out.  Equal times never split a session;
    a silence of exactly ``gap_seconds`` continues it.
    """
    buckets = session_buckets(df, [key], ts, gap_seconds, start, end, count)
    return (number_sessions(buckets, key, gap_seconds, start, end).groupBy(key, "__sid")
            .agg(F.min(start).alias(start), F.max(end).alias(end), F.sum(count).alias(count)).drop("__sid"))


def merge_sessions(sessions: DataFrame, key: str, gap_seconds: int = 1800, start: str = "session_start",
                   end: str = "session_end", count: str = "requests") -> DataFrame:
    """Join sessions of a key that overlap or follow one another within
    ``gap_seconds``, as :func:`sessionize` would have done with their events."""
    over_key = Window.partitionBy(key).orderBy(start, end)
    until_now = F.max(end).over(over_key.rowsBetween(Window.unboundedPreceding, -1))
    silence = epoch_seconds(start) - epoch_seconds(until_now)
    starts = sessions.withColumn("__starts", F.when(silence <= gap_seconds, 0).otherwise(1))
    return (starts.withColumn("__sid", F.sum("__starts").over(over_key.rowsBetween(Window.unboundedPreceding, 0))).groupBy(key, "__sid")
            .agg(F.min(start).alias(start), F.max(end).alias(end), F.sum(count).alias(count)).drop("__sid"))
