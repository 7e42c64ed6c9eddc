"""Find times at which many events of a key lie close together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions.timefmt import epoch_seconds

BLOCK_SECONDS = 3600


def burst_times(events: DataFrame, key: str, ts: str, count: str, least: int, seconds: int) -> DataFrame:
    """``key`` and ``ts`` of all times at which at least ``least`` events of the
    key lie within the last ``seconds``, that time included.

    ``events`` has one row per key and time with its ``count`` of events.
    Each hour of a key is judged on its own, together with the end of the hour
    before, so a busy key is spread over many tasks.
    """
    second = epoch_seconds(ts)
    own, reached = F.floor(second / BLOCK_SECONDS), F.floor((second + (seconds - 1)) / BLOCK_SECONDS)
    rows = events.select(key, ts, count, second.alias("__second"), own.alias("__own"), F.explode(F.sequence(own, reached)).alias("__block"))
    lately = Window.partitionBy(key, "__block").orderBy("__second").rangeBetween(1 - seconds, 0)
    return (rows.withColumn("__n", F.sum(count).over(lately))
            .where((F.col("__n") >= least) & (F.col("__own") == F.col("__block"))).select(key, ts))
