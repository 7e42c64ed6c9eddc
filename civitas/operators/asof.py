"""As-of join: what was last true at the time of each event.

Ordering all moments of a key in one window would put a hot key into one
task.  So time is cut into blocks: a window orders the moments of one block,
at most one per second, and a block learns the last state of all earlier
blocks from a second window with one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions.timefmt import epoch_seconds

BLOCK_SECONDS = 3600


def with_last_time(events: DataFrame, states: DataFrame, key: str, ts: str, out: str,
                   block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """``events`` with ``out``: the latest ``ts`` in ``states`` of the same
    ``key`` that is not later than the event's own.

    ``out`` is NULL where there is none, and for events without a time or key.
    Equal events each get theirs; both tables need ``key`` and ``ts``.
    """
    moments = (events.select(key, ts, F.lit(None).cast("timestamp_ntz").alias("__state"), F.lit(True).alias("__asked"))
               .unionByName(states.select(key, ts, F.col(ts).alias("__state"), F.lit(False).alias("__asked")))
               .dropna(subset=[key, ts]).groupBy(key, ts).agg(F.max("__state").alias("__state"), F.max("__asked").alias("__asked"))
               .withColumn("__block", F.floor(epoch_seconds(ts) / block_seconds)))
    so_far = Window.partitionBy(key, "__block").orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = moments.withColumn("__within", F.max("__state").over(so_far)).where("__asked")

    earlier = Window.partitionBy(key).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (moments.groupBy(key, "__block").agg(F.max("__state").alias("__last"))
              .select(key, "__block", F.max("__last").over(earlier).alias("__carried")))
    answers = within.join(blocks, [key, "__block"]).select(key, ts, F.coalesce("__within", "__carried").alias(out))
    return events.join(answers, [key, ts], "left").select(*events.columns, out)
