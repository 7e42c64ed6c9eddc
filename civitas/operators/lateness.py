"""Out-of-order detection along an ordered sequence (lines of a log file).

A row is late when its time is behind the largest time of any earlier row of
its group.  A running maximum over a whole group would put a big file into
one task, so the sequence is cut into fixed-size blocks: each block is
ordered on its own (bounded work), and a block learns the clock of all
earlier blocks from a running maximum over per-block maxima, which has one
row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.sources.files import stage

DEFAULT_BLOCK = 1 << 16


def late_rows(df: DataFrame, group: str, order: str, ts: str, block: int = DEFAULT_BLOCK,
              behind: str = "behind_seconds", stage_dir: str | None = None) -> DataFrame:
    """Rows whose ``ts`` is earlier than the latest ``ts`` of any row before
    them (smaller ``order``) in the same ``group``.

    Returns ``group, order, ts`` and ``behind``, the whole seconds the row is
    behind that clock.  NULL times are never late and do not move the clock.
    With ``stage_dir`` the three columns, which the plan reads twice (rows
    and block maxima), are stored there once instead of being recomputed
    from ``df``.
    """
    rows = (df.select(group, order, ts)
            .withColumn("__blk", F.floor(F.col(order) / F.lit(block))))
    if stage_dir:
        rows = stage(rows, f"{stage_dir}/rows")
    blocks = rows.groupBy(group, "__blk").agg(F.max(ts).alias("__bmax"))

    earlier_in_block = (Window.partitionBy(group, "__blk").orderBy(order)
                        .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("__clock_in", F.max(ts).over(earlier_in_block))

    earlier_blocks = (Window.partitionBy(group).orderBy("__blk")
                      .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("__clock_before", F.max("__bmax").over(earlier_blocks))

    rows = rows.join(blocks.select(group, "__blk", "__clock_before"), [group, "__blk"])
    clock = F.greatest(F.col("__clock_in"), F.col("__clock_before"))
    late = rows.withColumn("__clock", clock).filter(F.col(ts) < F.col("__clock"))
    return late.select(group, order, ts,
                       F.timestamp_diff("SECOND", F.col(ts), F.col("__clock")).alias(behind))


def with_clock(rows: DataFrame, group: str, order: str, ts: str, out: str = "clock", block: int = DEFAULT_BLOCK) -> DataFrame:
    """``rows`` with ``out``: the latest ``ts`` of the ``group`` up to and
    including the row, found by blocks as in :func:`late_rows`."""
    rows = rows.withColumn("__blk", F.floor(F.col(order) / F.lit(block)))
    over_blocks = Window.partitionBy(group).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy(group, "__blk").agg(F.max(ts).alias("__last"))
              .select(group, "__blk", F.max("__last").over(over_blocks).alias("__before")))
    in_block = Window.partitionBy(group, "__blk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("__within", F.max(ts).over(in_block)).join(blocks, [group, "__blk"])
            .withColumn(out, F.greatest("__within", "__before")).drop("__blk", "__within", "__before"))
