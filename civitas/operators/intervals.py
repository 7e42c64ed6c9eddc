"""How many intervals are open at once, by a sweep over the time line.

Only the seconds in which intervals begin or end matter.  They are counted
first, so the sweep handles one row per second however many intervals there
are.  Its running sums start afresh every hour; what is open when an hour
begins comes from the sums of whole hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions.timefmt import epoch_seconds
from civitas.sources.files import stage

HOUR = 3600


def open_per_minute(intervals: DataFrame, start: str, end: str, stage_dir: str, minute: str = "minute_start",
                    touching: str = "open", peak: str = "peak") -> DataFrame:
    """One row per clock minute with an open interval: how many are open in
    any of its seconds (``touching``) and the most in one second (``peak``).

    An interval is open from ``start`` to ``end``, both included.  The counts
    per second are stored once under ``stage_dir``.
    """
    ends = F.struct((epoch_seconds(end) + 1).alias("second"), F.lit(-1).alias("change"), F.lit(0).alias("begun"))
    begins = F.struct(epoch_seconds(start).alias("second"), F.lit(1).alias("change"), F.lit(1).alias("begun"))
    seconds = stage(intervals.select(F.inline(F.array(begins, ends))).groupBy("second")
                    .agg(F.sum("change").alias("change"), F.sum("begun").alias("begun")), f"{stage_dir}/seconds")

    # One row per hour with changes, followed by the hours until the next one if something stays open.
    over_hours = Window.orderBy("hour")
    hours = (seconds.groupBy(F.floor(F.col("second") / HOUR).alias("hour")).agg(F.sum("change").alias("change"))
             .select("hour", "change", F.sum("change").over(over_hours).alias("after"), F.lead("hour").over(over_hours).alias("next")))
    last = F.when(F.col("after") > 0, F.col("next") - 1).otherwise(F.col("hour"))
    hours = (hours.select("hour", "change", "after", F.explode(F.sequence("hour", last)).alias("own"))
             .select(F.col("own").alias("hour"), (F.col("after") - F.when(F.col("own") == F.col("hour"), F.col("change")).otherwise(0)).alias("before")))
    marks = hours.select("hour", "before", F.explode(F.sequence(F.lit(0), F.lit(59))).alias("of_hour")).select(
        (F.col("hour") * HOUR + F.col("of_hour") * 60).alias("second"),
        F.when(F.col("of_hour") == 0, F.col("before")).otherwise(0).alias("change"), F.lit(0).alias("begun"))

    # The first mark of an hour brings in what was open before it.
    within = Window.partitionBy(F.floor(F.col("second") / HOUR)).orderBy("second")
    levels = (seconds.unionByName(marks).groupBy("second").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
              .withColumn("level", F.sum("change").over(within)))
    at_start = F.col("second") % 60 == 0
    minutes = levels.groupBy(F.floor(F.col("second") / 60).alias("m")).agg(
        F.sum(F.when(at_start, F.col("level")).otherwise(F.col("begun"))).alias(touching), F.max("level").alias(peak))
    return minutes.where(F.col(peak) > 0).select(
        F.expr("timestampadd(MINUTE, m, TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias(minute), touching, peak)
