"""Group texts by shape: the words that vary give way to a star."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.sources.files import stage


def text_templates(rows: DataFrame, value: str, order: Sequence[str], stage_dir: str, most_texts: int = 10,
                   count: str = "lines") -> DataFrame:
    """One row per template of ``value`` with its number of rows (``count``) and
    an ``example``, the first by the columns of ``order``.

    Texts are split at each space.  Among texts of equally many parts, a place
    with more than ``most_texts`` different parts varies, and the template has
    ``*`` there.  Counting decides this, so the order of rows does not matter.
    ``rows``, which is read twice, is stored once under ``stage_dir``.
    """
    parts = stage(rows.select(value, *order, F.split(value, " ", -1).alias("__parts")), f"{stage_dir}/parts")
    size = F.size("__parts").alias("__size")
    texts = parts.select(size, F.posexplode("__parts").alias("__at", "__part")).distinct()
    varies = texts.groupBy("__size", "__at").agg((F.count("*") > most_texts).alias("__varies"))
    shapes = varies.groupBy("__size").agg(
        F.array_sort(F.collect_list(F.struct("__at", "__varies"))).getField("__varies").alias("__varies"))
    starred = F.zip_with("__parts", "__varies", lambda part, varying: F.when(varying, "*").otherwise(part))
    first = F.min(F.struct(*order, value))
    return (parts.withColumn("__size", size).join(shapes, "__size")
            .groupBy(F.array_join(starred, " ").alias("template"))
            .agg(F.count("*").alias(count), first.getField(value).alias("example")))
