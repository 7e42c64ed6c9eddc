"""Match texts that differ by a few typing errors.

Two texts within ``k`` insertions, deletions and replacements become equal
when up to ``k`` characters are taken out of each.  So every text is listed
under all its shortened spellings, texts under the same one meet in an
equi-join, and only those are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(text: str, errors: int) -> Column:
    """All distinct texts that ``text`` becomes without up to ``errors`` characters."""
    def without_one(t: Column) -> Column:
        places = F.filter(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda at: at <= F.length(t))
        return F.transform(places, lambda at: F.concat(F.substring(t, F.lit(1), at - 1), F.substring(t, at + 1, F.length(t))))

    found = newest = F.array(F.col(text))
    for _ in range(errors):
        newest = F.array_distinct(F.flatten(F.transform(newest, without_one)))
        found = F.array_union(found, newest)
    return found


def similar_pairs(left: DataFrame, right: DataFrame, a: str, b: str, errors: int = 2) -> DataFrame:
    """Pairs of distinct texts ``a`` of ``left`` and ``b`` of ``right`` with the
    ``distance`` between them, if it is at most ``errors``.

    The distance counts code points; case, spaces and Unicode form matter.
    NULL texts match nothing, empty ones like others.
    """
    lists = [side.select(name).dropna().distinct().select(name, F.explode(shortened(name, errors)).alias("__short"))
             for side, name in ((left, a), (right, b))]
    met = lists[0].join(lists[1], "__short").select(a, b).distinct()
    return met.withColumn("distance", F.levenshtein(a, b, errors)).where(F.col("distance") >= 0)
