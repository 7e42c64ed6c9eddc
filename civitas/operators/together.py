"""Items that are often used in the same session of a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.operators.sessions import number_sessions, session_buckets
from civitas.sources.files import stage


def used_together(events: DataFrame, key: str, ts: str, item: str, folder: str, gap_seconds: int = 1800,
                  per_mille: int = 1) -> DataFrame:
    """Pairs of items that at least ``per_mille`` thousandths of all sessions use.

    An event whose ``item`` is NULL belongs to its session but uses nothing;
    events without time or ``key`` are left out.  Returns ``<item>_a``, the smaller, ``<item>_b``,
    ``visits`` (sessions using both) and ``lift`` (how many times as often as
    by chance).

    A pair is only as frequent as its rarer item, so rare items go first.  At
    most ``1000 / per_mille`` times the mean number of items in a session are
    left, however large the log, and that bounds the pairs of a session too.
    Items asked for too seldom, whatever the sessions are (there is one for
    each key at least), go before the sessions are built; the others travel as
    numbers, in one set for each key and stretch of time.
    """
    timed = stage(events.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(key, ts, item), f"{folder}/events")
    keys = timed.select(key).distinct().count()
    asked = timed.where(F.col(item).isNotNull()).groupBy(item).agg(F.count("*").alias("n")).where(F.col("n") * 1000 >= keys * per_mille)
    names = stage(asked.select(item, F.monotonically_increasing_id().alias("item_id")), f"{folder}/names")

    buckets = session_buckets(timed.join(names, item, "left"), [key], ts, gap_seconds, "start", "end", "n", F.collect_set("item_id").alias("items"))
    numbered = number_sessions(buckets, key, gap_seconds, "start", "end").select(key, "__sid", F.explode_outer("items").alias("item_id"))
    sets = numbered.groupBy(key, "__sid").agg(F.collect_set("item_id").alias("items"))
    sessions = stage(sets.select(F.monotonically_increasing_id().alias("session"), "items"), f"{folder}/sessions")

    total = sessions.count()
    often = F.col("visits") * 1000 >= total * per_mille
    used = sessions.select("session", F.explode("items").alias("item_id"))
    frequent = stage(used.groupBy("item_id").agg(F.count("*").alias("visits")).where(often).join(names, "item_id"), f"{folder}/frequent")
    baskets = used.join(frequent.select("item_id"), "item_id").groupBy("session").agg(F.sort_array(F.collect_list("item_id")).alias("items"))
    firsts = baskets.select("items", F.posexplode("items").alias("at", "a"))
    pairs = (firsts.select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
             .groupBy("a", "b").agg(F.count("*").alias("visits")).where(often))
    of_a, of_b = (frequent.select(F.col("item_id").alias(x), F.col(item).alias(f"name_{x}"), F.col("visits").alias(f"n_{x}")) for x in "ab")
    lift = F.col("visits") * F.lit(float(total)) / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.join(of_a, "a").join(of_b, "b").select(
        F.least("name_a", "name_b").alias(f"{item}_a"), F.greatest("name_a", "name_b").alias(f"{item}_b"), "visits", lift.alias("lift"))
