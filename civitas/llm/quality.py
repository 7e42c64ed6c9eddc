"""Judge text quality with a language model of trusted text.

The model is an interpolated n-gram model over characters with modified
Kneser-Ney discounts.  Its counts, and the probabilities made from them, are
tables spread over the cluster.  Documents lie in blocks; a block asks once
for each n-gram it holds, however often it occurs there, and joins get the
probabilities.  A document passes if its perplexity is no higher than that of
nearly all trusted texts of its language.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.session import run_folder
from civitas.sources.files import stage

ORDER = 4  # characters; each takes 16 bits of a 64-bit key
BLOCK_DOCS = 2000
CHARS_AT_ONCE = 1_000_000


def text_grams(text: str | None) -> np.ndarray:
    """One key for each character of a text and for its end: the character and
    the ``ORDER - 1`` before it.  Characters beyond 16 bits count as one."""
    if not text:
        return np.zeros(0, dtype=np.int64)
    codes = np.frombuffer(f"\x02\x02\x02{text}\x03".encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
    codes = np.minimum(codes, 0xFFFF)
    key = np.zeros(len(codes) - ORDER + 1, dtype=np.uint64)
    for k in range(ORDER):
        key = (key << np.uint64(16)) | codes[k:k + len(key)]
    return key.view(np.int64)


def _suffix(gram: str, order: int) -> Column:
    """The last ``order`` characters of a key."""
    return F.col(gram).bitwiseAND(F.lit((1 << 16 * order) - 1)) if order < 4 else F.col(gram)


def _discounts(counts: DataFrame) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of one, two, and three or more."""
    n = {int(r["n"]): r["grams"] for r in counts.where("n <= 4").groupBy("n").agg(F.count("*").alias("grams")).collect()}
    if not all(n.get(k) for k in (1, 2, 3, 4)):
        return 0.5, 0.75, 0.9  # too little text to estimate them
    share = n[1] / (n[1] + 2 * n[2])
    return tuple(min(max(k - (k + 1) * share * n[k + 1] / n[k], 0.05), k - 0.05) for k in (1, 2, 3))


def gram_probabilities(wanted: DataFrame, counts: DataFrame, order: int = ORDER) -> DataFrame:
    """Probability of the last character of each ``gram`` in ``wanted``.

    ``counts`` has ``gram`` and ``n``: how often it occurs, or for lower
    orders, after how many different characters.
    """
    if order == 0:
        return wanted.withColumn("p", F.lit(1 / 65536))
    one, two, more = _discounts(counts)
    discount = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
    context = F.shiftrightunsigned("gram", 16)
    contexts = counts.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.sum(discount).alias("freed"))
    shorter = counts.groupBy(_suffix("gram", order - 1).alias("gram")).agg(F.count("*").alias("n")) if order > 1 else counts
    wanted = wanted.select("gram", context.alias("context"), _suffix("gram", order - 1).alias("suffix"))
    lower = gram_probabilities(wanted.select(F.col("suffix").alias("gram")).distinct(), shorter, order - 1)
    return (wanted.join(counts, "gram", "left").join(contexts, "context", "left")
            .join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("lower")), "suffix")
            .select("gram", (F.coalesce((F.col("n") - discount) / F.col("total"), F.lit(0.0))
                             + F.coalesce(F.col("freed") / F.col("total"), F.lit(1.0)) * F.col("lower")).alias("p")))


def score_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.999) -> DataFrame:
    """Perplexity of every text in ``docs`` (``doc_id``, ``text``, ``lang``).

    ``trusted`` has the ``doc_id`` of trusted documents.  The model learns
    from four in five of them; the others set the threshold, the ``quantile``
    of their perplexities for each language, or over all languages where one
    has none.  Returns ``doc_id``, ``lang``, ``perplexity`` (per character),
    ``threshold`` and ``keep``.  A null or empty text has no perplexity and is
    not kept; without trusted text there is no threshold and every text is
    kept; repeated rows are returned each.
    """
    folder = run_folder(docs.sparkSession, "quality")
    blocks = max(1, -(-docs.count() // BLOCK_DOCS))

    def block() -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts go to their blocks compressed."""
        for batch in batches:
            packed = [t if t is None else zlib.compress(t.encode("utf-8", "replace"), 6) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(packed, pa.binary())], ["doc_id", "lang", "packed"])

    texts = (docs.select(F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), F.col("text").cast("string"))
             .mapInArrow(pack, "doc_id bigint, lang string, packed binary"))
    blocked = texts.select("*", block()).repartition(blocks, "block")
    trusted = trusted.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint")).distinct()
    teaches = F.crc32(F.col("doc_id").cast("string")) % 5 != 0

    def count(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        """The n-grams of a block, and how often its trusted texts have them."""
        learn = rows["doc_id"].isin(known["doc_id"])
        found: dict[bool, list] = {True: [], False: []}
        for own in (True, False):
            for part in _parts(rows.loc[learn == own, "packed"]):
                found[own].append(np.unique(np.concatenate([text_grams(t) for t in part]), return_counts=True))
        grams = np.concatenate([g for own in found.values() for g, _ in own] or [np.zeros(0, dtype=np.int64)])
        counts = np.concatenate([n if own else n * 0 for own in found for _, n in found[own]] or [np.zeros(0, dtype=np.int64)])
        grams, place = np.unique(grams, return_inverse=True)
        return pd.DataFrame({"block": rows["block"].iat[0] if len(rows) else 0, "gram": grams,
                             "n": np.bincount(place, counts, len(grams)).astype(np.int64)})

    teachers = trusted.where(teaches).select("*", block())
    asked = stage(blocked.groupBy("block").cogroup(teachers.groupBy("block"))
                  .applyInPandas(count, "block int, gram bigint, n bigint"), f"{folder}/grams")
    totals = stage(asked.groupBy("gram").agg(F.sum("n").alias("n")), f"{folder}/counts")
    chances = gram_probabilities(totals.select("gram"), totals.where("n > 0"))
    answers = asked.select("block", "gram").join(chances, "gram")

    def score(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("gram")
        grams, bits = known["gram"].to_numpy(), -np.log(known["p"].to_numpy())
        values = [float(np.exp(bits[np.searchsorted(grams, text_grams(t))].mean())) if t else None
                  for t in map(_unpacked, rows["packed"])]
        return rows[["doc_id", "lang"]].assign(perplexity=pd.Series(values, index=rows.index, dtype=float))

    scored = stage(blocked.groupBy("block").cogroup(answers.groupBy("block"))
                   .applyInPandas(score, "doc_id bigint, lang string, perplexity double"), f"{folder}/scores")
    scored = scored.withColumn("perplexity", F.nanvl("perplexity", F.lit(None).cast("double")))
    judges = scored.join(trusted.where(~teaches), "doc_id", "left_semi").where(F.col("perplexity").isNotNull())
    limit = F.percentile_approx("perplexity", quantile, 10_000)
    limits = judges.where(F.col("lang").isNotNull()).groupBy("lang").agg(limit.alias("threshold"))
    overall = judges.agg(limit).first()[0]
    return (scored.join(limits, "lang", "left")
            .withColumn("threshold", F.coalesce("threshold", F.lit(overall).cast("double")))
            .select("doc_id", "lang", "perplexity", "threshold",
                    (F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))).alias("keep")))


def _unpacked(packed: bytes | None) -> str:
    return zlib.decompress(packed).decode() if packed else ""


def _parts(packed: pd.Series) -> Iterator[list[str]]:
    """The texts in lists of about a million characters."""
    part, chars = [], 0
    for text in map(_unpacked, packed):
        part.append(text)
        chars += len(text)
        if chars > CHARS_AT_ONCE:
            yield part
            part, chars = [], 0
    if part:
        yield part
