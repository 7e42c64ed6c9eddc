"""Join documents whose word n-grams overlap by a Jaccard threshold.

Documents with equal n-gram sets are joined first, by a signature.  For the
others, all n-grams have one common order, rare ones first.  Two sets that
share enough n-grams must then share some among their first ones, their
prefixes; and if both prefixes are lengthened by some n-grams, they must share
that many more.  A document whose prefix holds frequent n-grams has many
candidates, so it gets a longer prefix and asks for more shared n-grams before
its whole set is compared.

How frequent an n-gram is comes from a table of counters over the whole
collection; its size is fixed.  Any common order gives the same result, so
n-grams that share a counter only cost time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.llm.components import connected_components
from civitas.session import run_folder
from civitas.sources.files import stage

COUNTER_BITS = 24
COUNTERS_PER_ROW = 8192
# Prefix n-grams that two documents must share: at least, and with many candidates.
LEAST_SHARED, MOST_SHARED = 3, 8
BLOCK_DOCS = 512  # documents compared with as many others in one task
TASK_DOCS = 2000  # documents of small groups compared in one task
FILTER_BITS = 24  # of the bitmap that tells which documents' sets are wanted
CHARS_AT_ONCE = 250_000
COLUMNS_AT_ONCE = 8192

_random = np.random.default_rng(20260701)
# A random number for each byte; A-Z have those of a-z.
_BYTES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]
_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
_BASE, _STEP, _MIX = (int(x) | 1 for x in _random.integers(1 << 62, 1 << 63, 3, dtype=np.uint64))
_powers = np.ones((2, 1), dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(_MIX)
    return x ^ (x >> np.uint64(29))


def _powers_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        n = max(2 * n, 4 * CHARS_AT_ONCE)
        steps = np.full((2, n), np.uint64(_BASE))
        steps[1] = np.uint64(pow(_BASE, -1, 1 << 64))
        steps[:, 0] = 1
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct runs of ``words`` words.

    Words are separated by ASCII white space, and A-Z count as a-z.  A text of
    fewer words is one run; a text without words has an empty set.
    """
    raw = [f"{t or ''}\n".encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n" + b"".join(raw), dtype=np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    power = _powers_to(len(data))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTES[data] * power[0, :len(data)], dtype=np.uint64)))
    word = _mixed((sums[ends] - sums[starts]) * power[1, starts])
    first = np.searchsorted(starts, np.cumsum([1] + [len(r) for r in raw]))
    padded = np.concatenate((word, np.zeros(words, dtype=np.uint64)))
    runs = np.zeros(len(word), dtype=np.uint64)
    for k in range(words):
        runs = runs * np.uint64(_STEP) + padded[k:k + len(word)]
    runs = _mixed(runs)
    sets = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= words:
            sets.append(np.unique(runs[start:end - words + 1]))
        elif end > start:
            own = np.array([end - start], dtype=np.uint64)
            for at in range(start, end):
                own = _mixed(own * np.uint64(_STEP) + word[at])
            sets.append(own)
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and n-gram sets of the documents in ``batches``, some at a time."""
    for batch in batches:
        ids, texts, chars = [], [], 0
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc)
            texts.append(text.as_py())
            chars += len(texts[-1] or "")
            if chars > CHARS_AT_ONCE:
                yield ids, shingle_sets(texts, words)
                ids, texts, chars = [], [], 0
        if ids:
            yield ids, shingle_sets(texts, words)


def _packed(counts: np.ndarray) -> bytes:
    """Counters in few bytes: most are small, so their high bytes, kept
    together, take no room.  Beyond 65535 an n-gram is frequent, no matter how
    frequent."""
    pairs = np.minimum(counts, 65535).astype("<u2").view(np.uint8).reshape(-1, 2)
    return zlib.compress(pairs.T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    low, high = np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(2, -1).astype(np.uint64)
    return low + 256 * high


def shingle_counters(docs: DataFrame, words: int, bits: int = COUNTER_BITS) -> np.ndarray:
    """How many documents hold the n-grams of each of ``2**bits`` counters."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, dtype=np.uint32)
        for _, sets in _sets(batches, words):
            np.add.at(total, (np.concatenate(sets) >> np.uint64(64 - bits)).astype(np.int64), np.uint32(1))
        rows = total.reshape(-1, COUNTERS_PER_ROW)
        used = np.flatnonzero(rows.any(axis=1))
        for start in range(0, len(used), 1000):
            part = used[start:start + 1000]
            yield pa.RecordBatch.from_pydict({"place": pa.array(part.astype(np.int32)),
                                              "counts": pa.array([_packed(rows[i]) for i in part], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[place] = total.get(place, 0) + _unpacked(counts)
        if total:
            yield pa.RecordBatch.from_pydict({"place": pa.array([*total], pa.int32()),
                                              "counts": pa.array([_packed(c) for c in total.values()], pa.binary())})

    schema = "place int, counts binary"
    counters = np.zeros(((1 << bits) // COUNTERS_PER_ROW, COUNTERS_PER_ROW), dtype=np.uint16)
    for place, counts in docs.mapInArrow(count, schema).repartition("place").mapInArrow(add, schema).collect():
        counters[place] = _unpacked(counts)
    return counters.ravel()


class Prefixes:
    """Orders sets by the common order and chooses each one's prefix."""

    def __init__(self, counters: np.ndarray, percent: int):
        self.counters, self.percent = counters, percent
        self.shift = np.uint64(64 - int(np.log2(len(counters))))
        self.usual = counters.mean() + 3 * np.sqrt(counters.mean())

    def of(self, own: np.ndarray) -> tuple[np.ndarray, int, int]:
        """The set in the common order, the prefix length, and how many of the
        prefix's n-grams another document must share."""
        often = self.counters[own >> self.shift]
        order = np.argsort(often, kind="stable")  # equal counts stay in the order of their hashes
        needed = -(-self.percent * len(own) // 100)  # shared with any document it links with
        length = len(own) - needed + 1
        cost = np.maximum(often[order[:length]] - self.usual, 0.0).sum() / length
        shared = min(MOST_SHARED, needed, LEAST_SHARED + int(np.log2(1 + cost)))
        return own[order], length + shared - 1, shared


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each left set with each right set."""
    known = np.intersect1d(np.concatenate(left), np.concatenate(right))
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    places = []
    for sets in (left, right):
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        joined = np.concatenate(sets)
        column = np.searchsorted(known, joined)
        there = column < len(known)
        there[there] = known[column[there]] == joined[there]
        places.append((row[there], column[there], len(sets)))
    for start in range(0, len(known), COLUMNS_AT_ONCE):
        width = min(COLUMNS_AT_ONCE, len(known) - start)
        sides = []
        for row, column, n in places:
            side = np.zeros((n, width), dtype=np.float32)
            own = (column >= start) & (column < start + width)
            side[row[own], column[own] - start] = 1
            sides.append(side)
        total += sides[0] @ sides[1].T
    return total.astype(np.int64)


def _candidates(rows: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray, prefixes: list, percent: int) -> np.ndarray:
    """Which documents share enough prefix n-grams and are of like size.
    ``left`` and ``right`` are places in ``rows``."""
    found = _common(*([prefixes[i] for i in side] for side in (left, right))) >= np.minimum.outer(
        rows["shared"][left], rows["shared"][right])
    sizes = rows["n_shingles"][left], rows["n_shingles"][right]
    return found & (100 * np.minimum.outer(*sizes) >= percent * np.maximum.outer(*sizes))


def _links(rows: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray, sets: list, percent: int) -> np.ndarray:
    """Which candidates link, by their whole ``sets``."""
    prefixes = [own[:n] for own, n in zip(sets, rows["prefix"])]
    found = _candidates(rows, left, right, prefixes, percent)
    left, right = left[found.any(axis=1)], right[found.any(axis=0)]
    if len(left):
        common = _common([sets[i] for i in left], [sets[i] for i in right])
        union = np.add.outer(rows["n_shingles"][left], rows["n_shingles"][right]) - common
        found[np.ix_(found.any(axis=1), found.any(axis=0))] &= 100 * common >= percent * union
    return found


def _meetings(rows: dict[str, np.ndarray], compare) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each two blocks that meet: the places of their documents, by rising
    id, and the symmetric table of those that ``compare`` finds."""
    order = np.lexsort((rows["doc_id"], rows["high"], rows["low"], rows["leader"]))
    new = np.any([np.diff(rows[name][order]) != 0 for name in ("leader", "low", "high")], axis=0)
    for own in np.split(order, np.flatnonzero(new) + 1):
        own = own[np.append(True, np.diff(rows["doc_id"][own]) != 0)]
        left, right = (np.flatnonzero(rows["own"][own] == rows[side][own]) for side in ("low", "high"))
        if len(own) > 1 and len(left) and len(right):
            found = np.zeros((len(own), len(own)), dtype=bool)
            found[np.ix_(left, right)] = compare(own[left], own[right])
            found |= found.T
            np.fill_diagonal(found, False)
            yield own, found


def _groups(found: np.ndarray, ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """Each linked document with the smallest id of its group; ``found`` is a
    symmetric table of links between ``ids``, which are in rising order."""
    waiting = np.ones(len(ids), dtype=bool)
    for root in range(len(ids)):
        if not waiting[root]:
            continue
        waiting[root] = False
        border = np.array([root])
        while len(border):
            border = np.flatnonzero(found[border].any(axis=0) & waiting)
            waiting[border] = False
            for member in border.tolist():
                yield int(ids[member]), int(ids[root])


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) whose sets of runs of ``words``
    words have a Jaccard similarity of at least ``percent`` in a hundred.

    Returns ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``,
    the smallest ``doc_id`` reachable over links, itself included.  Texts
    without words, null texts among them, link with nothing; a row without
    ``doc_id`` has no component; repeated rows are returned each.  Every link
    counts, however many copies a text has: copies of one set are compared
    once, and long candidate lists are compared in blocks over many tasks.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near_duplicates")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    counters = shingle_counters(texts, words)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes = Prefixes(counters, percent)
        for ids, sets in _sets(batches, words):
            first, signature, shared = [], [], []
            for own in sets:
                ordered, length, least = prefixes.of(own) if len(own) else (own, 0, 0)
                first.append(ordered[:length].view(np.int64))
                shared.append(least)
                signature.append(_mixed(own).sum(dtype=np.uint64).tobytes()
                                 + _mixed(own ^ np.uint64(_STEP)).sum(dtype=np.uint64).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "signature": pa.array(signature, pa.binary()), "prefix": pa.array(first, pa.list_(pa.int64())),
                "shared": pa.array(shared, pa.int32())})

    profiles = stage(texts.mapInArrow(
        profile, "doc_id bigint, n_shingles bigint, signature binary, prefix array<bigint>, shared int"), f"{folder}/profiles")
    usable = profiles.where(F.col("signature").isNotNull() & F.col("doc_id").isNotNull())
    classes = usable.groupBy("signature", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    distinct = stage(usable.join(classes, ["signature", "n_shingles"]).where("doc_id = first_id")
                     .select("doc_id", "n_shingles", "prefix", "shared"), f"{folder}/distinct")

    # Documents that share a prefix n-gram meet in the group of the smallest among them.
    # One that shares fewer than any partner would ask for has no partner.
    fewest = F.ceil(F.col("n_shingles") * (percent * percent / 10_000))
    least = F.least("shared", F.lit(LEAST_SHARED), fewest)
    grams = distinct.select("doc_id", F.explode("prefix").alias("gram"))
    lists = grams.groupBy("gram").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("other")).where("leader < other")
    # From here on a prefix holds only what some other document's prefix holds too.
    members = stage(grams.join(lists, "gram").groupBy("doc_id")
                    .agg(F.collect_set("leader").alias("leaders"), F.collect_list("gram").alias("prefix"))
                    .join(distinct.drop("prefix"), "doc_id").where(F.size("prefix") >= least), f"{folder}/members")
    places = members.select("doc_id", F.explode("leaders").alias("leader"))

    # A large group is cut into blocks, and every two blocks meet in a task of their own.
    blocks = places.groupBy("leader").agg(F.count("*").alias("n")).where("n > 1").select(
        "leader", F.ceil(F.col("n") / BLOCK_DOCS).cast("int").alias("blocks"))
    meetings = (places.join(blocks, "leader").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .select("leader", "doc_id", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                        # Two blocks of a large group have a task of their own; small groups share one.
                        F.when(F.col("blocks") > 1, F.xxhash64("leader", F.least("own", "other"), F.greatest("own", "other")))
                        .otherwise(F.pmod(F.xxhash64("leader"), F.lit(1 + places.count() // TASK_DOCS))).alias("task")))

    def columns(frame: pd.DataFrame) -> dict[str, np.ndarray]:
        return {name: frame[name].to_numpy() for name in frame}

    def propose(frame: pd.DataFrame) -> pd.DataFrame:
        rows = columns(frame)
        found = [own[table.any(axis=1)] for own, table in _meetings(
            rows, lambda a, b: _candidates(rows, a, b, rows["prefix"], percent))]
        return frame.iloc[np.concatenate(found or [np.zeros(0, dtype=int)])][["leader", "doc_id", "own", "low", "high", "task"]]

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        rows = columns(frame)
        sets = [np.frombuffer(g, dtype=np.uint64) for g in frame["grams"]]
        pairs = [pair for own, table in _meetings(rows, lambda a, b: _links(rows, a, b, sets, percent))
                 for pair in _groups(table, rows["doc_id"][own])]
        return pd.DataFrame(pairs, columns=["a", "b"], dtype=np.int64)

    # First by prefixes alone; whole sets are made and moved only for documents with candidates.
    proposed = stage(meetings.join(members.drop("leaders"), "doc_id").groupBy("task").applyInPandas(
        propose, "leader bigint, doc_id bigint, own int, low int, high int, task bigint"), f"{folder}/proposed")
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS))
    bits = proposed.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(pmod(xxhash64(doc_id), 64) AS int))")).alias("bits")).toPandas()
    bitmap = np.zeros(1 << FILTER_BITS - 6, dtype=np.int64)
    bitmap[bits["word"].to_numpy(dtype=np.int64)] = bits["bits"].to_numpy(dtype=np.int64)

    def ordered_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sets of the documents in the bitmap; few others pass, and the join drops them."""
        prefixes = Prefixes(counters, percent)
        wanted = np.unpackbits(bitmap.astype("<i8").view(np.uint8), bitorder="little").astype(bool)
        own = (b.filter(pa.array(wanted[b.column(2).to_numpy()])) for b in batches)
        for ids, sets in _sets(own, words):
            ordered = [prefixes.of(own) if len(own) else (own, 0, 0) for own in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "grams": pa.array([o[0].tobytes() for o in ordered], pa.binary()),
                "prefix": pa.array([o[1] for o in ordered], pa.int32()),
                "shared": pa.array([o[2] for o in ordered], pa.int32())})

    sets = texts.where(F.col("doc_id").isNotNull()).select("doc_id", "text", slot.alias("slot")).mapInArrow(
        ordered_sets, "doc_id bigint, n_shingles bigint, grams binary, prefix int, shared int")
    links = proposed.join(sets, "doc_id").groupBy("task").applyInPandas(link, "a bigint, b bigint")
    roots = connected_components(links).select(F.col("node").alias("first_id"), "root")
    return (profiles.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("signature")).alias("signature"))
            .join(classes, ["signature", "n_shingles"], "left").join(roots, "first_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "first_id", "doc_id").alias("component_id")))
