"""Pack token sequences of fixed size with as little waste as possible.

Only the length of a piece matters for packing, and there are at most
``capacity`` different lengths.  So the histogram of lengths (a small table,
however large the corpus) is enough to plan with: a configuration linear
program chooses how often to use each combination of lengths, and every piece
then finds its own place from its length and its rank among pieces of that
length.  No piece is moved to another machine for it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.llm.wordids import WordIds
from civitas.session import run_folder
from civitas.sources.files import stage

BYTES_AT_ONCE = 4_000_000  # of texts tokenized in one call
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, nth bigint"
PLACED = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``BYTES_AT_ONCE`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // BYTES_AT_ONCE, prepend=-1)).tolist()
    for start, end in zip(starts, starts[1:] + [batch.num_rows]):
        yield batch.slice(start, end - start)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Tokenize whole documents and cut those longer than ``capacity``.

    A document is its text's ids and a closing ``end_id``; without text it is
    the ``end_id`` alone.  ``part`` and ``nth`` number the pieces of equal
    length within the task that made them.
    """
    closing = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen = WordIds(tokenizer_file), np.zeros(capacity + 1, dtype=np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            for rows in _parts(batch):
                out: list[tuple] = []
                for doc, ids in zip(rows.column(0).to_pylist(), table.encode(rows.column(1).to_pylist())):
                    ids += closing
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start:start + 4 * capacity]
                        length = len(own) // 4
                        out.append((doc, piece, start // 4, length, zlib.crc32(own), part, int(seen[length])))
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*out), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(cut, PIECES)


def best_combination(worth: np.ndarray, capacity: int) -> dict[int, int]:
    """The combination of lengths worth most that fits (unbounded knapsack).
    ``worth[l]`` is the worth of one piece of length ``l``."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        sums = worth[1:room + 1] + best[room - 1::-1]
        last[room] = choice = int(sums.argmax()) + 1
        best[room] = sums[choice - 1]
    combination: dict[int, int] = {}
    room = capacity
    while room > 0:
        length = int(last[room])
        if worth[length] > 0:  # else it only stands for unused room
            combination[length] = combination.get(length, 0) + 1
        room -= length
    return combination


def plan_sequences(histogram: dict[int, int], capacity: int, rounds: int = 800,
                   step: float = 0.5) -> list[tuple[dict[int, int], int]]:
    """Choose ``(combination of lengths, number of sequences)`` for all pieces.

    The configuration program asks for the fewest sequences that hold every
    length as often as it occurs.  Multiplicative weights solve it: a length
    weighs less the more of it is covered, and the knapsack picks the
    combination of most weight.  The solution is rounded down, and what is
    left goes best-fit, longest first, into sequences of its own.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan: dict[tuple, int] = {}

    def use(combination: dict[int, int], times: int) -> None:
        key = tuple(sorted(combination.items(), reverse=True))
        plan[key] = plan.get(key, 0) + times
        for length, copies in key:
            left[length] -= copies * times

    if left[capacity]:
        use({capacity: 1}, int(left[capacity]))
    wanted = left.astype(float)
    there = wanted > 0
    covered, amounts = np.zeros(capacity + 1), {}
    size = np.arange(capacity + 1) / capacity
    for _ in range(rounds):
        share = np.divide(covered, wanted, out=np.ones(capacity + 1), where=there)
        if share[there].min(initial=1) >= 1:
            break
        worth = np.where(there & (share < 1), size * np.exp(-0.1 * share), 0)
        combination = best_combination(worth, capacity)
        amount = max(1.0, step * min(wanted[n] / k for n, k in combination.items()))
        for length, copies in combination.items():
            covered[length] += copies * amount
        key = tuple(sorted(combination.items()))
        amounts[key] = amounts.get(key, 0) + amount
    for key, amount in sorted(amounts.items(), key=lambda x: -x[1]):
        times = min(int(amount), *(int(left[n]) // k for n, k in key))
        if times:
            use(dict(key), times)
    while left.any():  # best fit: the longest piece, then always the longest that still fits
        room, combination = capacity, {}
        free = left.copy()
        while room > 0 and len(fits := np.flatnonzero(free[:room + 1])):
            length = int(fits[-1])
            copies = min(int(free[length]), room // length)
            combination[length] = copies
            free[length] -= copies
            room -= copies * length
        use(combination, min(int(left[n]) // k for n, k in combination.items()))
    return [(dict(key), times) for key, times in plan.items()]


def _slots(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """For each length and combination, in order: length, first rank, copies
    in a sequence, first sequence, place of the first copy."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for combination, times in plan:
        place = 0
        for length, copies in combination.items():
            rows.append((length, taken.get(length, 0), copies, sequence, place))
            taken[length] = taken.get(length, 0) + copies * times
            place += length * copies
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place all ``docs`` (``doc_id``, ``text``) into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids
    of the document before it), ``length``, ``ids_crc32`` (checksum of its
    ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset``.
    Pieces lie in a sequence without gaps.  A null or empty text gives a
    piece of one token; an empty table gives no rows; repeated rows are
    packed as often as they come; other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = stage(token_pieces(docs, tokenizer_file, capacity, end_id), f"{run_folder(spark, 'packing')}/pieces")
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("pieces"))
    histogram = {r["length"]: r["pieces"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    slots = _slots(plan_sequences(histogram, capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("part", "length", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("base"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One sorted key for (length, rank), so that a search finds the slot.
        wide = np.int64(1) << 50
        keys = slots[:, 0] * wide + slots[:, 1]
        for batch in batches:
            length, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            slot = slots[np.searchsorted(keys, length * wide + rank, side="right") - 1]
            within = rank - slot[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(slot[:, 3] + within // slot[:, 2]),
                 pa.array(slot[:, 4] + within % slot[:, 2] * length)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return (pieces.join(bases, ["part", "length"])
            .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("nth")).alias("rank"))
            .mapInArrow(place, PLACED))
