"""Find benchmark questions and answers inside documents.

Both sides are reduced to lower-case words.  A run of at least ``window``
words that a document shares with an item counts as a leak.  Every such run
holds one of the item's aligned blocks of half that length, so the automaton
needs only those blocks: it grows with the benchmark's text, not with the
number of windows.  Each block found is extended word by word to the whole
shared run, and the run is mapped back to places in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civitas.session import run_folder
from civitas.sources.files import stage

# A word is digits, ASCII letters and anything beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
              for b in range(256))
# Characters of benchmark text in one automaton (about 100 bytes of memory each).
AUTOMATON_CHARS = 2_000_000

HITS = pa.list_(pa.struct([("word", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
FOUND = ("n_words bigint, item_ids array<bigint>, "
         "hits array<struct<word: int, start: int, end: int>>")


class LeakFinder:
    """The automaton over the blocks of some items, and the search with it."""

    def __init__(self, items: list[tuple[int, str]], window: int):
        self.window = window
        self.items = [(item, _normal(text).split(" ")[1:-1]) for item, text in items]
        block = max(1, window // 2)
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, words) in enumerate(self.items):
            if len(words) < window:
                if words:
                    places.setdefault(f" {' '.join(words)} ", []).append((number, 0))
                continue
            for at in range(0, len(words) - block + 1, block):
                places.setdefault(f" {' '.join(words[at:at + block])} ", []).append((number, at))
        self.automaton = ahocorasick.Automaton()
        for text, where in places.items():
            self.automaton.add_word(text, (len(text), where))
        if places:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> tuple[int, list[int], list[tuple[int, int, int]]]:
        """Words of the text, the items found in it, and its words inside
        shared runs, each with its place in the original text."""
        normal = _normal(text)
        n_words = normal.count(" ") - 1  # no words: the text is one space
        matches = list(self.automaton.iter(normal)) if len(self.automaton) else []
        if not matches:
            return n_words, [], []
        words = normal.split(" ")[1:-1]
        spaces = np.flatnonzero(np.frombuffer(normal.encode("utf-32-le"), dtype="<u4") == 32)
        hit, found = np.zeros(n_words, dtype=bool), set()
        reached: dict[tuple[int, int], int] = {}  # end of the last run for an item and shift
        for last, (length, where) in matches:
            first = int(np.searchsorted(spaces, last - length + 1))
            for number, at in where:
                if reached.get((number, first - at), 0) > first:
                    continue
                item, own = self.items[number]
                start, end, shift = at, at, first - at
                while start > 0 and start + shift > 0 and own[start - 1] == words[start - 1 + shift]:
                    start -= 1
                while end < len(own) and end + shift < n_words and own[end] == words[end + shift]:
                    end += 1
                reached[number, shift] = end + shift
                if end - start >= min(self.window, len(own)):
                    hit[start + shift:end + shift] = True
                    found.add(item)
        if not found:
            return n_words, [], []
        places = [m.span() for m in WORD.finditer(text)]
        return n_words, sorted(found), [(i, *places[i]) for i in np.flatnonzero(hit).tolist()]


def _normal(text: str | None) -> str:
    """Lower-case words with one space before, between and after them."""
    words = (text or "").encode("utf-8", "replace").translate(_FOLD).split()
    return f" {b' '.join(words).decode()} " if words else " "


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Search the ``text`` of all ``docs`` for ``items`` (``item_id``, ``text``).

    Returns one row per document: the columns to ``keep``, ``n_words``, ``item_ids`` (items
    sharing a run of ``window`` words, or the whole item where it is shorter)
    and ``hits`` (each word inside such a run, with its character places in
    the original text).  Null and empty texts have no words; items without
    words or ``item_id`` are never found; repeated items count once and
    repeated documents are each searched.  A benchmark too large for one
    automaton is searched in several passes over the documents.
    """
    items = items.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("item_id").cast("bigint"), F.col("text").cast("string")).distinct()
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = max(1, -(-chars // AUTOMATON_CHARS))
    rows = docs.select(*keep, F.col("text").cast("string").alias("_text"))
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number) if passes > 1 else items
        last = number == passes - 1
        found = _search(rows, [tuple(r) for r in part.collect()], window, list(keep), keep_text=not last)
        rows = found if last else stage(found, f"{run_folder(docs.sparkSession, 'decontamination')}/{number}")
    return rows


def _search(rows: DataFrame, items: list[tuple[int, str]], window: int, keep: list[str], keep_text: bool) -> DataFrame:
    """One pass over the documents; adds to what earlier passes have found."""
    earlier = "hits" in rows.columns
    kept = keep + ["_text"] * keep_text

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = LeakFinder(items, window)
        for batch in batches:
            found = [finder.find(text.as_py()) for text in batch.column("_text")]
            if earlier:
                old = zip(found, batch.column("item_ids").to_pylist(), batch.column("hits").to_pylist())
                found = [(n, sorted({*a, *ids}), sorted({*b, *(tuple(h.values()) for h in hits)}))
                         for (n, a, b), ids, hits in old]
            hits = [[dict(zip(("word", "start", "end"), h)) for h in f[2]] for f in found]
            columns = {name: batch.column(name) for name in kept}
            columns |= {"n_words": pa.array([f[0] for f in found], pa.int64()),
                        "item_ids": pa.array([f[1] for f in found], pa.list_(pa.int64())),
                        "hits": pa.array(hits, HITS)}
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(search, StructType(rows.select(*kept).schema.fields + StructType.fromDDL(FOUND).fields))
