"""Tell a text's language by hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are
bound into one vector by shifting each letter's vector by its position and
multiplying; the vectors of all such triples in a text add up to its profile.
A language's prototype is the sum over its known texts, and a text gets the
language whose prototype has the highest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNKNOWN = "und"
# Texts turned into profiles at once, and at most so many characters of them.
TEXTS_AT_ONCE, CHARS_AT_ONCE = 256, 1_000_000
TRIPLES_AT_ONCE = 4096


class Profiles:
    """Turns texts into profile vectors; keeps the vectors of triples met."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
        self.vectors: dict[int, np.ndarray] = {}

    def _letter_vector(self, code: int) -> np.ndarray:
        if code not in self.vectors:
            self.vectors[code] = np.random.default_rng(code).integers(0, 2, self.dimensions).astype(np.float32) * 2 - 1
        return self.vectors[code]

    def profiles(self, texts: list[str | None], row: np.ndarray | None = None) -> np.ndarray:
        """Sum of the triples' vectors of each text, or of all texts with the
        same number in ``row``.  A triple has a letter in its middle; a space
        beside it marks where a word begins or ends."""
        row = np.arange(len(texts)) if row is None else row
        codes = [np.frombuffer(f" {(t or '').lower()} ".encode("utf-32-le", "replace"), dtype="<u4") for t in texts]
        of = np.repeat(np.arange(len(texts)), [len(c) for c in codes])
        joined = np.concatenate(codes)
        joined = np.where(self.letter[joined], joined, 32)
        there = np.zeros(0x110000, dtype=bool)
        there[joined] = True
        alphabet = np.flatnonzero(there)
        size = len(alphabet)
        letters = (np.cumsum(there) - 1)[joined]
        kept = np.flatnonzero((joined[1:-1] != 32) & (of[:-2] == of[2:]))
        triple = (letters[kept] * size + letters[kept + 1]) * size + letters[kept + 2]
        if size ** 3 <= 1 << 24:
            used = np.flatnonzero(np.bincount(triple, minlength=1))
            place = np.zeros(size ** 3, dtype=np.int64)
            place[used] = np.arange(len(used))
            triple = place[triple]
        else:
            used, triple = np.unique(triple, return_inverse=True)
        base = np.stack([self._letter_vector(int(c)) for c in alphabet])
        second, first = np.roll(base, 1, axis=1), np.roll(base, 2, axis=1)
        total, rows = np.zeros((int(row.max()) + 1, self.dimensions), dtype=np.float32), row[of[kept]]
        for start in range(0, len(used), TRIPLES_AT_ONCE):
            part = used[start:start + TRIPLES_AT_ONCE]
            vectors = first[part // size ** 2] * second[part // size % size] * base[part % size]
            own = slice(None) if len(part) == len(used) else (triple >= start) & (triple < start + len(part))
            counts = np.bincount(rows[own] * len(part) + triple[own] - start, minlength=len(total) * len(part))
            total += counts.reshape(len(total), len(part)).astype(np.float32) @ vectors
        return total


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
    """Row ranges of a batch that are small enough to treat at once."""
    start, chars = 0, 0
    for row, text in enumerate(batch.column(0)):
        size = len(text.as_py() or "")
        if row > start and (row - start >= TEXTS_AT_ONCE or chars + size > CHARS_AT_ONCE):
            yield start, row
            start, chars = row, 0
        chars += size
    if batch.num_rows > start:
        yield start, batch.num_rows


def language_prototypes(docs: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """Prototype per language from ``text`` and ``lang`` of all ``docs``.
    Texts without a language or without letters add nothing."""
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sums = Profiles(dimensions), {}
        for batch in batches:
            for start, end in _groups(batch):
                rows = batch.slice(start, end - start)
                langs, row = np.unique(rows.column(1).to_pylist(), return_inverse=True)
                for lang, profile in zip(langs.tolist(), own.profiles(rows.column(0).to_pylist(), row)):
                    sums[lang] = sums.get(lang, 0) + profile.astype(np.float64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * dimensions), "dimension": pa.array(
                np.arange(dimensions, dtype=np.int32)), "total": pa.array(total)})

    rows = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
            .mapInArrow(bundle, "lang string, dimension int, total double")
            .groupBy("lang", "dimension").agg(F.sum("total").alias("total")).collect())
    found: dict[str, np.ndarray] = {}
    for lang, dimension, total in rows:
        found.setdefault(lang, np.zeros(dimensions))[dimension] = total
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(found.items()) if np.linalg.norm(v) > 0}


def with_language(docs: DataFrame, prototypes: dict[str, np.ndarray], keep: list[Column | str]) -> DataFrame:
    """The ``keep`` columns of every row of ``docs`` with ``lang_pred`` and ``score``.

    ``score`` is the cosine with the prototype, from 0 to 1.  A text that is
    null, empty or without letters gets ``und`` and 0; so does every text when
    there are no prototypes.  Ties go to the first language in order.
    """
    names = [*prototypes, UNKNOWN]
    matrix = np.stack([*prototypes.values()]).T.astype(np.float32) if prototypes else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Profiles(next(iter(prototypes.values())).size if prototypes else 1)
        for batch in batches:
            for start, end in _groups(batch):
                rows = batch.slice(start, end - start)
                profiles = own.profiles(rows.column(0).to_pylist())
                length = np.linalg.norm(profiles, axis=1)
                best, score = np.full(len(length), len(names) - 1), np.zeros(len(length))
                if matrix is not None:
                    cosines = profiles @ matrix / np.maximum(length, 1e-9)[:, None]
                    best = np.where(length > 0, cosines.argmax(axis=1), best)
                    score = np.where(length > 0, cosines.max(axis=1).clip(0, 1), 0).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[1:], pa.array([names[i] for i in best]), pa.array(score)],
                    [*rows.schema.names[1:], "lang_pred", "score"])

    rows = docs.select(F.col("text").cast("string").alias("_text"), *keep)
    schema = rows.drop("_text").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(predict, schema)
