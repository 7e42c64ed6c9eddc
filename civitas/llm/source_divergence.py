"""How the words of each source of texts differ from those of the others.

Every task folds whole documents into stripes: for each term of a language,
how many documents and occurrences each source has.  A task that holds many
terms writes its stripes out and starts afresh, so its memory is bounded.
Stripes of one term are merged by key.  A merged stripe holds all that the
divergences need of its term, so each is turned straight into its share of
every pair of sources and into the terms that mark a source.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitas.session import run_folder
from civitas.sources.files import stage

SCALE = 1000  # three steps of it make the unit of a share, 1,000,000,000
HELD_TERMS = 400_000  # terms of sources that a task holds before it writes its stripes
HELD_CELLS = 1 << 20  # terms by sources, or pairs of sources, handled at once
COUNTS = "array<struct<source string, documents bigint, occurrences bigint>>"
SHARES = "lang string, source string, part string, item string, value bigint"
# Bytes of a text as terms see them: A-Z lower-cased, a-z and all beyond ASCII kept, others space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _written(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    """The stripes of all terms held, by language."""
    for lang in sorted({lang for lang, _ in held}):
        numbers: dict[bytes, int] = {}
        names, term, source, documents, occurrences = [], [], [], [], []
        for (own, name), (in_documents, counted) in held.items():
            if own == lang:
                term.append(np.fromiter((numbers.setdefault(t, len(numbers)) for t in counted), np.int64, len(counted)))
                documents.append(np.fromiter(map(in_documents.__getitem__, counted), np.int64, len(counted)))
                occurrences.append(np.fromiter(counted.values(), np.int64, len(counted)))
                source.append(np.full(len(counted), len(names)))
                names.append(name)
        of_term = np.concatenate(term)
        order = np.argsort(of_term, kind="stable")
        ends = np.cumsum(np.bincount(of_term))
        entries = pa.StructArray.from_arrays(
            [pa.array(names, pa.string()).take(pa.array(np.concatenate(source)[order])),
             pa.array(np.concatenate(documents)[order]), pa.array(np.concatenate(occurrences)[order])],
            ["source", "documents", "occurrences"])
        stripes = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), entries)
        whole = pa.RecordBatch.from_arrays([pa.array([lang] * len(numbers), pa.string()), pa.array(list(numbers), pa.binary()), stripes],
                                           ["lang", "term", "counts"])
        for at in range(0, len(numbers), 10_000):
            yield whole.slice(at, 10_000)


def fold_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of the documents (``lang``, ``source``, ``text`` as bytes).  The
    empty term stands for the documents themselves, so that groups without
    terms are known too."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            terms = text.as_py().translate(_TERM_BYTES).split()
            documents, occurrences = held.setdefault((lang, source), (Counter(), Counter()))
            occurrences.update(terms)
            documents.update(set(terms))
            occurrences[b""] += 0
            documents[b""] += 1
            if sum(len(own) for own, _ in held.values()) > HELD_TERMS:
                yield from _written(held)
                held = {}
    yield from _written(held)


def merged_stripes(docs: DataFrame, least_documents: int) -> DataFrame:
    """One row for each ``lang`` and ``term`` in at least ``least_documents``
    documents, and for the empty term of each language, with the counts of
    each source.  Stripes move once; sums and lists are made where they land."""
    def text_or_empty(name: str):
        return F.coalesce(F.col(name).cast("string"), F.lit(""))

    rows = docs.select(text_or_empty("lang").alias("lang"), text_or_empty("source").alias("source"),
                       text_or_empty("text").cast("binary").alias("text"))
    entries = (rows.mapInArrow(fold_documents, f"lang string, term binary, counts {COUNTS}").repartition("lang", "term")
               .select("lang", "term", F.inline("counts")))
    sums = entries.groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
    stripes = sums.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "occurrences")).alias("counts"))
    return stripes.where((F.length("term") == 0) | (F.col("documents") >= least_documents))


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 2) / (totals + 2 * terms))``, in long
    division by ``SCALE`` so that no product passes 64 bits."""
    divisor = totals + 2 * terms
    result, rest = np.zeros_like(counts), counts + 2
    for _ in range(3):
        rest = rest * SCALE
        result, rest = result * SCALE + rest // divisor, rest % divisor
    return result + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def source_divergences(docs: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Divergences of all sources within each language of ``docs`` (``lang``,
    ``source``, ``text``).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has every other source of the language with the divergence
    of all terms; part ``term`` has the ``top_terms`` terms that the source
    uses more than the language does.  Ties go to the item first in UTF-8.

    Null text, language and source count as empty; sources without terms
    have pairs too; repeated rows count each; an empty table gives no rows;
    other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "source_divergence")
    stripes = stage(merged_stripes(docs, least_documents), f"{folder}/stripes")
    groups = (stripes.select("lang", "term", F.inline("counts")).groupBy("lang", "source")
              .agg(F.sum("occurrences").alias("total")))
    # The result pairs these groups with one another, so this list is at most
    # the square root of what is returned.
    sources: dict[str, list[tuple[str, int]]] = {}
    for lang, source, total in groups.orderBy("lang", "source").collect():
        sources.setdefault(lang, []).append((source, total))
    terms = dict(stripes.groupBy("lang").agg(F.count_if(F.length("term") > 0)).collect())

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: dict[tuple[str, int], np.ndarray] = {}

        def rows(lang: str, source: list[str], part: str, item: list, value: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(item), pa.string()), pa.array(source, pa.string()), pa.array([part] * len(item), pa.string()),
                 pa.array(item, pa.string()), pa.array(value)], ["lang", "source", "part", "item", "value"])

        def paired() -> Iterator[pa.RecordBatch]:
            for (lang, at), values in pairs.items():
                own, others = sources[lang][at][0], [name for name, _ in sources[lang][at + 1:]]
                if others:
                    yield rows(lang, [own] * len(others), "pair", others, values)
                    yield rows(lang, others, "pair", [own] * len(others), values)
            pairs.clear()

        for batch in batches:
            by_lang: dict[str, list[tuple[bytes, list[dict]]]] = {}
            for lang, term, counts in zip(*(column.to_pylist() for column in batch.columns)):
                by_lang.setdefault(lang, []).append((term, counts))
            for lang, stripes in by_lang.items():
                names, totals = [name for name, _ in sources[lang]], np.array([n for _, n in sources[lang]], dtype=np.int64)
                place = {name: at for at, name in enumerate(names)}
                step = max(1, HELD_CELLS // len(names))
                for start in range(0, len(stripes), step):
                    part = stripes[start:start + step]
                    counts = np.zeros((len(part), len(names)), dtype=np.int64)
                    for row, (_, own) in enumerate(part):
                        for entry in own:
                            counts[row, place[entry["source"]]] = entry["occurrences"]
                    real = np.array([term != b"" for term, _ in part])
                    if terms[lang]:
                        p = shares(counts, totals, terms[lang])
                        q = shares(counts.sum(axis=1), totals.sum(), terms[lang])
                    else:
                        p, q = np.ones_like(counts), np.ones(len(part), dtype=np.int64)
                    for at in range(len(names)):
                        found = divergence(p[real, at, None], p[real, at + 1:]).sum(axis=0)
                        pairs[lang, at] = pairs.get((lang, at), 0) + found
                        if len(pairs) * len(names) > HELD_CELLS:
                            yield from paired()
                        marks = np.flatnonzero(real & (counts[:, at] > 0) & (p[:, at] > q))
                        value = divergence(p[marks, at], q[marks])
                        if len(value) > top_terms:  # keep all that reach the last place, ties included
                            good = value >= np.partition(value, -top_terms)[-top_terms]
                            marks, value = marks[good], value[good]
                        if len(value):
                            yield rows(lang, [names[at]] * len(value), "term", [part[i][0].decode() for i in marks], value)
        yield from paired()

    emitted = stripes.select("lang", "term", "counts").mapInArrow(emit, SHARES)
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (emitted.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top_terms)))
