"""Quality rules kept as a ledger of failure bits.

Every text is measured once and every rule judged once.  The ledger holds the
measurements and one bit per failed rule, so a policy (a named choice of
rules) is a bit mask: applying another version, or asking what each of its
rules removes, never reads a text again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_letters", "n_capitals", "n_exclaims", "n_bars", "n_stutters")

# Each rule and when a text fails it, for languages that part words by spaces.
# A rule keeps its place, which is its bit.
RULES = (
    ("few_words", "n_words < 20"),
    ("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("long_words", "word_chars > 12 * n_words"),
    ("short_words", "word_chars < 3 * n_words"),
    ("few_letters", "3 * n_letters < word_chars"),
    ("shouting", "2 * n_capitals > n_letters"),
    ("exclamations", "5 * n_exclaims > n_words"),
    ("cut_lists", "10 * n_bars > n_words"),
    ("stutter", "10 * n_stutters > 3 * n_words"),
)
BIT = {name: 1 << place for place, (name, _) in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A version of the rules that a kept document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(BIT[name] for name in self.rules)


LENGTH_AND_REPETITION = Policy("length and repetition", ("few_words", "repeated_passages"))
ALL_RULES = Policy("all rules", tuple(BIT))

_SPACE = b" \t\n\r\x0b\x0c"
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes of a character after its first
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123)) + bytes(range(0xC3, 0xF5))  # beyond ASCII, by first byte


def repeated_words(words: Sequence[bytes], width: int = WINDOW_WORDS) -> int:
    """How many of the words lie in a window of ``width`` words (a power of
    two) that the text holds twice or more.

    Windows get numbers, equal ones the same: those of two words from the
    numbers of their words, those of four from those of two, and so on.
    """
    if len(words) <= width:
        return 0
    known: dict[bytes, int] = {}
    numbers = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    reach = 1
    while reach < width:
        both = numbers[:-reach] * (int(numbers.max()) + 1) + numbers[reach:]
        distinct, numbers = np.unique(both, return_inverse=True)
        if len(distinct) == len(both):
            return 0
        reach *= 2
    begins = np.bincount(numbers)[numbers] > 1
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[:-width] += begins
    edges[width:] -= begins
    return int((np.cumsum(edges) > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The ``MEASURES`` of one text.  Words are parted by ASCII white space."""
    def count(chars: bytes) -> int:
        return len(text) - len(text.translate(None, chars))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, _SPACE + _CONTINUED)), count(b"#*$%&|<>"), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), count(_LETTERS), count(_CAPITALS), text.count(b"!"), text.count(b"|"),
            sum(map(eq, words, words[1:])))


def rule_ledger(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row for each row of ``docs``: ``key``, all ``MEASURES`` of its whole
    ``text`` and ``failures``, the bits of the rules that it fails.

    A null or empty text has no words and fails ``few_words``.  Repeated rows
    are judged each, an empty table gives no rows, and other columns are
    ignored, whatever their names.
    """
    kind = docs.schema[key].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measured = np.array([measure(text.as_py() or b"") for text in batch.column(1)], dtype=np.int64)
            columns = measured.reshape(-1, len(MEASURES)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], ["key", *MEASURES])

    failed: Column = F.lit(0).cast("bigint")
    for name, condition in RULES:
        failed = failed.bitwiseOR(F.when(F.expr(condition), F.lit(BIT[name])).otherwise(0).cast("bigint"))
    rows = docs.select(F.col(key).alias("key"), F.col("text").cast("string").cast("binary").alias("text"))
    return (rows.mapInArrow(judge, f"key {kind}, " + ", ".join(f"{m} bigint" for m in MEASURES))
            .withColumnRenamed("key", key).withColumn("failures", failed))


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes every rule of ``policy``."""
    return F.col("failures").bitwiseAND(policy.mask) == 0


def ablations(ledger: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    """What each rule of each policy removes.

    Returns ``version``, ``rule``, ``documents`` (all in the ledger), ``kept``
    by the policy, ``failed`` (documents that fail the rule) and
    ``failed_alone``: those that the policy would keep without this rule.
    Documents are first counted by their bits; there are few distinct ones.
    An empty ledger gives no rows.
    """
    rules = F.array(*[F.struct(F.lit(p.version).alias("version"), F.lit(rule).alias("rule"), F.lit(p.mask).cast("bigint").alias("mask"),
                               F.lit(BIT[rule]).cast("bigint").alias("bit")) for p in policies for rule in p.rules])
    patterns = ledger.groupBy("failures").agg(F.count("*").alias("n")).select("failures", "n", F.explode(rules).alias("r"))
    within = F.col("failures").bitwiseAND(F.col("r.mask"))

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return patterns.groupBy("r.version", "r.rule").agg(
        F.sum("n").alias("documents"), total(within == 0).alias("kept"),
        total(within.bitwiseAND(F.col("r.bit")) != 0).alias("failed"), total(within == F.col("r.bit")).alias("failed_alone"))
