"""Find credentials in text and weed out false positives with a random forest.

Every long run of letters and digits that looks unlike a word is a finding, and
so is any value given to a name such as ``password``, ``token`` or ``key``.
The forest judges it by its length, how its characters follow each other, how
much of it dictionary words cover, whether it stands in a path, and the words
beside it.  It learns from findings that are labelled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.sources.files import stage

CANDIDATE = re.compile(r"[A-Za-z0-9+/_\-]{12,}={0,2}")
SECRET_NAMES = ("key", "token", "secret", "password", "passwd", "passphrase", "passcode", "pwd", "credential")
# A value in quotes, or else up to a space, a quote, closing punctuation or the next assignment.
# A run of punctuation is looked at once, where it begins, so long runs take no longer than other text.
ASSIGNED = re.compile(r"""(?:(?<![A-Za-z])(?i:password|passwd|passphrase|passcode|pwd|(?:api|auth|access|private|secret)?(?:token|key)|secret|credentials?)
                          |(?<=[a-z0-9])(?:Password|Token|Secret|Key))[0-9]*["'`]?\]?[ \t]*(?::=|=>|==?|:)[ \t]*
                          (?:(?P<quote>["'`])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])+)(?P=quote)
                          |(?P<bare>(?:(?!(?<![,;&.)\]}])[,;&.)\]}]+(?:\s|$)|[,;&][\w.-]+=)[^\s"'`<>])+))""", re.X)
# Publicly documented beginnings of cloud, code-hosting, chat and payment credentials.
KNOWN_FORMAT = re.compile(r"(AKIA|ASIA)[A-Z0-9]{16}$|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|eyJ")
BESIDE = 40  # characters looked at on either side
SECRET_WORDS = (*SECRET_NAMES, "auth", "bearer", "private")
OTHER_WORDS = ("sha", "sha1", "sha256", "sha512", "md5", "hash", "commit", "checksum", "digest", "etag", "uuid", "guid", "revision", "version", "build",
               "order", "isbn", "phone", "card", "account", "id")
FEATURES = ("length", "entropy", "kind_changes", "vowel_steps", "digits", "capitals", "hexadecimal", "dictionary", "in_path",
            "assigned", "quoted", "secret_word", "other_word", "known_format")
FINDING = "key bigint, start int, end int, features array<double>"


def dictionary(tokenizer_file: str, shortest: int = 4) -> frozenset[str]:
    """Whole words in the vocabulary of a word-level tokenizer."""
    from tokenizers import Tokenizer

    words = (t[:-4] for t in Tokenizer.from_file(tokenizer_file).get_vocab() if t.endswith("</w>"))
    return frozenset(w for w in words if len(w) >= shortest and w.isascii() and w.isalpha())


def finding_features(text: str, start: int, end: int, words: frozenset[str]) -> list[float]:
    """What the forest sees of ``text[start:end]``, in the order of ``FEATURES``."""
    value, before = text[start:end], text[max(0, start - BESIDE):start]
    _, counts = np.unique(list(value), return_counts=True)
    share = counts / len(value)
    kinds = ["9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else "-" for c in value]
    vowels = [c in "aeiouAEIOU" for c in value if c.isalpha()]
    lower, covered = value.lower(), 0
    at = 0
    while at < len(lower):  # longest dictionary word first
        size = next((n for n in range(min(14, len(lower) - at), 3, -1) if lower[at:at + n] in words), 0)
        covered += size
        at += size or 1
    beside = re.findall(r"[a-z0-9]+", before.lower())[-3:]
    mark = before.rstrip(" \"'`")[-1:]
    return [float(x) for x in (
        len(value), -(share * np.log2(share)).sum(), sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, len(value) - 1),
        sum(a != b for a, b in zip(vowels, vowels[1:])) / max(1, len(vowels) - 1), kinds.count("9") / len(value),
        kinds.count("A") / len(value), bool(re.fullmatch("[0-9a-fA-F]+", value)), covered / len(value),
        "/" in value or before[-1:] in ("/", "\\", ".") or text[end:end + 1] in ("/", "\\"), mark in ("=", ":") and bool(mark),
        before[-1:] in ("\"", "'", "`") and bool(before),
        any(w in b for w in SECRET_WORDS for b in beside), any(b == w for w in OTHER_WORDS for b in beside),
        bool(KNOWN_FORMAT.match(value)))]


def candidate_places(text: str) -> list[tuple[int, int]]:
    """Start and end of each candidate, in order; none overlap."""
    places, lower = [], text.lower()
    if any(map(lower.__contains__, SECRET_NAMES)):
        places = [match.span("quoted" if match["quoted"] else "bare") for match in ASSIGNED.finditer(text)]
    given = iter([*places, (len(text), len(text))])
    start, end = next(given)
    for match in CANDIDATE.finditer(text):
        value = match.group()
        while end <= match.start():
            start, end = next(given)
        if match.end() <= start and (any(map(value.__contains__, "0123456789")) or len(value) >= 16 and not value.isalpha()):
            places.append(match.span())
    return sorted(places)


def find_candidates(docs: DataFrame, words: frozenset[str]) -> DataFrame:
    """All findings in ``text``, once for each different text, whose hash is
    ``key``: places ``start`` and ``end``, and ``features``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                rows += [(key, *place, finding_features(text, *place, words)) for place in candidate_places(text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                    (pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.float64())))], ["key", "start", "end", "features"])

    texts = docs.where(F.col("text").isNotNull()).select(text_key(), F.col("text").cast("string"))
    return texts.mapInArrow(find, FINDING).dropDuplicates(["key", "start", "end"])


def text_key() -> Column:
    return F.xxhash64("text").alias("key")


def rule_labels(findings: DataFrame) -> DataFrame:
    """Label the findings that are plain to see, for want of labels by people.

    1: a random-looking value of a documented credential format, or given to a
    name such as ``token`` or ``password`` and unlike a single word.  0: digits
    only, mostly dictionary words (in a path, half of it is enough), or a value
    beside a word such as ``sha`` or ``version``.  Others stay unlabelled.
    """
    def of(name: str) -> Column:
        return F.col("features")[FEATURES.index(name)]

    random = (of("entropy") > 2.8) & (of("dictionary") < 0.5) & (of("digits") < 1)
    no_word = (of("digits") > 0) | (of("kind_changes") > 0.3) | (of("length") >= 16)
    path = (of("in_path") == 1) & (of("assigned") == 0) & (of("dictionary") >= 0.5)
    return findings.withColumn("label", F.when(
        random & ((of("known_format") == 1) | (of("assigned") == 1) & (of("secret_word") == 1) & no_word), 1.0)
                               .when((of("digits") == 1) | (of("dictionary") >= 0.7) | path | (of("other_word") == 1), 0.0)
                               ).where(F.col("label").isNotNull())


def train_forest(labelled: DataFrame, trees: int = 40, depth: int = 6) -> RandomForestClassificationModel | None:
    """A forest from labelled findings (``features``, ``label`` 0 or 1), or
    None if they don't hold both labels.  The features leave out the words
    beside a value in most trees' splits, so unnamed secrets are found too."""
    if labelled.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird",
                                    featuresCol="vector", labelCol="label")
    return forest.fit(labelled.select(array_to_vector("features").alias("vector"), "label"))


def judge_findings(findings: DataFrame, forest: RandomForestClassificationModel | None, least: float = 0.5) -> DataFrame:
    """Findings with ``score``, the forest's vote for a secret, from ``least`` on.
    Without a forest, those stay that :func:`rule_labels` calls secrets, with a null score."""
    if forest is None:
        return rule_labels(findings).where("label = 1").select(*findings.columns, F.lit(None).cast("double").alias("score"))
    judged = forest.transform(findings.withColumn("vector", array_to_vector("features")))
    return judged.withColumn("score", vector_to_array("probability")[1]).where(F.col("score") >= least).select(*findings.columns, "score")


def with_secrets(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``: the ``start``, ``end`` and ``score`` of each
    secret in the text, in order; an empty array if there are none.  A column
    ``secrets`` that ``docs`` has already is replaced."""
    found = F.array_sort(F.collect_list(F.struct("start", "end", "score")))
    places = secrets.groupBy(F.col("key").alias("_text_key")).agg(found.alias("_found"))
    none = F.array().cast("array<struct<start: int, end: int, score: double>>")
    return (docs.withColumn("_text_key", F.xxhash64("text")).join(places, "_text_key", "left")
            .withColumn("secrets", F.coalesce("_found", none)).drop("_text_key", "_found"))


def without_secrets(text: str = "text", secrets: str = "secrets", mask: str = "[secret]") -> Column:
    """The text with each secret replaced by ``mask``."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    masked = F.aggregate(secrets, start, lambda state, s: F.struct(
        F.concat(state["done"], F.substring(F.col(text), state["at"] + 1, s["start"] - state["at"]), F.lit(mask)).alias("done"),
        s["end"].alias("at")), lambda state: F.concat(state["done"], F.substring(F.col(text), state["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, masked).otherwise(F.col(text))


def scan_secrets(docs: DataFrame, words: frozenset[str], folder: str, labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with their ``secrets`` (see :func:`with_secrets`).

    The forest learns from ``labelled`` findings, or from :func:`rule_labels`
    of the collection's own.  Findings are stored once under ``folder``.  A
    null or empty text has no secrets; equal texts are judged once; a table
    without text gives no secrets; other columns are kept as they are.
    """
    findings = stage(find_candidates(docs, words), f"{folder}/findings")
    forest = train_forest(labelled if labelled is not None else rule_labels(findings))
    return with_secrets(docs, judge_findings(findings, forest))
