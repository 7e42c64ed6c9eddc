"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and applies one
operator of :mod:`civitas.llm`.  All but the last return documents with their
columns unchanged, whatever further columns they have.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.decontamination import find_leaks
from civitas.llm.language import UNKNOWN, language_prototypes, with_language
from civitas.llm.near_duplicates import near_duplicates
from civitas.llm.packing import pack_documents
from civitas.llm.secret_scan import dictionary, scan_secrets, without_secrets
from civitas.session import run_folder
from civitas.sources.files import stage
from civitas.sources.tables import read_table


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, and those less like every known
    language than labelled texts of their length ever are.

    Short texts have low scores in any language, so each length, in powers of
    two, has its own limit: half the score that 99 in 100 labelled texts reach.
    Lengths without labelled texts take the limit of the next shorter one.
    Without labelled texts, every document with a letter stays.
    """
    prototypes = language_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    size = F.floor(F.log2(F.length("text"))).alias("size")
    labelled = with_language(docs.where("lang is not null and length(text) > 0"), prototypes, [size]).where(F.col("lang_pred") != UNKNOWN)
    limits = labelled.groupBy("size").agg(F.percentile_approx("score", 0.01, 10_000).alias("score")).orderBy("size").collect()
    limit = F.lit(0.0)
    for row in limits:
        limit = F.when(F.col("size") >= row["size"], row["score"] / 2).otherwise(limit)
    rows = docs.select("text", F.struct("*").alias("document"))
    return (with_language(rows, prototypes, ["document", size])
            .where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= limit)).select("document.*"))


def drop_repeated_rows(docs: DataFrame) -> DataFrame:
    """Keep one of the rows that agree in id and text.  A text without an id
    stays once, and only if no row with an id has it.

    Only the hashes of texts are compared, so rows that occur once stay put.
    """
    text = [F.xxhash64("text"), F.hash("text")]
    keyed = docs.withColumn("_key", F.concat_ws("/", "doc_id", *text))  # leaves out a null id
    twice = keyed.groupBy("_key").count().where("count > 1").select("_key")
    named = (docs.groupBy(F.concat_ws("/", *text).alias("_key")).agg(F.count("*").alias("rows"), F.count("doc_id").alias("ids"))
             .where("ids > 0 and rows > ids").select("_key"))
    once = keyed.join(twice.union(named), "_key", "left_anti")
    first = keyed.join(twice.join(named, "_key", "left_anti"), "_key", "left_semi").dropDuplicates(["_key"])
    return once.unionByName(first).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id.
    Texts without an id are compared too, under numbers beyond all ids."""
    number = F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62))
    repeated = (near_duplicates(docs.select(number.alias("doc_id"), "text")).where("component_id <> doc_id")
                .select(F.col("doc_id").alias("_number")))
    once = drop_repeated_rows(docs)
    return once.withColumn("_number", number).join(repeated, "_number", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with a benchmark item.  Each row is
    searched and judged where it lies."""
    rows = docs.select("text", F.struct("*").alias("document"))
    found = find_leaks(rows, read_table(spark, sf_dir, "benchmark"), keep=["document"])
    return found.where(F.size("hits") == 0).select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    rows = docs.select("text", F.struct("*").alias("document"))
    found = scan_secrets(rows, dictionary(_tokenizer()), run_folder(spark, "secrets"))
    changed = F.col("document").withField("text", without_secrets())
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withField("n_chars", F.when(F.size("secrets") > 0, F.length(without_secrets()).cast(kind))
                                    .otherwise(F.col("document.n_chars")))
    return found.select(changed.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens."""
    return pack_documents(docs, _tokenizer())


STAGES = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, storing each result."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, function) in enumerate(STAGES):
        docs = stage(function(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
