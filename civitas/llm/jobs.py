"""Ready-made training-data jobs, each a function of ``(spark, tables_dir)``.

Every job reads its whole table, applies one operator of this package with
production parameters and returns the full result.  Tokenizer files come from
``tokenizer_dir`` or else from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.chat import format_chats, learn_roles
from civitas.llm.decontamination import find_leaks
from civitas.llm.html_text import extract_main_text
from civitas.llm.language import language_prototypes, with_language
from civitas.llm.near_duplicates import near_duplicates
from civitas.llm.packing import pack_documents
from civitas.llm.quality import score_quality
from civitas.llm.quality_rules import ALL_RULES, LENGTH_AND_REPETITION, passes, rule_ledger
from civitas.llm.secret_scan import dictionary, scan_secrets
from civitas.llm.source_divergence import source_divergences
from civitas.llm.token_counts import count_tokens
from civitas.llm.vector_search import top_products
from civitas.llm.whitening import whiten
from civitas.session import run_folder
from civitas.sources.files import stage
from civitas.sources.tables import read_table


def _tokenizer(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in four, by its id, that models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share ten words in a row with a benchmark item."""
    found = find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    names = F.concat_ws(",", F.array_sort(F.col("item_ids").cast("array<string>")))
    return found.select("doc_id", "n_words", F.size("hits").cast("bigint").alias("n_hit"),
                        F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"), "hits")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as pieces placed in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), _tokenizer(tokenizer_dir, "word_bpe_49k.json"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three in four of them."""
    docs = read_table(spark, tables_dir, "documents")
    prototypes = language_prototypes(docs.where(~held_out()))
    return with_language(docs, prototypes, ["doc_id", held_out().alias("held_out")])


def finite_vectors(rows: DataFrame) -> DataFrame:
    """The ``embeddings`` whose vector holds finite numbers only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("embedding").isNotNull() & finite)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, in 1/256 steps."""
    vectors = finite_vectors(read_table(spark, tables_dir, "embeddings")).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document."""
    return count_tokens(read_table(spark, tables_dir, "documents"), _tokenizer(tokenizer_dir, "piece_bpe_32k.model"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of 0.9 or more of their three-word runs."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, with its length."""
    pages = extract_main_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good."""
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
    return score_quality(read_table(spark, tables_dir, "documents"), trusted)


def document_secrets(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The places of credentials in every document."""
    words = dictionary(_tokenizer(tokenizer_dir, "word_bpe_49k.json"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs, words, run_folder(spark, "secrets"))
    return found.select("doc_id", F.size("secrets").cast("bigint").alias("n_secrets"), "secrets")


def conversation_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speaker and canonical form of every turn, learned from three conversations in four."""
    turns = read_table(spark, tables_dir, "conversations")
    return format_chats(turns, learn_roles(turns.where(~held_out("conv_id"))))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measurements of every document and whether it passes all quality rules."""
    folder = run_folder(spark, "quality_rules")
    ledger = stage(rule_ledger(read_table(spark, tables_dir, "documents")), f"{folder}/ledger")
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes(LENGTH_AND_REPETITION)).alias("base_failed"), passes(ALL_RULES).alias("kept"), "failures")


def source_word_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each source's use of words differs from the other sources of its language."""
    return source_divergences(read_table(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings in steps of 1/64, on their 32 strongest directions."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    return whiten(finite_vectors(read_table(spark, tables_dir, "embeddings")).select("vec_id", steps.alias("vector")))
