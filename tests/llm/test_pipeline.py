"""The corpus pipeline on a few made-up documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, scratch_dir):
    rng = random.Random(1)

    def text(n=60):
        return " ".join("".join(rng.choices(["the", "ing", "er", "an", "wh", "st"], k=3)) for _ in range(n))

    copied, asked = text(), text(20)
    key = "".join(rng.choices("0123456789abcdef", k=40))  # opens nothing
    texts = [copied, copied + " more", f"{text()} {asked}", f'{text()} token = "{key}" {text(5)}', "123 456", None, text()]
    texts += [f"{text()} order {rng.randrange(10**15, 10**16)}" for _ in range(5)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), 0.5) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string, n_chars int, score double")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, asked)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = docs
    for _, function in corpus_pipeline.STAGES[:-1]:
        kept = function(spark, kept, scratch_dir)
        assert kept.schema.names == docs.schema.names
    rows = {r.doc_id: r for r in kept.collect()}
    assert sorted(rows) == [0, 3, *range(6, 12)]
    assert key not in rows[3].text and "[secret]" in rows[3].text and rows[3].n_chars == len(rows[3].text)
    assert all(rows[i].text == texts[i] for i in rows if i != 3)
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()} == set(rows)


def test_language_stage_rejects_unknown_languages_only(spark, scratch_dir):
    rng = random.Random(2)

    def text(syllables, n):
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n))

    known, other = ["the", "ing", "er", "an", "wh", "st"], ["ни", "ть", "щу", "ря"]
    rows = [(i, text(known, 40), "en") for i in range(150)] + [(i, text(known, 40), None) for i in range(150, 170)]
    rows += [(170, text(known, 1), None), (171, text(other, 40), None), (172, text(other, 40) + " the", None), (173, "12 3", None), (174, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    few = docs.where("lang is null or doc_id < 5")  # five labelled texts are enough to tell other languages
    assert sorted(r.doc_id for r in corpus_pipeline.identify_languages(spark, few, scratch_dir).collect()) == [*range(5), *range(150, 171)]
    for labelled, kept in ((docs, range(171)), (docs.withColumn("lang", F.lit(None).cast("string")), range(173))):
        assert sorted(r.doc_id for r in corpus_pipeline.identify_languages(spark, labelled, scratch_dir).collect()) == [*kept]


def test_one_row_stays_of_repeated_rows(spark, scratch_dir):
    rng = random.Random(3)
    a, b, c, d = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(4))
    rows = [(1, a), (1, a), (2, b), (3, b), (3, b), (4, c), (None, c), (None, d), (None, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir).collect()
    assert sorted(map(tuple, kept), key=str) == [(1, a), (2, b), (4, c), (None, d)]


def test_rows_without_an_id_are_judged_like_others(spark, scratch_dir):
    rng = random.Random(4)
    a, b, c, asked = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(4))
    rows = [(None, a + " more"), (7, a), (None, b), (None, b + " more"), (None, f"{c} {asked}"), (None, None), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    spark.createDataFrame([(1, asked)], "item_id bigint, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    texts = [r.text for r in kept.collect()]
    assert a in texts and a + " more" not in texts and (b in texts) != (b + " more" in texts) and len(texts) == 5
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, scratch_dir)
    assert {r.text for r in clean.collect()} == {*texts} - {f"{c} {asked}"}
