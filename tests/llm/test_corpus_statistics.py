"""Quality rules, divergences of sources and whitening against plain versions.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitas.llm import source_divergence
from civitas.llm.jobs import rule_verdicts, source_word_use, whitened_vectors
from civitas.llm.quality_rules import ALL_RULES, LENGTH_AND_REPETITION, Policy, ablations, passes, repeated_words, rule_ledger
from civitas.llm.whitening import whiten

# Two further columns whose names the operators use as well.
DOCS = "doc_id bigint, text string, lang string, source string, failures string, counts int"


def stored(spark, folder, name, rows, schema):
    frame = spark.createDataFrame(rows, schema)
    frame.write.parquet(f"{folder}/{name}.parquet")
    return frame


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_rule_measures_equal_plain_ones(spark, scratch_dir):
    rng = random.Random(5)
    few = ["a", "b", "é€", "𝄞x", "|", "#1", "The"]
    texts = [None, "", " \n\t", "a", "a " * 9, "a " * 8, "x y  z", "l one\nl one\n\nl one \n \n \nl two", "a b " * 40_000]
    texts += ["".join(rng.choice(few) + rng.choice([" ", "  ", "\n", "\x0b", "\r\n"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    rows = [(i // 2 if i % 7 else None, t, "en", "s", "x", 1) for i, t in enumerate(texts)]
    stored(spark, scratch_dir, "documents", rows, DOCS)
    got = rule_verdicts(spark, scratch_dir).collect()
    want = Counter((row[0], *plain_measures(row[1])) for row in rows)
    assert Counter(tuple(r)[:6] for r in got) == want
    for r in got:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_repeated_words_covers_first_and_overlapping_windows():
    once = [b"%d" % i for i in range(8)]
    assert repeated_words(once + [b"x"] + once) == 16
    assert repeated_words([b"a"] * 9) == 9
    assert repeated_words(once + once[:7]) == 0


def test_rules_keep_prose_and_drop_noise(spark):
    rng = random.Random(6)
    prose = " ".join("".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(200)) + "."
    noise = [prose.upper(), prose.replace(" ", " | "), prose.replace(" ", "### "), prose.replace(" ", "!! "),
             " ".join(w for w in prose.split()[:60] for _ in range(6)), "\n".join([prose[:200]] * 9), "1 2 3 " * 30]
    ledger = rule_ledger(spark.createDataFrame(enumerate([prose, *noise]), "doc_id bigint, text string"))
    assert [r["doc_id"] for r in ledger.where(passes(ALL_RULES)).collect()] == [0]


def test_ablations_equal_a_new_count_without_each_rule(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choice(["so", "it!", "GOES", "|", "on"][:rng.randrange(1, 6)]) for _ in range(rng.randrange(60))) for _ in range(200)]
    ledger = rule_ledger(spark.createDataFrame(enumerate(texts), "doc_id bigint, text string"))
    second = Policy("second", ("few_words", "shouting", "cut_lists"))
    for row in ablations(ledger, [LENGTH_AND_REPETITION, second]).collect():
        policy = second if row["version"] == "second" else LENGTH_AND_REPETITION
        without = Policy("", tuple(r for r in policy.rules if r != row["rule"]))
        kept = ledger.where(passes(policy)).count()
        assert (row["documents"], row["kept"]) == (200, kept)
        assert row["failed_alone"] == ledger.where(passes(without)).count() - kept
        assert row["failed"] == ledger.where(~passes(Policy("", (row["rule"],)))).count()


def plain_divergences(rows):
    terms, groups, found_in = defaultdict(Counter), set(), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        own = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang or "", source or ""))
        terms[lang or "", source or ""].update(own)
        found_in[lang or ""].update(set(own))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in found_in[lang].items() if n >= 10]

        def shares(*names):
            counts = {t: sum(terms[lang, name][t] for name in names) for t in kept}
            return {t: 1 + 10**9 * (n + 2) // (sum(counts.values()) + 2 * len(kept)) for t, n in counts.items()}

        def value(p, q):
            return (p - q) ** 2 // (p + q)

        others = [s for own, s in groups if own == lang]
        p, q = shares(source), shares(*others)
        parts = {"pair": [(sum(value(p[t], r[t]) for t in kept), s) for s in others if s != source for r in [shares(s)]],
                 "term": [(value(p[t], q[t]), t) for t in kept if terms[lang, source][t] and p[t] > q[t]]}
        for part, items in parts.items():
            items.sort(key=lambda x: (-x[0], x[1].encode()))
            out |= {(lang, source, part, item, n, rank) for rank, (n, item) in enumerate(items, 1) if part == "pair" or rank <= 10}
    return out


@pytest.mark.parametrize("held", [400_000, 30])
def test_source_divergences_equal_plain_ones(spark, scratch_dir, monkeypatch, held):
    monkeypatch.setattr(source_divergence, "HELD_TERMS", held)
    monkeypatch.setattr(source_divergence, "HELD_CELLS", held)
    rng = random.Random(8)
    vocabulary = [f"{a}{b}" for a in ("la", "El", "ñu", "über", "Z", "ﬀ") for b in ("", "s", "É", "𝄞")]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(30))) + "-x9y", rng.choice(["en", "es", None]),
             rng.choice(["a", "b", "é", None]), "x", 1) for i in range(300)]
    rows += [(1, None, "en", "silent", "x", 1), (2, "one", "xx", "a", "x", 1), (3, "two", "xx", "b", "x", 1), (4, "only", "yy", "a", "x", 1)]
    rows += [(5, "la " * 20_000, "es", "a", "x", 1)] * 2
    stored(spark, scratch_dir, "documents", rows, DOCS)
    got = [tuple(r) for r in source_word_use(spark, scratch_dir).select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(got) == len(set(got)) and set(got) == plain_divergences(rows)


def test_whitened_vectors_have_identity_covariance(spark, scratch_dir):
    rng = np.random.default_rng(9)
    made = (rng.normal(size=(600, 40)) @ rng.normal(size=(40, 40)) + 3).astype(np.float32)
    made[10:30] = made[9]
    rows = [(i if i % 50 else None, [float(x) for x in v], 1) for i, v in enumerate(made)]
    odd = [(1, None, 1), (2, [1.0] * 39 + [None], 1), (3, [1.0] * 39 + [float("nan")], 1), (4, [float("-inf")] * 40, 1), (5, [], 1), (6, [1.0], 1)]
    rows = [r for r in rows if r[0] is not None]
    stored(spark, scratch_dir, "embeddings", rows + odd, "vec_id bigint, embedding array<float>, n int")
    got = whitened_vectors(spark, scratch_dir).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(np.array([r[1] for r in rows]) * 64).astype(np.int64) + 1_000_000
    n = len(x)
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert len(got) == 32 * n and set(got["n"]) == {n}
    white = got["whitened"].to_numpy().reshape(n, 32)
    assert np.abs(white.T @ white / n - np.eye(32)).max() < 1e-9 and got["identity_error"].max() < 1e-9
    assert np.allclose(got["explained"].to_numpy()[:32], values[:32] / values.sum(), rtol=1e-9)
    assert got["deviation"].to_list()[::32] == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_whitening_of_odd_tables(spark):
    schema = "vec_id bigint, vector array<bigint>, whitened int"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, [5, 5], 1)] * 3, schema)).collect() == []
    line = whiten(spark.createDataFrame([(None, [0, 0], 1), (1, [2, 2], 1), (1, [2, 2], 1), (2, [4, 4], 1)], schema)).collect()
    assert len(line) == 4 and {r["component"] for r in line} == {1} and {r["explained"] for r in line} == {1.0}
    far = whiten(spark.createDataFrame([(i, [i * 1_000_000], 1) for i in range(3000)], schema))
    exact = {i: (3000 * i * 1_000_000 - 2999 * 1500 * 1_000_000) ** 2 for i in range(3000)}
    assert all(r["deviation"] == (exact[r["vec_id"]] if exact[r["vec_id"]] < 2**63 else None) for r in far.collect())


def test_empty_documents_give_no_statistics(spark, scratch_dir):
    documents = stored(spark, scratch_dir, "documents", [], DOCS)
    assert source_word_use(spark, scratch_dir).collect() == []
    assert rule_verdicts(spark, scratch_dir).collect() == []
    assert ablations(rule_ledger(documents), [ALL_RULES]).select(F.count("*")).first()[0] == 0
