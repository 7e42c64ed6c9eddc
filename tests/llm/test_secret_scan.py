"""Secret scan; all credentials here are random characters made up for the
tests, and open nothing."""

from __future__ import annotations

import os
import random
import string
import time

from civitas.llm.secret_scan import candidate_places, dictionary, scan_secrets, without_secrets

HEX = "0123456789abcdef"


def made_up(rng: random.Random) -> list[tuple[str, str, bool]]:
    """Sentences with a value in them, and whether it is a secret."""
    def some(letters: str, n: int) -> str:
        return "".join(rng.choices(letters, k=n))

    mixed = string.ascii_letters + string.digits
    secret = [("the api_key = \"{}\" of the job", some(mixed, 32)), ("set TOKEN={} first", some(mixed, 24)), ("log in with AKIA{} today", some(string.ascii_uppercase + string.digits, 16)),
              ("password: {} for all", some(mixed + "!#%", 14) + "7"), ("push with ghp_{} then", some(mixed, 36))]
    clean = [("commit {} mends it", some(HEX, 40)), ("order {} has come", some(string.digits, 16)), ("sha256 {} of the file", some(HEX, 64)),
             ("read /archive/2026/{}/harvest-report-final now", some(string.digits, 2)), ("version {}-release-candidate is out", some(string.digits, 2))]
    return [(text.format(value), value, is_secret) for group, is_secret in ((secret, True), (clean, False)) for text, value in group]


def test_secrets_are_found_and_clean_values_stay(spark, scratch_dir):
    rng = random.Random(21)
    texts = [case for _ in range(60) for case in made_up(rng)]
    words = dictionary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    table = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(texts)], "doc_id int, text string")
    masked = dict(scan_secrets(table, words, scratch_dir).select("doc_id", without_secrets()).collect())
    found = sum(value not in masked[i] for i, (_, value, is_secret) in enumerate(texts) if is_secret)
    changed = sum(masked[i] != text for i, (text, _, is_secret) in enumerate(texts) if not is_secret)
    print(f"found {found} of 300, changed {changed} of 300 clean")
    assert found >= 285 and changed <= 6


def test_long_runs_of_punctuation_take_no_longer():
    for run in ("." * 100_000, ",;" * 50_000, "&a" * 50_000, ")" * 100_000):
        begun = time.process_time()
        assert candidate_places(f"key={run} x") in ([], [(4, 4 + len(run))], [(4, 5)])
        candidate_places(f"token: {run}x")
        assert time.process_time() - begun < 1
    assert candidate_places("key=a..b.) c") == [(4, 8)]


def test_tables_with_columns_of_the_same_names(spark, scratch_dir):
    rows = [(1, "token = \"x8Kq02LmVb7RtY31\"", "k", "old"), (2, None, None, None), (2, None, None, None)]
    got = scan_secrets(spark.createDataFrame(rows, "doc_id int, text string, key string, secrets string"), frozenset(), scratch_dir)
    assert sorted((r.doc_id, r.key, len(r.secrets)) for r in got.collect() if r.key) == [(1, "k", 1)] and got.count() == 3
