"""The text operators against plain versions of themselves.

All texts, pages, findings and chats here are made up for the tests; the
credentials are random letters and open nothing.
"""

from __future__ import annotations

import os
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from civitas.llm.chat import format_chats, learn_roles
from civitas.llm.decontamination import find_leaks
from civitas.llm.html_text import PageLines, extract_main_text, main_text, shared_lines
from civitas.llm.language import language_prototypes, with_language
from civitas.llm.near_duplicates import near_duplicates
from civitas.llm.packing import pack_documents, plan_sequences
from civitas.llm.quality import score_quality
from civitas.llm.secret_scan import candidate_places, dictionary, scan_secrets, without_secrets
from civitas.llm.token_counts import MARK, PieceCounter, count_tokens, vocabulary_pieces
from civitas.llm.vector_search import top_products
from civitas.llm.wordids import WordIds

DOCS = "doc_id bigint, text string, lang string, score int, hits string"  # two names that operators use as well


def tokenizer(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", 1, "x") for i, t in enumerate(texts)], DOCS)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    base = words(rng, 80)
    texts = [None, "", " \t", "a", "A", "a b", "a  B", "x y z", "é É", "é é"] + [" ".join(base)] * 5
    for _ in range(60):  # near copies around the threshold
        copy = list(base)
        for _ in range(rng.randrange(9)):
            copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(rng, rng.randrange(1, 60))) for _ in range(60)] + [" ".join(words(rng, 30_000, 10**6))] * 2

    def grams(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(own[i:i + 3]) for i in range(len(own) - 2)} if len(own) > 2 else {tuple(own)} if own else set()

    sets, root = [grams(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 90 * len(a | sets[j]) > 0 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = near_duplicates(docs(spark, texts), words=3, percent=90).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [(i, len(s), root[i]) for i, s in enumerate(sets)]


def test_leaks_equal_brute_force(spark):
    rng = random.Random(2)
    items = [(i, " ".join(words(rng, rng.randrange(1, 40), 30))) for i in range(20)] + [(20, None), (None, "a b"), (21, "?!"), (0, "w1 w2")]
    texts = [None, "", "..."] + [" ".join(words(rng, 60, 30)) for _ in range(20)]
    for _, item in items[:20]:
        own, at = item.split(), rng.randrange(20)
        texts.append("Some, text! " + "; ".join(own[at // 2:]).upper() + " END")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def plain(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return pattern.findall(text)

    expected = []
    for text in texts:
        own, hit, found = plain(text), set(), set()
        for item, question in items:
            asked = plain(question) if item is not None else []
            size = min(10, len(asked))
            for i in range(len(asked) - size + 1 if asked else 0):
                for j in range(len(own) - size + 1):
                    if own[j:j + size] == asked[i:i + size]:
                        hit |= {*range(j, j + size)}
                        found.add(item)
        expected.append((len(own), sorted(hit), sorted(found)))
    got = sorted(find_leaks(docs(spark, texts), spark.createDataFrame(items, "item_id bigint, text string")).collect())
    assert [(r.n_words, [h.word for h in r.hits], r.item_ids) for r in got] == expected
    for row in got:
        text = texts[row.doc_id]
        assert [text[h.start:h.end].lower() for h in row.hits] == [plain(text)[h.word] for h in row.hits]


def test_packing_places_every_id_once(spark):
    rng = random.Random(3)
    texts = [None, "", "One, two.", "<|endoftext|> x"] + [" ".join(words(rng, int(rng.paretovariate(0.7)) % 3000)) for _ in range(80)]
    rows = pack_documents(docs(spark, texts), tokenizer(), capacity=256).toPandas()
    plain = Tokenizer.from_file(tokenizer())
    for doc, own in rows.sort_values("piece").groupby("doc_id"):
        length = len(plain.encode(texts[doc] or "", add_special_tokens=False).ids) + 1
        assert own["length"].sum() == length and (own["length"].iloc[:-1] == 256).all()
        assert own["start"].tolist() == list(range(0, length, 256))
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 256
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 256) + 2


def test_plan_uses_each_length_as_often_as_it_occurs():
    rng = random.Random(4)
    histogram = {n: rng.randrange(1, 50) for n in rng.sample(range(1, 101), 60)} | {34: 5000}
    used: dict[int, int] = {}
    for combination, times in plan_sequences(histogram, 100):
        assert sum(n * k for n, k in combination.items()) <= 100
        for n, k in combination.items():
            used[n] = used.get(n, 0) + k * times
    assert used == histogram


def test_word_ids_equal_the_tokenizer():
    rng = random.Random(5)
    letters = list("ab,.'!1é́ \n\t\x0b\x1c 　ÀÉßΣςİᄒ한<|>endoftext🙂")
    texts = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(3000)]
    own = WordIds(tokenizer())
    assert own.encode(texts) == [np.array(e.ids, dtype="<u4").tobytes() for e in own.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_token_counts_equal_the_unigram_tokenizer(spark):
    pieces = vocabulary_pieces(tokenizer("piece_bpe_32k.model"))
    plain = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items()], unk_id=0, byte_fallback=False))
    plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Metaspace(replacement=MARK, prepend_scheme="always")])
    texts = [None, "", " \n", "The history of everything, everywhere.", "aaaaaaaaaaaaaaa bananabanana", "Größe señal 東京"]
    got = sorted(count_tokens(docs(spark, texts), tokenizer("piece_bpe_32k.model")).collect())
    assert [r.n_tokens for r in got] == [len(plain.encode(t or "").ids) for t in texts]
    assert PieceCounter({"▁": -1.0, "a": -1.0, "aa": -2.0}).word("aa") == 2  # of equal scores, the longer last piece
    assert PieceCounter({"▁": -1.0}).word("é") == 3  # an unknown character counts as its bytes


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(6)
    syllables = {"aa": ["the", "ing", "er", "wh"], "bb": ["que", "eau", "é", "oi"], "cc": ["я", "ни", "ть", "щ"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)), lang, 1, "x")
            for i in range(60) for lang in (list(syllables)[i % 3],)]
    prototypes = language_prototypes(spark.createDataFrame(rows[:30], DOCS))
    odd = [(90, None, None, 1, "x"), (91, "", "aa", 1, "x"), (92, "123 !", "aa", 1, "x")]
    got = {r.doc_id: r for r in with_language(spark.createDataFrame(rows[30:] + odd, DOCS), prototypes, ["doc_id", "lang"]).collect()}
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for i, r in got.items() if i < 90)
    assert [(got[i].lang_pred, got[i].score) for i in (90, 91, 92)] == [("und", 0.0)] * 3
    assert with_language(spark.createDataFrame(rows[:2], DOCS), {}, ["doc_id"]).first().lang_pred == "und"


@pytest.mark.parametrize("spread", [1, 40])
def test_top_products_equal_brute_force(spark, spread, monkeypatch):
    import civitas.llm.vector_search as search
    monkeypatch.setattr(search, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(300, 8)) * rng.uniform(1, spread, (300, 1)) * 9).astype(int)
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (None, [1] * 8), (301, [0] * 8)]
    rows += rows[:50] + [rows[60], rows[int(np.linalg.norm(vectors, axis=1).argmax())]] * 70  # repeated queries and candidates
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in top_products(table, table.where("vec_id % 20 = 0"), 5).collect())
    known, expected = {i: np.array(v) for i, v in rows if i is not None and v is not None}, []
    for q in range(0, 300, 20):
        best = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:5]
        expected += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert got == expected
    assert top_products(table.limit(0), table, 5).count() == 0


def test_main_text_of_pages(spark):
    nav = "<nav><a href=/>Home</a></nav>"
    marked = f"<html><head><title>T</title></head><body>{nav}<article><h1>A &amp; B</h1><p>One<b>two</b><br>three&nbsp;x<p>four</article><div>Notice</div></body>"
    plain = "<body><div>Top menu</div><div>{}</div><div>All rights reserved</div></body>"
    pages = [(1, "http://a.example/x/1", marked), (2, "http://a.example/x/2", None), (3, "http://b.example/1", plain.format("Story one is long enough")),
             (4, "http://b.example/2", plain.format("Story two is long enough")), (5, None, "<p>alone")]
    got = dict(extract_main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).select("page_id", "text").collect())
    assert got == {1: "A & B Onetwo three x four", 2: "", 3: "Story one is long enough", 4: "Story two is long enough", 5: "alone"}
    assert shared_lines(["a", "x", "b", "c"], ["a", "b", "y", "c"]) == {0, 2, 3}
    copy = [("open", "same words")]
    assert main_text(copy, [copy]) == "same words"  # a copy of the page tells nothing


def test_text_beside_an_article_is_compared_with_neighbours(spark):
    page = "<body><div>Top menu</div><article>Teaser {0}</article><div>The long story number {0} in a plain block</div><div>All rights reserved</div>"
    pages = [(i, f"http://a.example/{i}", page.format(i)) for i in range(3)] + [(9, "http://b.example/", page.format(9))]
    got = dict(extract_main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).select("page_id", "text").collect())
    assert [got[i] for i in range(3)] == [f"Teaser {i} The long story number {i} in a plain block" for i in range(3)]
    assert "The long story number 9" in got[9]  # nothing to compare with, and the article holds little of the text
    notice, other = [("main", "A story"), ("open", "Notice")], [("main", "Another one"), ("open", "Notice")]
    assert main_text(notice, [notice, other]) == "A story"


def test_cutting_a_host_into_runs_changes_no_text(spark, monkeypatch):
    import civitas.llm.html_text as html_text
    page = "<div>Series {}</div><div>Story {}, told at some length</div><div>Rights</div>"
    pages = [(i, f"http://a.example/{i // 9}/{i % 9 // 2}", page.format(i // 9, i)) for i in range(150)]
    pages += [(None, "http://a.example/3/1", page.format(3, "x"))] + [(7, pages[7][1], pages[7][2])] * 2
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(5)
    whole = sorted(map(str, extract_main_text(table).collect()))
    assert len(whole) == 153 and sum("Series" in row for row in whole) < 5  # shared only by the pages of one series
    for size in (3, 20):
        monkeypatch.setattr(html_text, "PAGES_PER_RUN", size)
        assert len(html_text.host_runs(table.withColumn("host", F.lit("a")))["a"]) >= 150 // size - 1
        assert sorted(map(str, extract_main_text(table).collect())) == whole


@pytest.mark.parametrize("html, text", [
    ('<div class="layout no-sidebar"><article>Story</article></div>', "Story"),
    ('<div id="with-sidebar"><p>Story</div>', "Story"),
    ('<form><div>Name</div><main>Story</main></form>', "Story"),
    ('<form><div>Story</div></form>', "Story"),
    ('<div class="banner"><article>Story</article></div>', "Story"),
    ('<article>A<section id="related-work">B</section><h2 id="social-history">C</h2><h2 id="comments">D</h2></article>', "A B C D"),
    ('<article>A<div class="related"><article>Teaser</article></div><form>Your mail</form></article>', "A"),
    ('<article>A</article><div class="box cookie-banner">We</div><div id="comments">First</div>', "A"),
    ('<nav><article>Link</article></nav><p>Story', "Story"),
])
def test_wrappers_do_not_discard_the_article(html, text):
    assert " ".join(t for part, t in PageLines.of(html) if part != "aside") == text


def test_quality_keeps_trusted_kind_and_drops_noise(spark):
    rng = random.Random(8)
    good = [" ".join("".join(rng.choices(["the", "ing", "er", "an"], k=2)) for _ in range(40)) for _ in range(100)]
    noise = ["".join(rng.choices(string.printable[:90], k=200)) for _ in range(5)]
    table = docs(spark, good + noise + [None, ""])
    got = {r.doc_id: r for r in score_quality(table, table.where("doc_id < 50").select("doc_id"), quantile=1.0).collect()}
    assert sum(got[i].keep for i in range(100)) >= 95
    assert not any(got[i].keep for i in range(100, 107)) and got[105].perplexity is None
    assert all(r.keep for r in score_quality(table.limit(3), table.limit(0).select("doc_id")).collect())


def test_secrets_are_found_and_masked(spark, scratch_dir):
    rng = random.Random(9)

    def token(letters="0123456789abcdef", n=40):
        return "".join(rng.choices(letters, k=n))

    secrets = [token() for _ in range(40)]
    texts = [f'set token = "{s}" here' for s in secrets] + [f"sha {token()} of version" for _ in range(40)]
    texts += [f"order {token('0123456789', 16)} came" for _ in range(40)] + [None, "", "nothing"] + [f'set token = "{secrets[0]}" here']
    found = scan_secrets(docs(spark, texts), dictionary(tokenizer()), scratch_dir)
    got = {r.doc_id: r for r in found.select("doc_id", without_secrets().alias("masked"), "secrets", "score").collect()}
    assert all(got[i].masked == 'set token = "[secret]" here' for i in [*range(40), 123])
    assert [got[i].masked for i in range(40, 123)] == texts[40:123]


def test_values_given_to_secret_names_are_judged_whatever_their_form(spark, scratch_dir):
    rng = random.Random(11)
    tokens = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(80)]
    texts = [f'set token = "{t}" here' for t in tokens[:40]] + [f"sha {t} of version" for t in tokens[40:]]
    texts += [f"order {rng.randrange(10**15, 10**16)} came" for _ in range(40)]
    short = ['password = "S3cr!t#2024" ok', "db_password: k7#Rw2xq, next", "PWD=qzjxkvwpbtrmhgfd&user=ann"]
    clean = ["password: required", "The key: patience.", "token count: 512", "monkey: banana"]
    found = scan_secrets(docs(spark, texts + short + clean), dictionary(tokenizer()), scratch_dir)
    got = [r.masked for r in found.orderBy("doc_id").select(without_secrets().alias("masked")).collect()]
    assert got[120:] == ['password = "[secret]" ok', "db_password: [secret], next", "PWD=[secret]&user=ann", *clean]
    assert candidate_places("0123456789abcdef key=1 pwd='a b' x") == [(0, 16), (21, 22), (28, 31)]


def test_only_plain_secrets_go_when_nothing_trains_a_forest(spark, scratch_dir):
    rng = random.Random(10)
    clean = ["order 4929123412341234 came", f"sha {''.join(rng.choices('0123456789abcdef', k=40))}", "see /2026/07/01/harvest-report", "a covid-19-related text"]
    token = "".join(rng.choices("0123456789abcdef", k=40))
    for name, texts, expected in (("clean", clean, clean), ("secret", [f'token = "{token}"'], ['token = "[secret]"'])):
        found = scan_secrets(docs(spark, texts), dictionary(tokenizer()), f"{scratch_dir}/{name}")
        assert [r.masked for r in found.orderBy("doc_id").select(without_secrets().alias("masked")).collect()] == expected


def test_roles_come_back_from_markers_and_order(spark):
    known = [(c, t, ("user", "assistant")[t % 2], "Why is that?" if t % 2 == 0 else "Because. " * 20) for c in range(20) for t in range(6)]
    model = learn_roles(spark.createDataFrame(known, "conv_id bigint, turn bigint, role string, text string"))
    chat = "Human: Hi?\nsecond line\nAssistant: Hello.\n\nHuman: Bye"
    rows = [(1, 0, chat), (2, 0, "Why?"), (2, 1, "Because. " * 20), (2, 600, "And this?"), (3, None, None)]
    got = format_chats(spark.createDataFrame(rows, "conv_id bigint, turn bigint, text string"), model).collect()
    turns = {c: [(r.role, r.rendered) for r in sorted(got, key=lambda r: (r.turn or 0, r.part)) if r.conv_id == c] for c in (1, 2, 3)}
    assert turns[1] == [("user", "<|user|>\nHi?\nsecond line"), ("assistant", "<|assistant|>\nHello."), ("user", "<|user|>\nBye")]
    assert [role for role, _ in turns[2]] == ["user", "assistant", "user"] and len(turns[3]) == 1


def test_empty_tables_give_empty_results(spark, scratch_dir):
    none = docs(spark, ["x"]).limit(0)
    assert near_duplicates(none).count() == 0
    assert find_leaks(none, spark.createDataFrame([], "item_id bigint, text string")).count() == 0
    assert pack_documents(none, tokenizer()).count() == 0
    assert score_quality(none, none.select("doc_id")).count() == 0
    assert scan_secrets(none, frozenset(), scratch_dir).count() == 0
    assert with_language(none, language_prototypes(none), ["doc_id"]).count() == 0
    assert extract_main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0
