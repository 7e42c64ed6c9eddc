"""Chat formatting; every chat and every line here is made up for the tests."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from civitas.llm.chat import AT_START, PIECE_TURNS, ROLES, START, RoleModel, format_chats, record_turns

CHATS = "conv_id bigint, turn bigint, text string, role string, piece string"  # two names that the operator uses as well


@pytest.fixture(scope="module")
def model():
    rng = np.random.default_rng(3)
    return RoleModel(rng.integers(0, 50, (START + 1, START)).astype(float), rng.integers(0, 50, (START, 32)).astype(float))


def rows_of(spark, rows):
    return spark.createDataFrame([(*row, "r", "p") for row in rows], CHATS)


def test_viterbi_finds_the_best_of_all_role_sequences(model):
    texts = ["Why?", "x" * 50, "a\nb?", "", "long " * 90, "Yes."]
    seen = [model.seen(turn) for text in texts for turn in record_turns(text)]

    def score(path):
        return sum(model.change[before, role] + own[role] for before, role, own in zip((START, *path), path, seen))

    best = max(product(range(START), repeat=len(texts)), key=score)
    assert tuple(model.decode(seen, AT_START)) == best
    assert (AT_START[:, None] + model.joins(seen)).max() == pytest.approx(score(best))


@pytest.mark.parametrize("text", [
    "Model: Corolla", "Model: Corolla\nYou: call me", "Context: a sale\nAnswer: by Friday", "User: root", "System: Linux\nUser: admin",
    "See this:\nUser: Hi\nAssistant: Hello", "[note] buy milk"])
def test_ordinary_lines_keep_their_words(text):
    assert record_turns(text) == [(None, "", text)]


@pytest.mark.parametrize("text, roles", [
    ("User: Hi\nModel: T\n\n**Assistant**: Hello\nUser: Bye", ["user", "assistant", "user"]),
    ("Q: 1?\nA: 2\nQ: 3?\nA: 4", ["user", "assistant"] * 2),
    ("<|im_start|>system\nBe kind\n<|im_start|>user\nHi", ["system", "user"]),
    ("### Human:\nHi\n### Assistant:\nHello", ["user", "assistant"])])
def test_transcripts_are_taken_apart_without_losing_words(text, roles):
    turns = record_turns(text)
    assert [role for role, _, _ in turns] == roles
    assert " ".join(f"{marker} {words}" for _, marker, words in turns).split() == text.split()


def test_long_conversations_are_decoded_as_a_whole(spark, model):
    texts = [("Why?", "word " * (i % 150), "a\nb", "x" * (i % 90))[i * i % 4] for i in range(3 * PIECE_TURNS + 5)]
    got = format_chats(rows_of(spark, [(2**60 + 1, i, text) for i, text in enumerate(texts)] + [(7, 0, "Why?"), (None, 1, "x")]), model)
    assert got.where("conv_id is null or conv_id = 7").count() == 2
    roles = [r.role for r in got.where(f"conv_id = {2**60 + 1}").orderBy("turn").collect()]
    assert roles == [ROLES[i] for i in model.decode([model.seen((None, "", text.strip())) for text in texts], AT_START)]


def test_odd_records(spark, model):
    rows = [(1, None, None), (1, None, ""), (None, None, "a"), (None, 0, "a"), (2, 0, "same"), (2, 0, "same"), (3, -1, "x" * 10**6), (3, 0, None)]
    got = format_chats(rows_of(spark, rows), model)
    assert got.columns == ["conv_id", "turn", "part", "role", "marker", "rendered"]
    assert sorted((r.conv_id or 0, r.turn if r.turn is not None else 99, r.rendered.split("\n", 1)[1]) for r in got.collect()) == sorted(
        (c or 0, t if t is not None else 99, text or "") for c, t, text in rows)
    assert format_chats(rows_of(spark, rows).limit(0), model).count() == 0
