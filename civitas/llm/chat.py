"""Recover who speaks in chat transcripts and render the turns alike.

A hidden Markov model has the speakers as its states.  What it sees of a turn
is the speaker marker it begins with, if any, and the length and question mark
of each line.  Viterbi finds the most likely speakers of a whole conversation.
Long conversations are cut into pieces: each piece tells how well it joins
any speaker before it to any speaker at its end, these tables are chained, and
then every piece is decoded between its fixed ends.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("assistant", "system", "user")
START = len(ROLES)  # the state before the first turn
# Names that hardly mean anything but a speaker of a chat.
SPEAKERS = {"assistant": "assistant", "ai": "assistant", "bot": "assistant", "chatbot": "assistant", "gpt": "assistant",
            "system": "system", "user": "user", "human": "user"}
# Words that name a speaker in some transcripts and head ordinary lines elsewhere.
HEADINGS = {"model": "assistant", "answer": "assistant", "a": "assistant", "response": "assistant", "agent": "assistant",
            "context": "system", "instruction": "system", "instructions": "system", "developer": "system",
            "customer": "user", "question": "user", "q": "user", "prompt": "user", "me": "user", "you": "user", "client": "user"}
CONTROL = re.compile(r"^[^\S\n]*<\|(?:im_start\|>)?[^\S\n]*(\w+)(?:[^\S\n]*\|>)?\s*", re.M)
MARKER = re.compile(r"^[^\S\n]*(?:\[(\w+)\]|#{1,4}[^\S\n]*(\w+)[^\S\n]*:?[^\S\n]*$|\*{0,2}(\w+)\*{0,2}[^\S\n]*:\*{0,2})\s*", re.M)
PIECE_TURNS = 256
GROUP_RECORDS = 4096
LINE_SIZES = (1, 20, 40, 80, 160, 320, 640)
SIGHTS = (len(LINE_SIZES) + 1) * 2 * 2  # size of a line, whether it asks, whether it is a turn's first


def speaker_marks(text: str) -> list[tuple[int, int, str]]:
    """Where speaker markers begin and end in a record, and the roles they name.

    Control tokens such as ``<|user|>`` always count.  A name at the head of a
    line counts only if the record as a whole reads like a transcript: it
    begins with such a name, and both a user and an assistant speak.  Words
    that are ordinary headings elsewhere must also come back, one word per
    role: ``Model: Corolla`` is text, a run of ``Q:`` and ``A:`` is a dialogue.
    """
    marks = [(*m.span(), SPEAKERS[m[1].lower()]) for m in CONTROL.finditer(text) if m[1].lower() in SPEAKERS]
    if marks:
        return marks
    named = [(*m.span(), next(filter(None, m.groups())).lower()) for m in MARKER.finditer(text)]
    for names in (SPEAKERS, SPEAKERS | HEADINGS):
        own = [(start, end, name) for start, end, name in named if name in names]
        times = Counter(name for _, _, name in own)
        roles = {names[name] for name in times}
        if (own and not text[:own[0][0]].strip() and {"assistant", "user"} <= roles
                and (names is SPEAKERS or len(times) == len(roles) and min(times.values()) > 1)):
            return [(start, end, names[name]) for start, end, name in own]
    return []


def line_sights(text: str) -> list[int]:
    """What the model sees of each line of a turn."""
    return [(int(np.searchsorted(LINE_SIZES, len(line), side="right")) * 2 + ("?" in line)) * 2 + (i == 0)
            for i, line in enumerate(text.split("\n"))]


def record_turns(text: str | None) -> list[tuple[str | None, str, str]]:
    """The turns of a record: the role its marker names, the marker, the text."""
    text = text or ""
    marks = speaker_marks(text)
    if not marks:
        return [(None, "", text.strip())]
    begins = [start for start, _, _ in marks]
    turns = [(role, text[start:end].strip(), text[end:after].strip())
             for (start, end, role), after in zip(marks, begins[1:] + [len(text)])]
    before = text[:begins[0]].strip()
    return [(None, "", before), *turns] if before else turns


class RoleModel:
    """Log-probabilities of speaker changes, from the start too, and of sights."""

    def __init__(self, change: np.ndarray, sight: np.ndarray):
        self.change, self.sight = (np.log((x + 0.5) / (x + 0.5).sum(axis=-1, keepdims=True)) for x in (change, sight))

    def seen(self, turn: tuple[str | None, str, str]) -> np.ndarray:
        """Score of each speaker for what one turn looks like."""
        scores = self.sight[:, line_sights(turn[2])].sum(axis=1)
        if turn[0]:
            scores = np.where(np.array(ROLES) == turn[0], scores, scores - 1000.0)  # a marker settles it
        return scores

    def joins(self, seen: list[np.ndarray]) -> np.ndarray:
        """Best score from each state before the turns to each speaker at their end."""
        best = self.change + seen[0]
        for scores in seen[1:]:
            best = (best[:, :, None] + self.change[None, :START]).max(axis=1) + scores
        return best

    def decode(self, seen: list[np.ndarray], before: np.ndarray, end: int | None = None) -> list[int]:
        """Speakers of the turns, given the scores of the states before them
        and, if known, the last speaker.  Ties go to the first of ``ROLES``."""
        scores, back = before, []
        for own in seen:
            ways = scores[:, None] + self.change[:len(scores)]
            back.append(ways.argmax(axis=0))
            scores = ways.max(axis=0) + own
        path = [int(scores.argmax()) if end is None else end]
        for came in reversed(back[1:]):
            path.append(int(came[path[-1]]))
        return path[::-1]


AT_START = np.array([-np.inf] * START + [0.0])


def learn_roles(records: DataFrame) -> RoleModel:
    """Count speaker changes and sights in ``records`` (``conv_id``, ``turn``,
    ``text``) whose ``role`` is one of ``ROLES``."""
    known = records.where(F.col("role").isin(*ROLES)).select("conv_id", "turn", "role", "text")

    def see(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter((role, sight) for role, text in zip(batch["role"], batch["text"])
                           for sight in line_sights((text or "").strip()))
            yield pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["role", "sight", "n"])

    change, sight = np.zeros((START + 1, START)), np.zeros((START, SIGHTS))
    before = known.select("conv_id", (F.col("turn") + 1).alias("turn"), F.col("role").alias("before"))
    for came, role, n in known.join(before, ["conv_id", "turn"], "left").groupBy("before", "role").count().collect():
        change[ROLES.index(came) if came else START, ROLES.index(role)] += n
    for role, seen, n in known.mapInPandas(see, "role string, sight int, n bigint").groupBy("role", "sight").agg(F.sum("n")).collect():
        sight[ROLES.index(role), seen] = n
    return RoleModel(change, sight)


def format_chats(records: DataFrame, model: RoleModel) -> DataFrame:
    """Speakers and canonical turns of all ``records`` (``conv_id``, ``turn``, ``text``).

    A record is a turn or a whole transcript.  Returns one row per recovered
    turn: ``conv_id``, ``turn``, ``part`` (from 0 within the record), ``role``,
    ``marker`` (the speaker marker taken off the text, else empty) and
    ``rendered``: the role in a header line, then the text.

    Records of a conversation go by ``turn``, then by text.  One without
    ``conv_id`` or ``turn`` has no known neighbours and stands alone.  A null or
    empty text is an empty turn; repeated rows are turns each; other columns
    are ignored; an empty table gives no rows.
    """
    groups = max(1, -(-records.count() // GROUP_RECORDS))
    # Ids travel as text: pandas would round large numbers in a column with nulls.
    rows = (records.select(F.col("conv_id").cast("bigint").cast("string").alias("conv_id"), F.col("text").cast("string"),
                           F.col("turn").cast("bigint").alias("turn"))
            .select("conv_id", "text", F.col("turn").cast("string").alias("turn"), F.coalesce("turn", F.lit(0)).alias("place"),
                    (F.col("conv_id").isNull() | F.col("turn").isNull()).alias("alone"))
            .withColumn("piece", F.floor(F.col("place") / PIECE_TURNS))
            .withColumn("bucket", F.pmod(F.when(F.col("alone"), F.xxhash64("conv_id", "turn", "text"))
                                         .otherwise(F.xxhash64("conv_id", "piece")), F.lit(groups))))

    def pieces(rows: pd.DataFrame) -> Iterator[tuple[str | None, int, bool, list[tuple]]]:
        """The records of each piece in order; a record that stands alone is a piece."""
        rows = rows.sort_values(["alone", "conv_id", "place", "text"], na_position="last", kind="stable")
        last, own = None, []
        for alone, conversation, piece, turn, text in zip(*(rows[c] for c in ("alone", "conv_id", "piece", "turn", "text"))):
            if own and (alone or (conversation, piece, alone) != last):
                yield *last, own
                own = []
            last = conversation, piece, alone
            own.append((conversation, turn, record_turns(text)))
        if own:
            yield *last, own

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        out = [(conversation, piece, model.joins([model.seen(t) for _, _, turns in own for t in turns]).ravel())
               for conversation, piece, _, own in pieces(rows)]
        return pd.DataFrame(out, columns=["conv_id", "piece", "joins"])

    def chain(tables: pd.DataFrame) -> pd.DataFrame:
        """Scores before each piece of a long conversation, and the speaker at its end."""
        tables = tables.sort_values("piece")
        joins = [np.reshape(t, (START + 1, START)) for t in tables["joins"]]
        before = [AT_START]
        for table in joins:
            before.append(np.append((before[-1][:, None] + table).max(axis=0), -np.inf))
        ends = [int(before[-1].argmax())]
        for scores, table in zip(before[-2:0:-1], joins[:0:-1]):
            ends.append(int((scores + table[:, ends[-1]])[:START].argmax()))
        return tables[["conv_id", "piece", "bucket"]].assign(before=before[:-1], end=ends[::-1])

    def render(rows: pd.DataFrame, ends: pd.DataFrame) -> pd.DataFrame:
        known = {(c, p): (np.array(before), end) for c, p, before, end in
                 zip(ends["conv_id"], ends["piece"], ends["before"], ends["end"])}
        out = []
        for conversation, piece, alone, own in pieces(rows):
            before, end = (AT_START, None) if alone else known.get((conversation, piece), (AT_START, None))
            roles = iter(model.decode([model.seen(t) for _, _, turns in own for t in turns], before, end))
            for conv_id, turn, turns in own:
                for part, (_, marker, text) in enumerate(turns):
                    role = ROLES[next(roles)]
                    out.append((conv_id, turn, part, role, marker, f"<|{role}|>\n{text}"))
        return pd.DataFrame(out, columns=["conv_id", "turn", "part", "role", "marker", "rendered"])

    # Only conversations of several pieces need their pieces chained.
    chained = rows.where("not alone")
    long = (chained.groupBy("conv_id").agg(F.min("piece").alias("low"), F.max("piece").alias("high"))
            .where("low < high").select("conv_id"))
    joins = (chained.join(long, "conv_id", "left_semi").groupBy("bucket")
             .applyInPandas(join, "conv_id string, piece bigint, joins array<double>"))
    ends = (joins.withColumn("bucket", F.pmod(F.xxhash64("conv_id", "piece"), F.lit(groups))).groupBy("conv_id")
            .applyInPandas(chain, "conv_id string, piece bigint, bucket bigint, before array<double>, end int"))
    turns = (rows.groupBy("bucket").cogroup(ends.groupBy("bucket"))
             .applyInPandas(render, "conv_id string, turn string, part int, role string, marker string, rendered string"))
    return turns.withColumns({"conv_id": F.col("conv_id").cast("bigint"), "turn": F.col("turn").cast("bigint")})
