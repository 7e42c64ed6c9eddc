"""Count the tokens a unigram vocabulary gives, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character; dynamic programming keeps the best score and the number of pieces
that reach it.  Pieces never cross white space, so a text's count is the sum
over its words, and each Python worker counts a word once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"  # stands for the white space before a word
UNKNOWN_PENALTY = 10.0  # an unknown character scores this much less than the worst piece
KEPT_WORDS = 1_000_000
# str.split() also splits at these four controls, which are not white space.
NOT_SPACE = re.compile("[\x1c-\x1f]")
WORDS = re.compile(r"(?:[^\s]|[\x1c-\x1f])+")
_counters: dict[str, "PieceCounter"] = {}


def vocabulary_pieces(model_file: str) -> dict[str, float]:
    """Ordinary pieces of a SentencePiece model with their scores, without
    its control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


class PieceCounter:
    """Number of pieces on the best-scoring split of a word.

    The tie rule is the tokenizer's own: of equal scores, the split whose last
    piece begins first stays.  A character that no piece covers alone counts
    as its UTF-8 bytes (byte fallback).
    """

    def __init__(self, pieces: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece in pieces if len(piece) == 1}
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        text = MARK + word
        ending: list[list[tuple[int, float]]] = [[] for _ in text]
        for last, piece in self.automaton.iter(text):
            ending[last].append(piece)  # longest first, so the earliest beginning comes first
        scores, counts = [0.0], [0]
        for last, pieces in enumerate(ending):
            best, count = None, 0
            for length, score in pieces:
                score += scores[last + 1 - length]
                if best is None or score > best:
                    best, count = score, counts[last + 1 - length] + 1
            if text[last] not in self.single:
                score = scores[last] + self.unknown
                if best is None or score > best:
                    best, count = score, counts[last] + len(text[last].encode("utf-8", "replace"))
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def text(self, text: str) -> tuple[int, int]:
        """Words and tokens of a whole text."""
        words = WORDS.findall(text) if NOT_SPACE.search(text) else text.split()
        known = self.known
        if len(known) > KEPT_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.word(word)
        return len(words), sum(map(known.__getitem__, words))


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Words and unigram tokens of every whole text.

    Returns ``doc_id``, ``n_words`` and ``n_tokens``.  A null or empty text
    has none; repeated rows are counted each; other columns are ignored.
    ``model_file`` must be readable on every machine.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_file not in _counters:
            _counters[model_file] = PieceCounter(vocabulary_pieces(model_file))
        counter = _counters[model_file]
        for batch in batches:
            counts = [counter.text(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1))],
                ["doc_id", "n_words", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(count, "doc_id bigint, n_words bigint, n_tokens bigint"))
