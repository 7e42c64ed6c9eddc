"""Token ids of whole texts, one word at a time.

The word-level tokenizer never forms a token across white space, so a text's
ids are the ids of its words, one after the other.  Words repeat, so a task
keeps the ids of words it has met lately; only new words are encoded.
"""

from __future__ import annotations

import os
import unicodedata
from struct import pack

import numpy as np

# Words kept before those not met since the last such moment are forgotten;
# about 150 bytes each, and up to twice as many are held.
KEPT_WORDS = 100_000


# The vocabulary writes each byte as one printable character: printable Latin-1
# bytes as themselves, the others, in order, as those from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
_BYTE_CHARACTERS = {b: 256 + n for n, b in enumerate(_OTHERS)}


def _letters(word: bytes) -> str | None:
    """The word as the vocabulary writes it, if it is one run of lower-case
    letters, else None."""
    if word.isascii():
        return word.decode() if word.isalpha() else None
    text = unicodedata.normalize("NFC", word.decode())
    if text.isalpha() and text == text.lower():
        return text.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
    return None


class WordIds:
    """Encodes texts with a tokenizer that drops white space and lower-cases."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        split = [(t or "").encode("utf-8", "replace").lower().split() for t in texts]
        if len(self.known) > KEPT_WORDS:
            self.known, self.earlier = {}, self.known
        new = set().union(*split).difference(self.known)
        met = new.intersection(self.earlier)
        self.known.update(zip(met, map(self.earlier.__getitem__, met)))
        new -= met
        if new:
            self._learn(new)
        known = self.known.__getitem__
        return [b"".join(map(known, words)) for words in split]

    def _learn(self, new: set[bytes]) -> None:
        """Encode ``new`` words.  A run of letters, perhaps closed by one full
        stop or comma, is one piece of text to the tokenizer, so it goes
        straight to its model; other words take all of its steps."""
        marked, others = [], []
        split = self.tokenizer.model.tokenize
        for word in new:
            core = word[:-1] if word[-1:] in (b".", b",") else word
            if core not in self.known:
                letters = _letters(core)
                if letters is None:
                    others.append(word)
                    continue
                tokens = split(letters)
                self.known[core] = pack(f"<{len(tokens)}I", *[token.id for token in tokens])
            if core is not word:
                marked.append(word)
        for i in range(0, len(others), 2000):
            part = others[i:i + 2000]
            for word, ids in zip(part, self._ids([w.decode() for w in part])):
                self.known[word] = np.array(ids, dtype="<u4").tobytes()
        mark = {m: np.array(self._ids([m.decode()])[0], dtype="<u4").tobytes() for m in (b".", b",")}
        for word in marked:
            self.known[word] = self.known[word[:-1]] + mark[word[-1:]]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
