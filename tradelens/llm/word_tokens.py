"""Token ids of whole texts by a BPE tokenizer that drops white space.

White space always ends a token of such a tokenizer, so a text's ids are those
of its words one after another, and each distinct word is encoded once per
Python worker. The ids equal those of ``Tokenizer.encode``.
"""

from __future__ import annotations

from array import array

import numpy as np
from tokenizers import Tokenizer

from tradelens.llm.kept import kept

#: Words remembered in a Python worker, about 30 MB.
REMEMBERED = 150_000


def byte_letters() -> list[str]:
    """The printable character that byte-level BPE puts in place of each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in plain)}
    return [chr(other.get(b, b)) for b in range(256)]


class WordTokens:
    """Encodes texts; little-endian 32-bit ids as bytes."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = dict(enumerate(byte_letters()))
        self.known: dict[str, bytes] = {"": b""}

    def _pieces(self, word: str) -> list[str]:
        if word.isalpha():
            lower = word.lower()
            if lower.isascii():
                return [lower]
            if max(word) < "ɐ" and lower.isalpha():
                return [lower.encode().decode("latin-1").translate(self.letters)]
        text = self.tokenizer.normalizer.normalize_str(word)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def word(self, word: str) -> bytes:
        """Ids of one word; letters before a final mark are looked up by themselves."""
        if len(word) > 1 and word[-1] in ".,!" and word[:-1].isalpha():
            return self.remember(word[:-1]) + self.remember(word[-1])
        tokenize = self.tokenizer.model.tokenize
        return array("I", [t.id for piece in self._pieces(word) for t in tokenize(piece)]).tobytes()

    def remember(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = self.word(word)
            if len(word) < 40:
                self.known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(mark in text for mark in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        known, remember = self.known.get, self.remember
        return b"".join([known(w) or remember(w) for w in text.replace("\n", " ").split(" ")])


def word_tokens(definition: str) -> WordTokens:
    """The encoder of a tokenizer definition, kept until its Python worker turns to another operator."""
    return kept(WordTokens, definition)
