"""Token ids of whole texts, encoding every distinct word only once.

A byte-pair encoder first cuts a text into words and never merges across them,
so a text may be cut at its single spaces, and a word seen before needs no
second encoding.  The ids are those of encoding the whole text; getting them
this way is several times faster.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from cedolino.llm.worker import kept

MAX_CACHED = 1_000_000  # words known to one encoder, about 200 MB
# A single space between two other characters belongs to the word after it.
BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")


def default_tokenizer(name: str) -> str:
    """Path of tokenizer file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _OuterSpace(Exception):
    """A word begins or ends with white space: its text has more than single spaces."""


class TextEncoder(dict):
    """Maps words that follow a space to their packed ids; ``ids(text)`` encodes a whole text.

    Made for two kinds of tokenizer: byte-level ones that keep white space as part
    of the next word, and lower-casing ones that drop it.  Strings of special
    tokens in a text become these tokens, as the library does by default.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.dtype = id_type(self.tokenizer.get_vocab_size())
        self.keeps_space = isinstance(self.tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
        self.stops = {c: self._encode(c) for c in ",."}

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def _encode(self, piece: str) -> bytes:
        return self._pack(self.tokenizer.encode(piece, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        if self.keeps_space and (not word or word[0].isspace() or word[-1].isspace()):
            raise _OuterSpace
        if word[-1:] in self.stops and word[-2:-1].isalpha():
            return self[word[:-1]] + self.stops[word[-1]]
        if word.isascii() and word.isalpha():  # one word to the encoder too: no need to cut it again
            tokens = self.model.tokenize("\u0120" + word if self.keeps_space else word.lower())
            packed = self._pack([t.id for t in tokens])
        else:
            packed = self._encode(" " + word)
        if len(word) < 100:
            if len(self) >= MAX_CACHED:
                self.clear()
            self[word] = packed
        return packed

    def ids(self, text: str | None) -> np.ndarray:
        """Ids of the whole text; none for null or empty text."""
        if not text:
            return np.empty(0, self.dtype)
        if not self.keeps_space:
            packed = map(self.__getitem__, text.replace("\n", " ").split(" "))
            return np.frombuffer(b"".join(packed), self.dtype)
        first, *words = text.split(" ")
        try:
            if first[-1:].isspace() or not first:
                raise _OuterSpace
            packed = [self._encode(first), *map(self.__getitem__, words)]
        except _OuterSpace:
            packed = map(self._encode, BEFORE_WORD.split(text))
        return np.frombuffer(b"".join(packed), self.dtype)


def id_type(vocabulary_size: int) -> type:
    """The smallest unsigned type that holds every id."""
    return np.uint16 if vocabulary_size <= 1 << 16 else np.uint32


def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, so that its known words serve all tasks."""
    return kept((TextEncoder, path), lambda: TextEncoder(path))
