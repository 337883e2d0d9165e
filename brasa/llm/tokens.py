"""Token ids of whole texts with the tokenizers library, remembering the pieces that texts share."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Letters, numbers and white space among the first 256 code points.
_LETTERS, _NUMBERS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
#: How tokenizers cut a text before they merge bytes, for texts of those code points. Alternatives that start
#: differently are in order of frequency.
SPACED_PIECES = re.compile(f" ?[{_LETTERS}]+|{_ENDINGS}| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
                           f"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
LOWER_PIECES = re.compile(f"[{_LETTERS}]+|{_ENDINGS}|[{_NUMBERS}]|[^{_SPACES}{_LETTERS}{_NUMBERS}]+")


# Byte-level vocabularies write each byte as a visible character: itself if it is one, else the next from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in set(_VISIBLE)]
_WRITTEN = {b: 256 + k for k, b in enumerate(_HIDDEN)}


class Vocabulary(NamedTuple):
    """A tokenizer file's content, how it cuts texts, and the id that ends each document."""

    definition: str
    spaced: bool  # pieces keep their leading blank and case
    end: int

    @classmethod
    def load(cls, path: str, spaced: bool, end: int) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(file.read(), spaced, end)


class Encoder(dict):
    """Ids of texts as little-endian 32-bit integers. Maps pieces to their ids, at most ``size`` at a time."""

    def __init__(self, vocabulary: Vocabulary, size: int = 500_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process per core
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model = self.tokenizer.model
        self.vocabulary, self.size = vocabulary, size

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.size:
            self.clear()
        written = piece.encode().decode("latin-1").translate(_WRITTEN)
        ids = self[piece] = array("I", [token.id for token in self.model.tokenize(written)]).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:  # rarer letters: leave the cutting to the library
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        pieces = SPACED_PIECES.findall(text) if self.vocabulary.spaced else LOWER_PIECES.findall(text.lower())
        return b"".join(map(self.__getitem__, pieces))

    def documents(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text with the end id; null counts as empty."""
        end = np.uint32(self.vocabulary.end).tobytes()
        return [self.encode(text or "") + end for text in texts.to_pylist()]


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: Vocabulary) -> Encoder:
    """The encoder of this process: tasks that run in it one after another share what it remembers."""
    return Encoder(vocabulary)
