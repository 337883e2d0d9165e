"""Byte-level BPE of long texts as a tree reduction: encode halves, join neighbours by mending their boundary."""

from __future__ import annotations

import base64
import re
from hashlib import sha256

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from brasa.llm.texts import add_columns

#: How a text is cut before bytes are merged; no match goes on over white space that follows anything else.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r"\S(?=[ \t\n\r])")


class TreeEncoder:
    """Encodes like the tiktoken library without special tokens, from leaves of ``leaf`` characters up."""

    def __init__(self, ranks: bytes, leaf: int = 2048) -> None:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        self.sizes = {rank: len(token) for token, rank in merges.items()}
        self.leaf = leaf

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self.library.encode_ordinary(text)
        half = len(text) // 2
        return self.join(text[:half], self.encode(text[:half]), text[half:], self.encode(text[half:]))

    def join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """Ids of ``left + right`` from theirs.

        White space after another character always starts a new match, whatever
        surrounds it. The windows on both sides of the boundary grow until each
        holds such a place; ids beyond those places cannot change, and only what
        lies between is encoded again.
        """
        size, begin, end = 32, 0, len(right)
        while size < 2 * len(left):
            offset = max(len(left) - size, 0)
            if cuts := [m.end() for m in _CUT.finditer(left, offset)]:
                begin = cuts[-1]
                break
            size *= 2
        if cut := _CUT.search(right):
            end = cut.end()
        middle = self.library.encode_ordinary(left[begin:] + right[:end])
        return (left_ids[:len(left_ids) - self._spanning(reversed(left_ids), left[begin:])] + middle
                + right_ids[self._spanning(right_ids, right[:end]):])

    def _spanning(self, ids, text: str) -> int:
        """How many of the ids make up the bytes of ``text``, which ends between two of them."""
        rest, count, ids = len(text.encode()), 0, iter(ids)
        while rest:
            rest -= self.sizes[next(ids)]
            count += 1
        return count

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf:
            return self.library.decode_bytes(ids)
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def encode_texts(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``tokens`` and ``decoded``, the bytes that they stand for, to every row; null counts as empty."""
    def compute(encoder: TreeEncoder, texts: pa.Array) -> list[pa.Array]:
        ids = [encoder.encode(t or "") for t in texts.to_pylist()]
        return [pa.array(ids, pa.list_(pa.int32())), pa.array([encoder.decode(i) for i in ids], pa.binary())]
    return _with_encoder(docs, ranks_path, text, "tokens array<int>, decoded binary", compute)


def encoding_digests(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` and SHA-256 digests of the ids (in decimal, joined by commas) and of the decoded bytes."""
    def compute(encoder: TreeEncoder, texts: pa.Array) -> list[pa.Array]:
        rows = []
        for each in texts.to_pylist():
            ids = encoder.encode(each or "")
            rows.append((len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         sha256(encoder.decode(ids)).hexdigest()))
        return [pa.array(column) for column in zip(*rows)]
    return _with_encoder(docs, ranks_path, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", compute)


def _with_encoder(docs: DataFrame, ranks_path: str, text: str, added: str, compute) -> DataFrame:
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def prepare():
        encoder = TreeEncoder(ranks.value)
        return lambda texts: compute(encoder, texts)
    return add_columns(docs, text, added, prepare)
