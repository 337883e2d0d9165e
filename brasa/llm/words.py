"""Words of Arrow text columns as arrays: byte spans and 64-bit hashes, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
# Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x5851F42D4C957F2D)
_BASE_INVERSE = np.uint64(pow(0x5851F42D4C957F2D, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)


def joined(*parts: np.ndarray) -> np.ndarray:
    """Hashes of tuples, from the hashes of their members in order."""
    out = parts[0]
    for part in parts[1:]:
        out = mix(out * _STEP + part)
    return out


class _Powers:
    """Powers of the hash base and of its inverse, kept between blocks."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if cls.up.size < size:
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))
        return cls.up[:size], cls.down[:size]


class Words(NamedTuple):
    """The words of some texts. ``first[i]:first[i + 1]`` are the words of text i."""

    data: np.ndarray  # bytes of all texts
    bounds: np.ndarray  # byte offsets of the texts, one more than there are texts
    start: np.ndarray  # byte offset of each word
    end: np.ndarray
    first: np.ndarray
    sums: np.ndarray  # running sums behind ``hashes``

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span; equal bytes have equal hashes."""
        return mix((self.sums[end] - self.sums[start]) * _Powers.of(self.data.size + 1)[1][start])

    @property
    def hash(self) -> np.ndarray:
        return self.hashes(self.start, self.end)

    def per_text(self, flags: np.ndarray, bounds: np.ndarray | None = None) -> np.ndarray:
        """Sums of a value per byte (or per item of other ``bounds``) over each text."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return np.diff(total[self.bounds if bounds is None else bounds])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offsets of its rows; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def find_words(column: pa.Array, breaks: np.ndarray = SPACES, fold: np.ndarray | None = None) -> Words:
    """Maximal runs of bytes that ``breaks`` does not mark, after mapping bytes by ``fold``."""
    data, bounds = utf8(column)
    if fold is not None:
        data = fold[data]
    inside = np.zeros(data.size + 2, bool)
    np.logical_not(breaks[data], out=inside[1:-1])
    cut = np.zeros(data.size + 1, bool)
    cut[bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum(_BYTES[data] * _Powers.of(data.size + 1)[0][:-1], out=sums[1:])
    return Words(data, bounds, start, end, np.searchsorted(start, bounds), sums)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about ``size`` bytes of text each; a longer text makes a slice of its own.

    Spark keeps Python workers for later tasks, so free memory goes back to the system after each batch.
    """
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, to - at)
            at = to
        del batch
        pa.default_memory_pool().release_unused()
