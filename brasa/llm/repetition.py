"""Quality rules on repetition inside a text, by suffix arrays over its words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.llm.texts import add_columns
from brasa.llm.words import SPACES, Words, find_words, joined

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "longest_repeat long, repeat_spans array<struct<start:long,end:long>>")


def shared_prefixes(tokens: np.ndarray) -> np.ndarray:
    """For each suffix of ``tokens``, the longest prefix that it shares with any other suffix.

    Sorts the suffixes by prefixes of 1, 2, 4, ... tokens, each round only those
    that still tie. The ranks of the rounds then give the common prefix of
    neighbours in the suffix array, and a suffix shares most with a neighbour.
    """
    n = tokens.size
    if n < 2:
        return np.zeros(n, np.int64)
    rank = np.full(n + 1, -1, np.int64)
    order = np.argsort(tokens, kind="stable")
    values, slots, width, levels = tokens[order], np.arange(n), 1, []
    while True:
        fresh = np.concatenate(([True], values[1:] != values[:-1]))
        # The rank of a group of ties is the slot where it starts.
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(fresh, np.arange(slots.size), 0))]
        levels.append(rank.copy())
        tied = ~(fresh & np.append(fresh[1:], True))
        slots = slots[tied]
        if not slots.size:
            break
        at = order[slots]
        values = rank[at] * (n + 1) + rank[np.minimum(at + width, n)] + 1
        again = np.argsort(values, kind="stable")
        order[slots], values = at[again], values[again]
        width *= 2
    common = np.zeros(n - 1, np.int64)
    open_, a, b = np.arange(n - 1), order[:-1], order[1:]
    open_ = open_[levels[0][a] == levels[0][b]]
    for k in reversed(range(len(levels))):
        i, j = a[open_] + common[open_], b[open_] + common[open_]
        common[open_] += (1 << k) * (levels[k][i] == levels[k][j])
    out = np.zeros(n, np.int64)
    out[order[1:]] = common
    out[order[:-1]] = np.maximum(out[order[:-1]], common)
    return out


def _repeated_lines(words: Words) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    cuts = np.union1d(np.flatnonzero(words.data == 10), np.empty(0, np.int64))
    start = np.union1d(cuts + 1, words.bounds[:-1])
    start = start[start < words.data.size]
    text = np.searchsorted(words.bounds, start, "right") - 1
    end = np.minimum(np.append(cuts, words.data.size)[np.searchsorted(cuts, start)], words.bounds[text + 1])
    full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    keys = joined(text[full].astype(np.uint64), words.hashes(start[full], end[full]))
    first = np.unique(keys, return_index=True)[1]
    count = np.bincount(text[full], minlength=words.bounds.size - 1)
    return count - np.bincount(text[full][first], minlength=words.bounds.size - 1)


def measure(texts: pa.Array, min_words: int) -> list[pa.Array]:
    """The columns of ``MEASURES`` for each text."""
    words = find_words(texts)
    counts = np.diff(words.first)
    text = np.repeat(np.arange(counts.size), counts)
    # Words of different texts never match, so one suffix array serves all of them.
    prefix = shared_prefixes(joined(text.astype(np.uint64), words.hash))
    at = np.flatnonzero(prefix >= min_words)
    depth = np.zeros(text.size + 1, np.int64)
    np.add.at(depth, at, 1)
    np.add.at(depth, at + prefix[at], -1)
    covered = np.cumsum(depth)[:-1] > 0
    longest = np.zeros(counts.size, np.int64)
    np.maximum.at(longest, text[at], prefix[at])
    edge = np.ones(text.size + 1, bool)
    edge[1:-1] = text[1:] != text[:-1]
    inside = np.concatenate(([False], covered, [False]))
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    base = words.first[text[start]] if start.size else start
    spans = pa.StructArray.from_arrays([pa.array(start - base), pa.array(end - base)], ["start", "end"])
    visible = ~SPACES[words.data] & ((words.data & 0xC0) != 0x80)
    return [pa.array(counts), pa.array(words.per_text(visible)), pa.array(words.per_text(SYMBOLS[words.data])),
            pa.array(_repeated_lines(words)), pa.array(words.per_text(covered, words.first)), pa.array(longest),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(start, words.first).astype(np.int32)), spans)]


def repetition_rules(docs: DataFrame, text: str = "text", min_words: int = 8, min_length: int = 20,
                     max_percent: int = 30, max_repeat: int = 100) -> DataFrame:
    """Add repetition measures of each text and whether it passes the rules.

    Words are runs without ASCII white space. ``n_repeat_words`` counts the words
    inside repeated passages of ``min_words`` or more, ``longest_repeat`` is the
    longest such passage and ``repeat_spans`` are their merged word ranges.
    ``base_failed`` marks texts below ``min_length`` words or with more than
    ``max_percent`` of their words repeated; ``kept`` also asks that no repeated
    passage exceeds ``max_repeat`` words.

    A null or empty text has no words and fails. Repeated rows are each
    measured. A column of ``docs`` named like a result is replaced.
    """
    docs = docs.drop("base_failed", "kept")
    out = add_columns(docs, text, MEASURES, lambda: lambda texts: measure(texts, min_words))
    failed = (F.col("n_words") < min_length) | (100 * F.col("n_repeat_words") > max_percent * F.col("n_words"))
    return (out.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("longest_repeat") <= max_repeat)))
