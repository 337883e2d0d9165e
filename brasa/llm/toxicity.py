"""Toxicity scores by logistic regression over hashed word n-grams, trained with FTRL-proximal."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.llm.texts import add_columns
from brasa.llm.words import LOWER, find_words, joined

# Anything in ASCII but letters and digits separates words here.
MARKS = np.ones(256, bool)
MARKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

_SKIP = np.uint64(2)


class Weights(NamedTuple):
    """A sparse model: the slots with a weight, in order. At most ``2 ** bits`` of them."""

    slots: np.ndarray
    values: np.ndarray
    bias: float
    bits: int


def features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, slot)`` of all words, pairs of neighbours and pairs with one word between them."""
    words = find_words(texts, MARKS, LOWER)
    one = words.hash
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    near, far = text[1:] == text[:-1], text[2:] == text[:-2]
    two = joined(one[:-1], one[1:])[near]
    skip = joined(one[:-2], one[2:], _SKIP)[far]
    slots = np.concatenate((one, two, skip)) >> np.uint64(64 - bits)
    return np.concatenate((text, text[:-1][near], text[:-2][far])), slots.astype(np.int64)


def fit(rows: list[np.ndarray], labels: np.ndarray, bits: int, rate: float = 1.0, smoothing: float = 1.0,
        l1: float = 16.0, l2: float = 0.1, epochs: int = 8) -> Weights:
    """Follow the regularised leader over examples given as arrays of distinct slots.

    Each coordinate has its own learning rate, which falls with its squared
    gradients; the L1 term keeps rarely helpful coordinates at exactly zero.
    Examples are weighted so that both labels count equally.
    """
    positive = min(max(labels.mean(), 1e-3), 1 - 1e-3) if labels.size else 0.5
    size = 1 << bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weight(at: np.ndarray) -> np.ndarray:
        pull, own = z[at], np.where(at == size, 0.0, l1)  # the bias, in the last slot, is free of L1
        shrunk = np.sign(pull) * np.maximum(np.abs(pull) - own, 0)
        return -shrunk / ((smoothing + np.sqrt(n[at])) / rate + l2)

    for _ in range(epochs):
        for slots, label in zip(rows, labels):
            at = np.append(slots, size)
            w = weight(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            error *= 0.5 / (positive if label else 1 - positive)
            z[at] += error - (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / rate * w
            n[at] += error * error
    values = weight(np.arange(size + 1))
    slots = np.flatnonzero(values[:-1])
    return Weights(slots, values[slots], float(values[-1]), bits)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, bits: int = 20) -> Weights:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    Uses at most ``max_rows`` labelled rows, chosen by a hash of their id, so
    the single task that fits them has bounded work at any corpus size. Null
    labels and ids are left out; without any example every score is 0.5.
    """
    chosen = (labels.select("doc_id", "toxic").dropna().distinct()
              .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows))

    def prepare():
        def slots_of(texts: pa.Array) -> list[pa.Array]:
            text, slots = features(texts, bits)
            keys = np.unique(text << 32 | slots)
            ends = np.searchsorted(keys >> 32, np.arange(len(texts) + 1)).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array((keys & 0xFFFFFFFF).astype(np.int32)))]
        return slots_of

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(i, t, s.values.to_numpy()) for b in batches
                for i, t, s in zip(b["doc_id"].to_pylist(), b["toxic"].to_pylist(), b["slots"])]
        rows.sort(key=lambda r: (r[0] * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF, r[1]))
        model = fit([r[2] for r in rows], np.array([r[1] for r in rows], float), bits)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(model.slots, -1)),
                                          pa.array(np.append(model.values, model.bias))], ["slot", "weight"])

    examples = add_columns(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "text",
                           "slots array<int>", prepare)
    table = examples.repartition(1).mapInArrow(fitted, "slot long, weight double").toPandas().sort_values("slot")
    slots, values = table["slot"].to_numpy(), table["weight"].to_numpy()
    return Weights(slots[1:], values[1:], float(values[0]) if values.size else 0.0, bits)


def score(docs: DataFrame, model: Weights, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from 0.5 on) to every row.

    The whole text counts, each of its features once. A null or empty text gets
    the score of the model's bias. Columns with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        weights, bias = np.zeros(1 << model_bits, np.float32), shared.value.bias
        weights[shared.value.slots] = shared.value.values

        def scored(texts: pa.Array) -> list[pa.Array]:
            text, slots = features(texts, model_bits)
            used = np.flatnonzero(weights[slots])
            keys = np.unique(text[used] << 32 | slots[used])
            total = np.bincount(keys >> 32, weights[keys & 0xFFFFFFFF], len(texts)) + bias
            chance = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            return [pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))]
        return scored

    model_bits = model.bits
    return add_columns(docs, text, "score double, predicted int", prepare, keep_text)
