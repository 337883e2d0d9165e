"""Language identification by interpolated Kneser-Ney models over characters."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.llm.texts import add_columns
from brasa.llm.words import blocks, utf8

ORDER = 4  # characters in an n-gram, of 16 bits each
GAP = 1  # stands for any run of characters that are not letters


@cache
def _letters() -> np.ndarray:
    """For code points of the first two planes: the lower-case letter in 16 bits, or GAP."""
    points = (chr(i) for i in range(0x20000))
    return np.array([ord(c.lower()[0]) & 0xFFFF if c.isalpha() else GAP for c in points], np.uint64)


def n_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, packed n-gram)`` ending at each letter or first gap, and the letters of each text.

    Texts start after a gap. Letters beyond the second plane are ideographs and
    count by the low 16 bits of their code point.
    """
    data, bounds = utf8(texts)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[bounds]
    table = _letters()
    symbols = np.where(points < table.size, table[np.minimum(points, table.size - 1)], points & 0xFFFF)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    letter = symbols != GAP
    first = np.ones(text.size, bool)
    first[1:] = text[1:] != text[:-1]
    keep = letter | np.concatenate(([False], letter[:-1])) & ~first
    text, symbols = text[keep], symbols[keep]
    first = np.ones(text.size, bool)
    first[1:] = text[1:] != text[:-1]
    grams, before = symbols.copy(), symbols
    for k in range(1, ORDER):
        before = np.concatenate(([GAP], before[:-1])).astype(np.uint64)
        before[first] = GAP
        grams |= before << np.uint64(16 * k)
    return text, grams, np.bincount(text[symbols != GAP], minlength=len(texts))


def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, gram, n)`` of each block of (text, lang). Small blocks, since each letter takes dozens of bytes meanwhile."""
    for block in blocks(batches):
        text, grams, _ = n_grams(block["text"])
        langs = block["lang"].dictionary_encode()
        own = langs.indices.to_numpy()[text]
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            gram, n = np.unique(grams[own == k], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang, pa.string()), gram.size), pa.array(gram.view(np.int64)), pa.array(n)],
                ["lang", "gram", "n"])


def count_n_grams(docs: DataFrame) -> DataFrame:
    """``(lang, gram, n)`` over all texts of ``docs`` (text, lang), summed in each task before the shuffle."""
    rows = docs.select("text", "lang").dropna().mapInArrow(counted, "lang string, gram long, n long")
    return rows.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class Level(NamedTuple):
    """The n-grams of one length in one language, and what follows each context. Keys are sorted."""

    keys: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    discount: float


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not keys.size:
        return np.zeros(wanted.size)
    at = np.minimum(np.searchsorted(keys, wanted), keys.size - 1)
    return np.where(keys[at] == wanted, values[at], 0).astype(float)


def _level(keys: np.ndarray, counts: np.ndarray) -> Level:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    contexts, start = np.unique(keys >> np.uint64(16), return_index=True)
    ones, twos = (counts == 1).sum(), (counts == 2).sum()
    discount = ones / (ones + 2 * twos) if ones and twos else 0.5
    return Level(keys, counts, contexts, np.add.reduceat(counts, start), np.diff(np.append(start, keys.size)), discount)


class Model(NamedTuple):
    """Languages with their levels, and the log-probabilities of all n-grams seen in training."""

    langs: list[str]
    levels: list[list[Level]]
    seen: np.ndarray
    known: np.ndarray
    limits: dict[str, float]

    def fresh(self, grams: np.ndarray) -> np.ndarray:
        """Log-probability of the last character of each n-gram, a column per language."""
        out = np.empty((grams.size, len(self.langs)), np.float32)
        for k, levels in enumerate(self.levels):
            chance = np.full(grams.size, 1 / 0x10000)
            for size, level in enumerate(levels, 1):
                own = grams & np.uint64((1 << 16 * size) - 1)
                count = _found(level.keys, level.counts, own)
                total = _found(level.contexts, level.totals, own >> np.uint64(16))
                kinds = _found(level.contexts, level.kinds, own >> np.uint64(16))
                mixed = (np.maximum(count - level.discount, 0) + level.discount * kinds * chance) / np.maximum(total, 1)
                chance = np.where(total > 0, mixed, chance)
            out[:, k] = np.log(chance)
        return out

    def logs(self, grams: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.seen, grams), self.seen.size - 1)
        out = self.known[at]
        new = np.flatnonzero(self.seen[at] != grams)
        out[new] = self.fresh(grams[new])
        return out


def train(docs: DataFrame, bits: int | None = None) -> Model:
    """Fit one model per value of ``lang`` on all texts of ``docs`` (text, lang).

    Counts are made over the whole table. Shorter n-grams count the distinct
    characters before them, as Kneser-Ney smoothing asks. The model that goes to
    the tasks has at most ``2 ** bits`` n-grams of each length and language:
    those whose hashes agree in that many bits are merged. By default the number
    follows the distinct n-grams of the corpus, so that few are. Rows with a
    null text or language are left out.

    The rejection limit of a language is the cross-entropy that only one in a
    thousand of its own texts exceeds in training, plus a tenth; texts taken for
    another language do not count.
    """
    level, levels = count_n_grams(docs).checkpoint(), []
    bits = bits or max(20, level.count().bit_length() + 4)
    for size in range(ORDER, 0, -1):
        bucket = F.shiftrightunsigned(F.xxhash64("gram"), 64 - bits)
        levels.append(level.groupBy("lang", F.lit(size).alias("size"), bucket.alias("bucket"))
                      .agg(F.min("gram").alias("gram"), F.sum("n").alias("n")))
        shorter = F.col("gram").bitwiseAND((1 << 16 * (size - 1)) - 1)
        level = level.groupBy("lang", shorter.alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    table = levels[0].union(levels[1]).union(levels[2]).union(levels[3]).drop("bucket").toPandas()
    langs = sorted(table["lang"].unique())
    parts = {k: _level(g["gram"].to_numpy(np.int64).view(np.uint64), g["n"].to_numpy())
             for k, g in table.groupby(["lang", "size"])}
    each = [[parts[lang, size] for size in range(1, ORDER + 1)] for lang in langs]
    seen = np.unique(np.concatenate([levels[-1].keys for levels in each] or [np.empty(0, np.uint64)]))
    model = Model(langs, each, seen, np.empty(0), {})
    model = model._replace(known=model.fresh(seen))
    if not langs:
        return model
    own = identify(docs.select("text", "lang").dropna(), model).where("lang = lang_pred")
    reached = own.groupBy("lang").agg(F.percentile_approx("cross_entropy", 0.999, 100_000)).collect()
    return model._replace(limits={r[0]: 1.1 * r[1] for r in reached})


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add the language of each whole text: ``lang_pred``, ``score``, ``cross_entropy``, ``rejected``.

    The language with the lowest cross-entropy per character wins; ties go to
    the first by name. ``score`` weighs it against the others (0 to 1).
    ``rejected`` marks texts that fit even the best language worse than its own
    texts do. Texts that are null or have no letter get ``und`` with score 0 and
    are rejected; so does every text if nothing was trained.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        model = shared.value
        names = np.array([*model.langs, "und"], object)
        limits = np.array([*(model.limits.get(lang, np.inf) for lang in model.langs), -1.0])

        def identified(texts: pa.Array) -> list[pa.Array]:
            text, grams, letters = n_grams(texts)
            best = np.full(len(texts), len(model.langs))
            score, lowest = np.zeros(len(texts)), np.zeros(len(texts))
            if model.langs and text.size:
                rows, start = np.unique(text, return_index=True)
                size = np.diff(np.append(start, text.size))
                entropy = -np.add.reduceat(model.logs(grams), start, axis=0, dtype=float) / size[:, None]
                ahead = (entropy.min(axis=1)[:, None] - entropy) * np.minimum(size, 50)[:, None]
                best[rows], lowest[rows] = entropy.argmin(axis=1), entropy.min(axis=1)
                score[rows] = 1 / np.exp(ahead).sum(axis=1)
            none = letters == 0
            best[none], score[none] = len(model.langs), 0.0
            return [pa.array(names[best], pa.string()), pa.array(score), pa.array(lowest, mask=best == len(model.langs)),
                    pa.array(none | (lowest > limits[best]))]
        return identified

    return add_columns(docs, text, "lang_pred string, score double, cross_entropy double, rejected boolean", prepare)
