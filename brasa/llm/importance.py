"""Draw documents that resemble a target corpus, by importance weights over hashed runs of words."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasa.llm.running import running_totals
from brasa.llm.texts import add_columns
from brasa.llm.words import LOWER, Words, blocks, find_words
from brasa.session import fresh_work_dir

BUCKETS = 10_000

#: Bytes between words: all of ASCII but digits and letters.
_BREAKS = np.arange(256) < 128
_BREAKS[[*b"0123456789abcdefghijklmnopqrstuvwxyz"]] = False

# Words from this many bytes on are hashed one by one.
_REACH = 64


class _Crc(NamedTuple):
    """A checksum is the exclusive or of what each byte adds at its distance from the end."""

    zeros: np.ndarray  # checksum of so many zero bytes
    byte: np.ndarray  # what a byte adds, by distance from the end
    shift: np.ndarray  # what each byte of a checksum becomes when so many bytes follow

    @classmethod
    @lru_cache(1)
    def tables(cls) -> _Crc:
        zeros = [zlib.crc32(bytes(n)) for n in range(_REACH + 1)]
        byte = [[zlib.crc32(bytes([b]) + bytes(d)) ^ zeros[d + 1] for b in range(256)] for d in range(_REACH)]
        shift = [[[zlib.crc32(bytes(n), b << 8 * k) ^ zeros[n] for b in range(256)] for k in range(4)]
                 for n in range(_REACH)]
        return cls(*(np.array(t, np.uint32) for t in (zeros, byte, shift)))

    def spans(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Checksums of non-empty byte spans."""
        out, size = np.empty(start.size, np.uint32), end - start
        short = size < _REACH
        if short.any():
            length = size[short]
            first = np.cumsum(length) - length
            place = np.arange(length.sum()) - np.repeat(first, length)
            added = self.byte[np.repeat(length, length) - 1 - place, data[np.repeat(start[short], length) + place]]
            out[short] = np.bitwise_xor.reduceat(added, first) ^ self.zeros[length]
        for i in np.flatnonzero(~short):
            out[i] = zlib.crc32(data[start[i]:end[i]])
        return out

    def followed(self, crc: np.ndarray, by: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Checksums of joined texts, from those of both parts and the sizes of the second ones."""
        near = np.minimum(size, _REACH - 1)
        out = by.copy()
        for k in range(4):
            out ^= self.shift[near, k, crc >> np.uint32(8 * k) & np.uint32(255)]
        for i in np.flatnonzero(size >= _REACH):
            gap = bytes(int(size[i]))
            out[i] = by[i] ^ zlib.crc32(gap, int(crc[i])) ^ zlib.crc32(gap)
        return out


def _features(words: Words, longest: int = 3) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 to ``longest`` words: the text of each and its bucket."""
    crc, size = _Crc.tables(), words.end - words.start
    text = np.repeat(np.arange(words.first.size - 1), np.diff(words.first))
    one = run = crc.spans(words.data, words.start, words.end)
    blank = np.uint32(zlib.crc32(b" "))
    for length in range(1, longest + 1):
        if length > 1:
            run = crc.followed(run[:-1], np.full(max(run.size - 1, 0), blank), np.ones(max(run.size - 1, 0), np.int64))
            run = crc.followed(run, one[length - 1:], size[length - 1:])
        whole = text[:text.size - length + 1] == text[length - 1:]
        yield text[length - 1:][whole], run[whole] % np.uint32(BUCKETS)


def _words(texts: pa.Array) -> Words:
    return find_words(texts, _BREAKS, LOWER)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of column ``text`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for block in blocks(batches):
            for _, bucket in _features(_words(block["text"])):
                total += np.bincount(bucket, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, rounded down."""
    s, t = source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, seed: int = 42) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score)`` of ``docs``.

    The weight adds up the gains of a document's features. The score adds
    Gumbel noise, drawn from seed and id: the highest scores are then a sample
    without replacement in proportion to the exponential of the weights.
    """
    def prepare():
        def weights(texts: pa.Array) -> list[pa.Array]:
            words, count = _words(texts), len(texts)
            n, total = np.zeros(count, np.int64), np.zeros(count)
            for text, bucket in _features(words):
                n += np.bincount(text, minlength=count)
                total += np.bincount(text, gain[bucket], count)
            return [pa.array(np.diff(words.first)), pa.array(n), pa.array(total.astype(np.int64))]
        return weights

    weighed = add_columns(docs.select("doc_id", "text"), "text", "n_words long, n_features long, weight long", prepare)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(drawn))))


class Key(NamedTuple):
    """A place in an order by two whole numbers."""

    first: int
    second: int

    def column(self) -> Column:
        return F.struct(F.lit(self.first).cast("long").alias("first"), F.lit(self.second).cast("long").alias("second"))


def weighted_median(medians: Iterable[tuple[int, Key]]) -> Key:
    """The first key at which half of the total size is reached."""
    ordered = sorted(medians, key=lambda m: m[1])
    sizes = np.cumsum([size for size, _ in ordered])
    return ordered[int(np.searchsorted(sizes, (sizes[-1] + 1) // 2))][1]


def _medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of keys in a partition and the weighted median of the medians of its batches."""
    found = []
    for batch in batches:
        if batch.num_rows:
            a, b = batch["first"].to_numpy(), batch["second"].to_numpy()
            at = np.lexsort((b, a))[(a.size - 1) // 2]
            found.append((a.size, Key(int(a[at]), int(b[at]))))
    if found:
        middle = weighted_median(found)
        yield pa.RecordBatch.from_pylist([{"n": sum(n for n, _ in found), "first": middle.first, "second": middle.second}])


def key_at(keys: DataFrame, place: int, few: int = 10_000) -> Key:
    """The key at ``place`` (from 1) among ``keys`` (first, second) in ascending order.

    Each round takes the median of the partitions' medians, weighted by the
    keys that remain in each, and counts the keys below it. At least an eighth
    of the remaining keys lies on either side and is ruled out. The last
    ``few`` keys are sorted directly. The driver sees one row a partition.
    """
    key, remaining = F.struct("first", "second"), keys
    low = high = None
    while True:
        medians = [(r.n, Key(r.first, r.second))
                   for r in remaining.mapInArrow(_medians, "n long, first long, second long").collect()]
        if sum(n for n, _ in medians) <= few:
            return sorted(Key(*row) for row in remaining.collect())[place - 1]
        pivot = weighted_median(medians)
        below, equal = remaining.agg(F.count_if(key < pivot.column()), F.count_if(key == pivot.column())).first()
        if below < place <= below + equal:
            return pivot
        if place <= below:
            high = pivot
        else:
            low, place = pivot, place - below - equal
        remaining = keys if low is None else keys.where(key > low.column())
        remaining = remaining if high is None else remaining.where(key < high.column())


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Rank the ``percent`` of ``docs`` (doc_id, text) drawn to resemble the texts of ``target``.

    Returns ``(doc_id, n_features, weight, score, rank)`` for every document;
    ``rank`` counts from 1 by falling score, ties by smaller id, and is null
    for those not drawn. Only documents of at least ``least_words`` words take
    part. A null or empty text has no features and weight 0. A null id comes
    after all others of its score. Repeated rows are drawn as often as they
    occur. Empty tables give no rows, an empty target draws by rarity.
    """
    spark, path = docs.sparkSession, fresh_work_dir(docs.sparkSession, "weights")
    gain = gains(bucket_counts(docs), bucket_counts(target))
    last = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    weigh(docs, gain, seed).withColumns({"first": -F.col("score"), "second": last}).write.parquet(path)
    table = spark.read.parquet(path)
    able = F.col("n_words") >= least_words
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = table.where(able).count() * percent // 100
    if not drawn:
        return table.select(*columns, F.lit(None).cast("long").alias("rank"))
    taken = able & (F.struct("first", "second") <= key_at(table.where(able).select("first", "second"), drawn).column())
    ranked = running_totals(table.where(taken).withColumn("one", F.lit(1).cast("long")),
                            [F.col("first"), F.col("second")], "one", "before")
    # Repeated rows may share the last key; only as many as were to be drawn have a rank.
    rank = F.when(F.col("before") < drawn, F.col("before") + 1)
    return (ranked.select(*columns, rank.alias("rank"))
            .unionByName(table.where(~taken).select(*columns, F.lit(None).cast("long").alias("rank"))))
