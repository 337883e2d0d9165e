"""Near-duplicate texts: an exact Jaccard join of word shingles by PartEnum signatures."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brasa.llm.words import LOWER, blocks, find_words, joined, mix
from brasa.operators.components import components
from brasa.session import ensure_checkpointing

#: Tables of one or two numbers a row are broadcast up to this many rows; beyond it both sides are shuffled.
BROADCAST_IDS = 2_000_000


PARITIES = [f"p{k}" for k in range(8)]

class Rule(NamedTuple):
    """Texts link if they share at least ``percent`` of their distinct runs of ``words`` words.

    A set gives signatures of at most ``groups`` groups. Two in five groups hold
    at most one difference at the threshold, so linked sets share none of 64
    with a chance below 1e-13. ``None`` sends all groups of large sets, which
    leaves no such chance and costs more signatures.
    """

    words: int = 5
    percent: int = 80
    groups: int | None = 64


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` of the distinct shingles; a text with fewer words is one shingle, one without any has none."""
    words = find_words(texts, fold=LOWER)
    own, counts = words.hash, np.diff(words.first)
    text = np.repeat(np.arange(counts.size), counts)
    length = np.minimum(counts, size)[text]
    at = np.flatnonzero(np.arange(text.size) + length <= words.first[text + 1])
    out = mix(length[at].astype(np.uint64))
    for k in range(size):
        more = k < length[at]
        out[more] = joined(out[more], own[at[more] + k])
    first = np.sort(np.unique(joined(text[at].astype(np.uint64), out), return_index=True)[1])
    return text[at][first], out[first]


def _bands(percent: int) -> np.ndarray:
    """The smallest set size of each band; partners lie in the same band or the next."""
    edges, step = [1], max(137, 10_000 // percent + 1)  # in percent; wider bands need more signatures a set
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, edges[-1] * step // 100))
    return np.array(edges)


def signatures(text: np.ndarray, values: np.ndarray, sizes: np.ndarray, percent: int,
               most: int | None = Rule().groups) -> tuple[np.ndarray, np.ndarray]:
    """``(text, signature)`` such that any two sets that link share a signature.

    In a band whose sets have up to n members, linked sets differ in at most
    k = 2n (100 - p) / (100 + p) members. The hashes divide all possible members
    into groups, half as many as k + 1, and each group into three parts. Some
    group then holds at most one difference, so two of its parts agree: a
    signature is a group without one of its parts.

    Unrelated sets would share signatures without members. A few spare groups
    make up for those: a set leaves them out unless more of its groups than
    the spare ones have any. Only the first ``most`` groups are used; with 64 of
    them, that concerns sets of over about 600 members (1,200 at nine tenths).
    """
    edges, most = _bands(percent), most or 1 << 40
    band = np.searchsorted(edges, np.maximum(sizes, 1), "right") - 1
    found = []
    for up in (0, 1):
        differences = 2 * (edges[band + up + 1] - 1) * (100 - percent) // (100 + percent)
        # A set also joins the next band if a partner can be that large. Where none may differ, set keys tell all.
        used = (sizes > 0) & (differences > 0) & ((up == 0) | (100 * sizes >= percent * edges[band + 1]))
        needed = differences // 2 + 1
        spare = np.where(needed < 4, 0, needed // 10 + 1)
        groups = np.where(used, np.minimum(needed + spare, most), 0)
        first = np.concatenate(([0], np.cumsum(3 * groups)))
        own = np.flatnonzero(used[text])
        of, value = text[own], values[own]
        part = ((mix(value) >> np.uint64(11)).astype(np.float64) / (1 << 53) * (3 * (needed + spare)[of])).astype(np.int64)
        inside = part < 3 * groups[of]
        at, value = (first[of] + part)[inside], value[inside]
        sums, members = np.zeros(first[-1], np.uint64), np.bincount(at, minlength=first[-1])
        np.add.at(sums, at, mix(value + np.uint64(1)))
        set_ = np.repeat(np.arange(sizes.size), 3 * groups)
        place = np.arange(first[-1]) - first[set_]
        rest = np.repeat(sums.reshape(-1, 3).sum(axis=1, dtype=np.uint64), 3) - sums
        empty = np.repeat(members.reshape(-1, 3).sum(axis=1), 3) == members
        hollow = np.bincount(set_[::3][empty.reshape(-1, 3).any(axis=1)], minlength=sizes.size)
        sent = ~empty | ((hollow > spare) & (needed + spare <= most))[set_]
        found.append((set_[sent], joined(rest, place.astype(np.uint64), (band + up)[set_].astype(np.uint64))[sent]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _set_keys(text: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    sums = np.zeros(sizes.size, np.uint64)
    np.add.at(sums, text, mix(values))
    return joined(sums, sizes.astype(np.uint64)).view(np.int64)


def set_keys(docs: DataFrame, rule: Rule) -> DataFrame:
    """``(id, n_shingles, set_key)``: documents with equal sets have equal keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            text, values = shingles(block["text"], rule.words)
            sizes = np.bincount(text, minlength=block.num_rows)
            yield pa.RecordBatch.from_arrays([block["id"], pa.array(sizes), pa.array(_set_keys(text, values, sizes))],
                                             ["id", "n_shingles", "set_key"])
    return docs.select("id", "text").mapInArrow(run, "id long, n_shingles long, set_key long")


def shared_signatures(docs: DataFrame, rule: Rule) -> DataFrame:
    """``(signature, set_key)`` for signatures that at least two different sets have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a task sends equal sets once, however many copies it reads
        for block in blocks(batches):
            text, values = shingles(block["text"], rule.words)
            sizes = np.bincount(text, minlength=block.num_rows)
            keys = _set_keys(text, values, sizes)
            fresh = np.zeros(keys.size, bool)
            for i, key in enumerate(keys.tolist()):
                if key not in seen:
                    seen.add(key)
                    fresh[i] = True
            of, signature = signatures(text[fresh[text]], values[fresh[text]], np.where(fresh, sizes, 0), rule.percent,
                                       rule.groups)
            yield pa.RecordBatch.from_arrays([pa.array(signature.view(np.int64)), pa.array(keys[of])],
                                             ["signature", "set_key"])

    every = Window.partitionBy("signature")
    return (docs.select("text").mapInArrow(run, "signature long, set_key long")
            .select("*", F.min("set_key").over(every).alias("lo"), F.max("set_key").over(every).alias("hi"))
            .where("lo < hi").select("signature", "set_key").distinct())


def _looked_up(table: DataFrame) -> DataFrame:
    """A checkpointed ``table`` for a join, broadcast if its rows are few: then large groups need not move."""
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= BROADCAST_IDS else table


def _texts_of(docs: DataFrame, keys: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(set_key, text)``: one text for each wanted set."""
    chosen = (keys.join(wanted.select("set_key").distinct(), "set_key")
              .groupBy("set_key").agg(F.min("id").alias("id")).checkpoint())
    small = chosen.count() <= BROADCAST_IDS
    found = docs.select("id", "text").join(F.broadcast(chosen) if small else chosen, "id")
    return found.select("set_key", "text")


def confirmed(pairs: DataFrame, texts: DataFrame, rule: Rule) -> DataFrame:
    """The pairs (a, b) of sets that do link, by their exact overlap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text_b"):
            sides = [shingles(block[name], rule.words) for name in ("text_a", "text_b")]
            rows = np.concatenate([side[0] for side in sides])
            keys = joined(rows.astype(np.uint64), np.concatenate([side[1] for side in sides]))
            _, first, times = np.unique(keys, return_index=True, return_counts=True)
            union = np.bincount(rows[first], minlength=block.num_rows)
            both = np.bincount(rows[first[times == 2]], minlength=block.num_rows)
            yield block.select(["a", "b"]).filter(pa.array((100 * both >= rule.percent * union) & (union > 0)))

    one = texts.select(F.col("set_key").alias("b"), F.col("text").alias("text_b"))
    other = texts.select(F.col("set_key").alias("a"), F.col("text").alias("text_a"))
    return pairs.join(one, "b").join(other, "a").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _to_centres(shared: DataFrame, traits: DataFrame, rule: Rule) -> DataFrame:
    """Pair the sets of each signature with the one among them that shares most signatures.

    Edited copies of a text differ more from each other than from the original,
    which keeps the most signatures in common, so nearly all links show here.
    """
    fame = shared.groupBy("set_key").agg(F.count(F.lit(1)).alias("fame"))
    ranked = shared.join(fame, "set_key")
    centre = ranked.groupBy("signature").agg(F.max(F.struct("fame", "set_key"))["set_key"].alias("a"))
    pairs = (shared.join(centre, "signature").where("a != set_key")
             .select("a", F.col("set_key").alias("b")).distinct())
    a, b = (traits.withColumnsRenamed({c: f"{c}_{side}" for c in traits.columns[1:]}).withColumnRenamed("set_key", side)
            for side in "ab")
    return pairs.join(a, "a").join(b, "b").where(_possible(rule)).select("a", "b")


def sketches(texts: DataFrame, rule: Rule) -> DataFrame:
    """``(set_key, size, p0 .. p7)``: the parity of a set's members in each of 512 buckets.

    Two sets differ in at least as many members as their parities do.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            text, values = shingles(block["text"], rule.words)
            bucket, bits = mix(values + np.uint64(2)), np.zeros((block.num_rows, 8), np.uint64)
            np.bitwise_xor.at(bits, (text, bucket >> np.uint64(61)), np.uint64(1) << (bucket & np.uint64(63)))
            sizes = pa.array(np.bincount(text, minlength=block.num_rows))
            yield pa.RecordBatch.from_arrays(
                [block["set_key"], sizes, *(pa.array(bits[:, k].view(np.int64)) for k in range(8))],
                ["set_key", "size", *PARITIES])
    columns = ", ".join(f"{p} long" for p in PARITIES)
    return texts.select("set_key", "text").mapInArrow(run, f"set_key long, size long, {columns}")


def _sides(rows: DataFrame, shared: str) -> tuple[DataFrame, DataFrame]:
    """The rows twice, for a join with themselves on the column ``shared``."""
    return tuple(rows.withColumnsRenamed({c: f"{c}_{side}" for c in rows.columns if c != shared}) for side in "ab")


def _possible(rule: Rule) -> Column:
    """Whether the sizes and parities of two sets (columns ending in _a and _b) leave room for a link."""
    apart = sum(F.bit_count(F.col(f"{p}_a").bitwiseXOR(F.col(f"{p}_b"))) for p in PARITIES)
    alike = 100 * F.least("size_a", "size_b") >= rule.percent * F.greatest("size_a", "size_b")
    return alike & (apart * (100 + rule.percent) <= (F.col("size_a") + F.col("size_b")) * (100 - rule.percent))


def _rare_pairs(texts: DataFrame, groups: DataFrame, traits: DataFrame, rule: Rule) -> DataFrame:
    """Pairs of sets of different components that share one of their rarest shingles.

    Linked sets share a shingle among the rarest ``n - ceil(p n) + 1`` of either.
    A copy whose own edits fill that many shingles needs no comparison at all.
    Pairs whose sizes or parities already rule a link out are not formed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            text, values = shingles(block["text"], rule.words)
            sizes = np.bincount(text, minlength=block.num_rows)
            prefix = sizes - -(-rule.percent * sizes // 100) + 1
            yield pa.RecordBatch.from_arrays(
                [block["set_key"].take(pa.array(text)), block["component"].take(pa.array(text)), pa.array(prefix[text]),
                 pa.array(values.view(np.int64))], ["set_key", "component", "prefix", "shingle"])

    # Repeated rows of the input would otherwise count their shingles twice.
    rows = (texts.dropDuplicates(["set_key"]).join(groups, "set_key").select("set_key", "component", "text")
            .mapInArrow(run, "set_key long, component long, prefix long, shingle long").checkpoint())
    counts = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("lo"),
                                         F.max("component").alias("hi"))
    rank = F.row_number().over(Window.partitionBy("set_key").orderBy("n", "shingle"))
    rare = (rows.join(counts, "shingle").withColumn("rank", rank).where("rank <= prefix and lo < hi")
            .select("shingle", "set_key", "component"))
    a, b = _sides(rare.join(traits, "set_key").checkpoint(), "shingle")
    possible = (F.col("component_a") < F.col("component_b")) & _possible(rule)
    return (a.join(b, (a["shingle"] == b["shingle"]) & possible)
            .select(F.col("set_key_a").alias("a"), F.col("set_key_b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs`` (id, text).

    ``component_id`` is the smallest id that can be reached by links. Sets that
    are equal count once; different ones that share a signature are compared
    with the centre of that signature first, and those still apart with each
    other where their rarest shingles meet. No link is lost, but for the chance
    that ``rule.groups`` leaves in very large sets. Texts that are null
    or have no word have no shingle and link with nothing. Equal sets are told
    by 64-bit hashes.
    """
    ensure_checkpointing(docs.sparkSession)
    docs = docs.select("id", "text")
    keys = set_keys(docs, rule).checkpoint()
    shared = shared_signatures(docs, rule).checkpoint()
    texts = _texts_of(docs, keys, shared)
    traits = sketches(texts, rule).checkpoint()
    links = confirmed(_to_centres(shared, traits, rule), texts, rule).checkpoint()
    found = components(links).toDF("set_key", "component")
    placed = shared.join(found, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    split = (placed.groupBy("signature").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
             .where("lo < hi").select("signature"))
    # Most of these only share a signature by chance: keep sets with a possible partner in another component.
    a, b = _sides(placed.join(split, "signature", "left_semi").join(traits, "set_key").checkpoint(), "signature")
    other = (F.col("component_a") != F.col("component_b")) & _possible(rule)
    apart = (a.join(b, (a["signature"] == b["signature"]) & other, "left_semi")
             .select(F.col("set_key_a").alias("set_key"), F.col("component_a").alias("component")).distinct().checkpoint())
    if not apart.isEmpty():
        more = confirmed(_rare_pairs(_texts_of(docs, keys, apart), apart, traits, rule), texts, rule)
        found = components(links.union(more)).toDF("set_key", "component")
    rows = (keys.join(_looked_up(found), "set_key", "left")
            .withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key"))))
    smallest = rows.dropna(subset=["component"]).groupBy("component").agg(F.min("id").alias("component_id"))
    return (rows.join(_looked_up(smallest), "component", "left")
            .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
