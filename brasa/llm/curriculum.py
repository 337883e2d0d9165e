"""Mix sources to target weights along a curriculum: which documents to train on, how often and in which order."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasa.llm.running import running_totals
from brasa.llm.texts import add_columns
from brasa.llm.words import SPACES, utf8
from brasa.session import fresh_work_dir


class Schedule(NamedTuple):
    """A source's weight, and how it changes: from ``1 - trend`` times at the start to ``1 + trend`` times at the end."""

    weight: int
    trend: float


#: Heavy sources fade, light ones grow. Sources take these in turn, by name.
SCHEDULES = (Schedule(5, -0.5), Schedule(2, 0.0), Schedule(1, 0.5))


def _count_words(texts: pa.Array) -> list[pa.Array]:
    data, bounds = utf8(texts)
    inside = ~SPACES[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    opening = bounds[:-1][np.diff(bounds) > 0]
    starts[opening] = inside[opening]
    return [pa.array(np.diff(np.concatenate(([0], np.cumsum(starts)))[bounds]))]


def fill_level(sources: DataFrame, budget: float) -> float:
    """Words for each unit of weight, so that ``sources`` (weight, cap: longs) use up ``budget``.

    A source that would exceed its cap stays at it, and the others share the
    rest by weight. The level only rises, so this ends when no cap is newly met.
    """
    level = 0.0
    while True:
        over = F.col("cap") < level * F.col("weight")
        full, free = sources.agg(F.sum(F.when(over, F.col("cap"))), F.sum(F.when(~over, F.col("weight")))).first()
        higher = (budget - (full or 0)) / free if free else level
        if higher <= level:
            return level
        level = higher


def training_time(share: Column, trend: Column) -> Column:
    """When a source has given ``share`` of its words: the inverse of its integrated weight. Both run from 0 to 1."""
    return 2 * share / (1 - trend + F.sqrt((1 - trend) * (1 - trend) + 4 * trend * share))


def mix(docs: DataFrame, schedules: Sequence[Schedule] = SCHEDULES, percent: int = 150, repeats: int = 2,
        seed: int = 42) -> DataFrame:
    """The training order of ``docs`` (doc_id, source, text), one row for each time a document is taken.

    The mix has ``percent`` of all words. Sources share it by weight, each up
    to ``repeats`` times its own words. A source gives its documents in a
    shuffled order that depends on seed and id, and starts again at its end.
    The document at which its target is reached gives only its first words, so
    each source meets its target to the word.

    Returns ``(doc_id, source, size, source_size, target, copy, words,
    position, place)``: ``words`` is how many are taken from the start of the
    document, ``position`` when in training (0 to 1), and ``place`` the number
    of words before it. A document that is not taken has one row, whose
    ``words`` is 0 and whose last two columns are null. A null text has no
    words, null is a source of its own, and repeated rows count each.
    """
    spark, path = docs.sparkSession, fresh_work_dir(docs.sparkSession, "sources")
    sized = add_columns(docs.select("doc_id", "source", "text"), "text", "size long", lambda: _count_words)
    dealt = sized.withColumn("deal", F.xxhash64("doc_id", F.lit(seed)))
    placed = running_totals(dealt, [F.col(c) for c in ("source", "deal", "doc_id")], "size", "before")

    totals = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("before").alias("base"))
    named = running_totals(totals.withColumn("one", F.lit(1).cast("long")), [F.col("source").asc_nulls_last()], "one", "turn")
    turn = F.col("turn") % len(schedules)
    pick = [F.element_at(F.array(*map(F.lit, values)), (turn + 1).cast("int")) for values in zip(*schedules)]
    (named.select("source", "source_size", "base", pick[0].cast("long").alias("weight"), pick[1].alias("trend"),
                  (F.col("source_size") * repeats).alias("cap")).write.parquet(path))
    sources = spark.read.parquet(path)
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    level = fill_level(sources, words * percent / 100)
    sources = sources.withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.lit(level)))

    def copy(number: Column) -> Column:
        start = number * F.col("source_size") + F.col("before") - F.col("base")
        taken = F.greatest(F.lit(0), F.least(F.col("size"), F.floor("target") - start))
        return F.struct(number.alias("copy"), taken.alias("words"), start.alias("start"))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), copy), lambda c: c["words"] > 0)
    entries = (placed.join(sources, placed["source"].eqNullSafe(sources["source"])).drop(sources["source"])
               .withColumn("taken", F.explode_outer(copies))
               .select("doc_id", "source", "size", "source_size", "target", "trend", "taken.*"))
    middle = (F.col("start") + F.col("words") / 2) / F.floor("target")
    columns = ["doc_id", "source", "size", "source_size", "target", "copy", F.coalesce("words", F.lit(0)).alias("words")]
    timed = entries.select(*columns, F.when(F.col("words") > 0, training_time(middle, F.col("trend"))).alias("position"))
    return (running_totals(timed, [F.col(c).asc_nulls_last() for c in ("position", "doc_id", "copy")], "words", "place")
            .withColumn("place", F.when(F.col("position").isNotNull(), F.col("place"))))
