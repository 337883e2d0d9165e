"""Token ids in ORC files: run-length encoded stripes with row indexes and Bloom filters on document ids."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.llm.texts import add_columns
from brasa.llm.tokens import Vocabulary, shared_encoder


def write_tokens(docs: DataFrame, path: str, vocabulary: Vocabulary, stripe_bytes: int = 64 << 20) -> None:
    """Write ``docs`` (doc_id, text) to ``path`` in ascending ``doc_id`` order, across files and inside them.

    Each row has ``doc_id``, its ``tokens`` with the end id, their number
    ``n_tokens``, how many ids of its ``part`` come before it (``start``), and
    that part's number, which rises from file to file. Rows with equal ids are
    ordered by text; null ids come first. The indexes let readers skip stripes and row
    groups by ``doc_id``. The path must not exist.
    """
    def prepare():
        encoder, before = shared_encoder(vocabulary), 0

        def encoded(texts: pa.Array) -> list[pa.Array]:
            nonlocal before
            ids = encoder.documents(texts)
            size = np.array([len(i) // 4 for i in ids], np.int64)
            ends = np.concatenate(([0], np.cumsum(size)))
            start, before = before + ends[:-1], before + int(ends[-1])
            return [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32))),
                    pa.array(size), pa.array(start)]
        return encoded

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .withColumn("part", F.spark_partition_id()))
    (add_columns(ordered, "text", "tokens array<int>, n_tokens long, start long", prepare).write
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .option("orc.create.index", "true").option("orc.row.index.stride", "10000")
     .option("orc.stripe.size", str(stripe_bytes)).orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, part, start, n_tokens, tokens)`` as stored; filters on ``doc_id`` skip stripes."""
    return spark.read.schema("doc_id long, part int, start long, n_tokens long, tokens array<int>").orc(path)


def token_index(stored: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of stored documents; ``start`` counts the ids before each."""
    # One row for each part that was written, so a single task can add them up.
    totals = stored.groupBy("part").agg(F.max(F.col("start") + F.col("n_tokens")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch["tokens"]
            ends, ids = tokens.offsets.to_numpy(), tokens.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (stored.join(F.broadcast(bases), "part")
            .select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "tokens")
            .mapInArrow(summed, "doc_id long, start long, n_tokens long, ids_crc32 long"))
