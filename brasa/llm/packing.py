"""Pack documents into training sequences: concatenate their token ids and cut at fixed lengths."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brasa.llm.tokens import Encoder, Vocabulary
from brasa.llm.words import blocks
from brasa.session import fresh_work_dir

PIECE = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
         "ids binary")


def _encoded(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Ids of each document, and how many ids come before it in its partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = Encoder(vocabulary), 0
        for block in blocks(batches):
            ids = encoder.documents(block["text"])
            ends = before + np.cumsum([len(i) // 4 for i in ids])
            yield pa.RecordBatch.from_arrays(
                [block["part"], block["doc_id"], pa.array(np.concatenate(([before], ends[:-1]))), pa.array(ends),
                 pa.array(ids, pa.binary())], ["part", "doc_id", "first", "last", "ids"])
            before = int(ends[-1])
    return (docs.select(F.spark_partition_id().alias("part"), "doc_id", "text")
            .mapInArrow(run, "part int, doc_id long, first long, last long, ids binary"))


def pack(docs: DataFrame, vocabulary: Vocabulary, length: int = 1024) -> DataFrame:
    """The pieces of ``docs`` (doc_id, text) in sequences of ``length`` ids; only the last one may be shorter.

    The first pass encodes each document once, into a table in the session's
    shared folder, and finds the total of each partition. Their running sums
    place every document in one long row of ids, which the second pass cuts
    into windows. A document that crosses a boundary has a piece on either side.
    ``start`` is a piece's place in its document, ``offset`` that in its
    sequence, ``ids`` its little-endian 32-bit ids. A null or empty text still
    has its end id; repeated rows are packed as often as they occur.
    """
    spark, path = docs.sparkSession, fresh_work_dir(docs.sparkSession, "tokens")
    _encoded(docs, vocabulary).write.option("compression", "zstd").parquet(path)
    table = spark.read.parquet(path)
    # One row for each partition of the first pass, so a single task can add them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (table.groupBy("part").agg(F.max("last").alias("total"))
             .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "ids"):
            at, ids = batch["at"].to_numpy(), batch["ids"].to_pylist()
            size = np.array([len(i) // 4 for i in ids], np.int64)
            count = (at + size - 1) // length - at // length + 1
            doc = np.repeat(np.arange(size.size), count)
            window = np.arange(doc.size) - np.repeat(np.cumsum(count) - count, count) + at[doc] // length
            start = np.maximum(window * length - at[doc], 0)
            end = np.minimum((window + 1) * length - at[doc], size[doc])
            parts = [ids[d][4 * a:4 * b] for d, a, b in zip(doc.tolist(), start.tolist(), end.tolist())]
            columns = [batch["doc_id"].take(pa.array(doc)), start, end - start, [zlib.crc32(p) for p in parts],
                       size[doc], window, at[doc] + start - window * length]
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(parts, pa.binary())],
                                             [c.split()[0] for c in PIECE.split(", ")])

    return (table.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("first")).alias("at"), "ids")
            .mapInArrow(cut, PIECE))
