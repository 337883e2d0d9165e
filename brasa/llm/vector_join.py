"""Near-duplicate vectors: an exact range join over cells around pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasa.operators.components import components
from brasa.session import ensure_checkpointing


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, one per row; all have the same length."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * points @ pivots.T, 0))


def cells(points: DataFrame, pivots: dict[object, np.ndarray], reach: float) -> DataFrame:
    """Each point at home in the cell of its label's nearest pivot, and as a guest wherever a partner may be at home.

    A partner within ``reach`` is at most ``reach`` further from its own pivot
    than that pivot's distance from here, and no nearer to mine. By the triangle
    inequality its pivot is at most ``2 * reach`` further away than mine.
    Labels without a pivot are one cell.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].dictionary_encode()
            for number, label in enumerate(labels.dictionary.to_pylist()):
                own = batch.filter(pc.equal(labels.indices, number))
                row, cell, home = np.arange(own.num_rows), np.zeros(own.num_rows, np.int64), np.ones(own.num_rows, bool)
                if label in pivots:
                    away = _distances(_matrix(own["vec"]), pivots[label])
                    row, cell = np.nonzero(away <= away.min(axis=1)[:, None] + 2 * reach + 1e-9)
                    home = away.argmin(axis=1)[row] == cell
                taken = own.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cell), pa.array(home)],
                                                 [*taken.schema.names, "cell", "home"])
    kind = points.schema["vec"].dataType.simpleString()
    return points.select("id", "label", "copies", "vec").mapInArrow(
        run, f"id long, label {points.schema['label'].dataType.simpleString()}, copies long, vec {kind}, "
             "cell long, home boolean")


def _filled(vectors: DataFrame, valid: Column) -> DataFrame:
    """Vectors filled up with zeros to the length of the longest valid one."""
    kind = vectors.schema["vec"].dataType.elementType.simpleString()
    width = vectors.where(valid).agg(F.max(F.size("vec"))).first()[0] or 0
    zeros = F.array_repeat(F.lit(0).cast(kind), F.lit(width) - F.size("vec"))
    return vectors.withColumn("vec", F.when(valid & (F.size("vec") < width), F.concat("vec", zeros)).otherwise(F.col("vec")))


def _linked(group: pa.Table, least: float) -> pa.Table:
    """Links of the points at home in a block to all its points, and a common root for those that hang together."""
    group = group.combine_chunks()
    ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
    asks, given = (np.flatnonzero(group[side].to_numpy(zero_copy_only=False)) for side in ("asks", "given"))
    vectors = _matrix(group["vec"].chunk(0))
    i, j = np.nonzero(vectors[asks] @ vectors[given].T >= least)
    i, j = asks[i], given[j]
    links = np.zeros(ids.size, np.int64)
    np.add.at(links, i, copies[j] * (ids[i] != ids[j]))
    root, before = ids.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, i, root[j])
        np.minimum.at(root, j, root[i])
    return pa.table({"id": ids, "links": links, "root": root})


def near_vectors(vectors: DataFrame, least: float = 0.93, cell_rows: int = 4096, max_pivots: int = 1024) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to every row of ``vectors`` (id, vec, label).

    Vectors with equal labels link when their cosine is at least ``least``.
    ``n_links`` counts the others linked to a vector, ``component_id`` is the
    smallest id in reach and ``kept`` marks the row that has it. Equal vectors
    are compared once. Each label has about as many pivots as make cells of
    ``cell_rows`` rows; larger cells are cut into blocks that are compared two
    by two, so no task holds more than two blocks.

    A vector that is null, empty, zero or holds a null or non-finite component
    links with nothing, and so does a null label. Vectors that are shorter than
    others count as filled up with zeros.
    """
    spark = vectors.sparkSession
    ensure_checkpointing(spark)
    vectors = vectors.select("id", "vec", "label")
    usable = F.expr("label is not null and size(vec) > 0 and exists(vec, x -> x != 0) and "
                    "forall(vec, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    valid = F.coalesce(usable, F.lit(False))
    vectors = _filled(vectors, valid)
    points = (vectors.where(valid).groupBy("label", "vec")
              .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint())
    n = min(max_pivots, points.count() // cell_rows + 1)
    # Chosen by a hash, so a label has pivots in proportion to its points.
    chosen = points.orderBy(F.xxhash64("id"), "id", "label").limit(n).select("label", "vec").toArrow().combine_chunks()
    links = points.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("root"))
    if len(chosen):
        labels, matrix = np.array(chosen["label"].to_pylist(), object), _matrix(chosen["vec"].chunk(0))
        pivots = {label: matrix[labels == label] for label in set(labels)}
        placed = cells(points, pivots, float(np.sqrt(2 - 2 * least)))
        sizes = placed.groupBy("label", "cell").agg(
            F.ceil(F.count(F.lit(1)) / cell_rows).cast("int").alias("blocks"))
        own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
        every = placed.join(sizes, ["label", "cell"]).withColumn("own", own)
        # A point at home asks all blocks of its cell; every point is given to all blocks that ask.
        other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        asks = every.where("home").select("*", F.col("own").alias("row"), other.alias("column"))
        given = every.select("*", other.alias("row"), F.col("own").alias("column"))
        pairs = (asks.withColumns({"asks": F.lit(True), "given": F.lit(False)})
                 .union(given.withColumns({"asks": F.lit(False), "given": F.lit(True)})))
        links = (pairs.groupBy("label", "cell", "row", "column")
                 .applyInArrow(lambda group: _linked(group, least), "id long, links long, root long").checkpoint())
    found = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    total = links.groupBy("id").agg(F.sum("links").alias("links"))
    results = (points.join(total, "id").join(found.toDF("id", "component_id"), "id", "left")
               .select("label", "vec", (F.col("links") + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "id").alias("component_id")))
    joined = vectors.where(valid).join(results, ["label", "vec"]).select("id", "n_links", "component_id")
    alone = vectors.where(~valid).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return joined.union(alone).withColumn("kept", F.col("id") == F.col("component_id"))
