"""Run a function over a text column in Arrow blocks and add its results as columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from brasa.llm.words import blocks

#: Turns a block of texts into one array for each added column.
Compute = Callable[[pa.Array], list[pa.Array]]


def add_columns(docs: DataFrame, text: str, added: str, prepare: Callable[[], Compute],
                keep_text: bool = False) -> DataFrame:
    """``docs`` with the columns of the DDL string ``added``, computed from column ``text``.

    ``prepare`` runs once in each task, for example to load a model, and returns
    the function for the blocks. Other columns are carried along, the text only
    if ``keep_text``; a column named like an added one is replaced.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in docs.columns if c not in new.names and (keep_text or c != text)]
    # Numbered names meanwhile, since the names of the input may clash or hold any character.
    rows = docs.select(F.col(f"`{text}`").alias("text"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)])
    carried = [StructField(f.name, f.dataType) for f in rows.schema.fields[1:]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays([*block.columns[1:], *compute(block.column(0))],
                                             [*block.schema.names[1:], *new.names])

    out = rows.mapInArrow(run, StructType(carried + new.fields))
    return out.withColumnsRenamed({f"c{i}": c for i, c in enumerate(kept)})
