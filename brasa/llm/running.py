"""Running totals over all rows of a table in a given order, without one task that sees them all."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from brasa.session import fresh_work_dir


def running_totals(rows: DataFrame, order: list[Column], amount: str, total: str) -> DataFrame:
    """``rows`` with column ``total``: the sum of ``amount`` (long) over all rows that precede each in ``order``.

    The rows are range-partitioned and sorted, and each partition adds up its
    own while it is written to the session's shared folder. The totals of the
    partitions, one row each, then shift them. Rows that are equal in
    ``order`` stand in any order among themselves; a null amount counts as 0.
    """
    spark, path = rows.sparkSession, fresh_work_dir(rows.sparkSession, "running")
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            amounts = pc.fill_null(batch[amount], 0).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = before + np.cumsum(amounts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends - amounts), pa.array(ends)],
                                             [*batch.schema.names, total, "_end"])
            before = int(ends[-1]) if ends.size else before

    schema = StructType([*ordered.schema.fields]).add(total, LongType()).add("_end", LongType())
    ordered.mapInArrow(add_up, schema).write.parquet(path)
    table = spark.read.parquet(path)
    # One row for each partition that was written, so a single task can add them up.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (table.groupBy("_part").agg(F.max("_end").alias("_sum"))
             .select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base")))
    return (table.join(F.broadcast(bases), "_part").withColumn(total, F.col(total) + F.col("_base"))
            .select(*rows.columns, total))
