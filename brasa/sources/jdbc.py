"""Parallel extract of the case tables from the relational case system.

Each table is read by ``numPartitions`` concurrent range queries on a numeric
column (bounds looked up first), or by explicit predicates for tables keyed by
text, and landed as Parquet under the explicit schema used by every job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.sources.tables import SCHEMAS


@dataclass
class TableRead:
    """How to split the read of one table."""

    name: str
    column: str | None = None       # numeric column for range splitting
    partitions: int = 8
    predicates: list[str] | None = None  # alternative: one WHERE clause per partition


# Default split of the case tables: the log by its row id, text-keyed tables by
# the last digit of their zero-padded id, lookups in one read.
BY_LAST_DIGIT = [f"processo_id LIKE '%{d}'" for d in range(10)]
# Blank, padded and null ids end in no digit.
BY_LAST_DIGIT.append("processo_id IS NULL OR (" + " AND ".join(f"NOT {p}" for p in BY_LAST_DIGIT) + ")")

CASE_TABLES: list[TableRead] = [
    TableRead("movimento_processo", column="movimento_id", partitions=64),
    TableRead("processo", predicates=BY_LAST_DIGIT),
    TableRead("processo_cliente", predicates=BY_LAST_DIGIT),
    TableRead("cliente", column="cliente_id", partitions=8),
    *[TableRead(n, partitions=1) for n in ("area", "usuario", "codigo_processo", "municipio", "municipio_ba", "cep")],
]


def read_table(spark: SparkSession, url: str, spec: TableRead, properties: dict[str, str]) -> DataFrame:
    """One table as a DataFrame, read in parallel pieces, cast to its schema."""
    if spec.predicates:
        df = spark.read.jdbc(url, spec.name, predicates=spec.predicates, properties=properties)
    elif spec.column and spec.partitions > 1:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({spec.column}) AS lo, MAX({spec.column}) AS hi FROM {spec.name}) b",
            properties=properties).first()
        if bounds is None or bounds.lo is None:
            df = spark.read.jdbc(url, spec.name, properties=properties)
        else:
            df = spark.read.jdbc(url, spec.name, column=spec.column, lowerBound=int(bounds.lo),
                                 upperBound=int(bounds.hi) + 1, numPartitions=spec.partitions,
                                 properties=properties)
    else:
        df = spark.read.jdbc(url, spec.name, properties=properties)
    schema = SCHEMAS[spec.name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def extract_case_tables(spark: SparkSession, url: str, dest_dir: str, properties: dict[str, str],
                        tables: list[TableRead] = CASE_TABLES) -> dict[str, str]:
    """Land every case table as ``{dest_dir}/{name}.parquet``; returns the paths."""
    out = {}
    for spec in tables:
        path = f"{dest_dir.rstrip('/')}/{spec.name}.parquet"
        read_table(spark, url, spec, properties).write.mode("errorifexists").parquet(path)
        out[spec.name] = path
    return out
