"""Copying newly stored detections into a relational table.

Rows go out in statements of ``batchsize`` rows. Spark's JDBC writer commits
once per task, so each source file is written by one task: one commit per
file, and a failure leaves earlier files committed and later ones untouched.
The point is sent as EWKT text for the database to turn into a geometry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.functions.geo import ewkt

BATCH_ROWS = 1_000


def jdbc_rows(rows: DataFrame) -> DataFrame:
    """Stored rows in the relational table's columns (geometry as EWKT)."""
    text = ewkt(F.col("geom.x"), F.col("geom.y"), F.col("geom.x").cast("decimal(38,20)"),
                F.col("geom.y").cast("decimal(38,20)"))
    return rows.select("lat", "lon", "data", "satelite", "pais", "estado", "municipio", "bioma",
                       text.alias("geom_ewkt"))


def write_new_rows(rows: DataFrame, url: str, table: str, properties: dict[str, str],
                   batchsize: int = BATCH_ROWS) -> list[str]:
    """Append ``rows`` (with ``source_file``) file by file; returns the files written."""
    files = [r.source_file for r in rows.select("source_file").distinct().collect()]  # files of one load
    for name in sorted(files):
        (jdbc_rows(rows.where(F.col("source_file") == name)).coalesce(1).write
         .option("batchsize", batchsize).option("isolationLevel", "READ_COMMITTED")
         .mode("append").jdbc(url, table, properties=properties))
    return sorted(files)
