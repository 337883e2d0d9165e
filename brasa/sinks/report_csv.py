"""Report snapshots: semicolon-separated text folders stamped with the run time.

Each export writes ``{export_dir}/snapshot={yyyyMMdd_HHmmss}/`` in parallel
and records the snapshot in the ``_snapshots`` log. The files, joined in the
order of their names, are one CSV text whose bytes depend on the report's rows
alone. Retention is recorded in the same log, which readers follow; folders
are deleted only by the run that wrote them.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from brasa.operators.routing import REPORT_COLUMNS
from brasa.session import ensure_checkpointing, read_if_written

SNAPSHOT_LOG = StructType([
    StructField("snapshot", StringType()), StructField("event", StringType()),
    StructField("run_time", TimestampNTZType()),
])

# How the snapshots are read back; every field is text.
READ_OPTIONS = {"sep": ";", "header": "false", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "",
                "multiLine": "true", "encoding": "UTF-8"}
ROW_BITS = 33  # monotonically_increasing_id() keeps the row within its partition in the lower bits


def stamp(run_time: _dt.datetime) -> str:
    return run_time.strftime("%Y%m%d_%H%M%S")


def _field(value: Column, kind: str) -> Column:
    """A value as CSV text: quoted only where it must be, empty for null."""
    if kind.startswith("timestamp"):
        whole = F.date_trunc("second", value) == value
        return F.coalesce(F.when(whole, F.date_format(value, "yyyy-MM-dd HH:mm:ss"))
                          .otherwise(F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")), F.lit(""))
    text = F.coalesce(value.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[;"\\r\\n]'), quoted).otherwise(text)


def _ordered_records(report: DataFrame) -> DataFrame:
    """``record``: the header, then a record for each row by case and text, sorted across partitions."""
    kinds = dict(report.dtypes)
    rows = report.select(F.lit(1).alias("part"), F.col("case_id").alias("key"), F.concat_ws(
        ";", *[_field(F.col(name), kinds[name]) for name, _ in REPORT_COLUMNS]).alias("record"))
    header = report.sparkSession.createDataFrame([(0, "", ";".join(label for _, label in REPORT_COLUMNS))],
                                                 "part int, key string, record string")
    return header.unionByName(rows).orderBy("part", "key", "record").select("record")


def csv_records(report: DataFrame) -> DataFrame:
    """``(position, record)``: the header, then a record for each row by case and text, as one CSV file has them.

    The result is checkpointed in this order, so writing it keeps the order across files.
    """
    ensure_checkpointing(report.sparkSession)
    ordered = _ordered_records(report).select(F.monotonically_increasing_id().alias("at"), "record").checkpoint()
    piece = F.shiftright("at", ROW_BITS)
    # One row for each partition, so a single task can add them up.
    before = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ordered.groupBy(piece.alias("piece")).agg(F.count(F.lit(1)).alias("n"))
              .select("piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = F.col("at").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (ordered.withColumn("piece", piece).join(F.broadcast(starts), "piece")
            .select((F.col("first") + within).alias("position"), "record"))


def _log(spark: SparkSession, export_dir: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, SNAPSHOT_LOG).coalesce(1).write.mode("append").parquet(f"{export_dir}/_snapshots")


def write_snapshot(records: DataFrame, export_dir: str, run_time: _dt.datetime) -> str:
    """Write column ``record``, in the order of its rows, as the snapshot of ``run_time``; returns its stamp."""
    name = stamp(run_time)
    records.select("record").write.mode("errorifexists").option("lineSep", "\n").text(f"{export_dir}/snapshot={name}")
    _log(records.sparkSession, export_dir, [(name, "created", run_time)])
    return name


def export_snapshot(report: DataFrame, export_dir: str, run_time: _dt.datetime) -> str:
    """Write one snapshot of the report stamped with ``run_time``; returns its stamp.

    The sorted records go straight to the files, without a stored copy.
    """
    return write_snapshot(_ordered_records(report), export_dir, run_time)


def snapshot_log(spark: SparkSession, export_dir: str) -> DataFrame:
    """What was created and expired so far."""
    return read_if_written(spark, f"{export_dir}/_snapshots", SNAPSHOT_LOG)


def live_snapshots(spark: SparkSession, export_dir: str) -> DataFrame:
    """Snapshots created and not expired."""
    log = snapshot_log(spark, export_dir)
    expired = log.where(F.col("event") == "expired").select("snapshot")
    return log.where(F.col("event") == "created").select("snapshot").distinct().join(expired, "snapshot", "left_anti")


def retain_snapshots(spark: SparkSession, export_dir: str, run_time: _dt.datetime,
                     own: Collection[str] = ()) -> list[str]:
    """Expire every live snapshot not stamped on ``run_time``'s day; returns the expired stamps.

    Using the export's own run time means a run that crosses midnight keeps
    its own snapshot. ``own`` lists the snapshots that the caller itself has
    written; of the expired ones, only their folders are deleted.
    """
    day = run_time.strftime("%Y%m%d")
    stale = [r.snapshot for r in live_snapshots(spark, export_dir)
             .where(F.substring("snapshot", 1, 8) != day).collect()]  # one row per snapshot
    if stale:
        _log(spark, export_dir, [(s, "expired", run_time) for s in stale])
    for name in set(stale) & set(own):
        folder = spark._jvm.org.apache.hadoop.fs.Path(f"{export_dir}/snapshot={name}")
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return stale


def read_snapshot(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    """The rows of a snapshot as text, under their export labels."""
    schema = StructType([StructField(label, StringType()) for _, label in REPORT_COLUMNS])
    rows = spark.read.schema(schema).options(**READ_OPTIONS).csv(f"{export_dir}/snapshot={name}")
    return rows.where(~F.array(*rows.columns).eqNullSafe(F.array(*map(F.lit, rows.columns))))
