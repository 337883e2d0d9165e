"""Report runs: export with retention, and incremental refresh of a stored report."""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from brasa.operators.routing import case_routing_report
from brasa.params import EXCLUDED_SENDERS, WATCHED_AREAS
from brasa.session import fresh_work_dir, read_if_written, use_utc
from brasa.sinks.report_csv import csv_records, export_snapshot, live_snapshots, retain_snapshots, write_snapshot
from brasa.sources.tables import Tables

DEFAULT_RUN_TIMES = (
    _dt.datetime(2025, 12, 14, 0, 0, 5), _dt.datetime(2025, 12, 15, 0, 0, 7),
    _dt.datetime(2025, 12, 15, 13, 10, 0), _dt.datetime(2025, 12, 16, 0, 0, 3),
)


def _report(t: Tables, movements: DataFrame, watched=WATCHED_AREAS, excluded=EXCLUDED_SENDERS,
            ordered: bool = True) -> DataFrame:
    return case_routing_report(movements, t.processo, t.processo_cliente, t.cliente, t.cep, t.municipio,
                               t.municipio_ba, t.area, t.usuario, t.codigo_processo, watched, excluded, ordered)


def report_run(spark: SparkSession, base_dir: str, export_dir: str, run_time: _dt.datetime,
               watched: Sequence[str] = WATCHED_AREAS, excluded: Sequence[str] = EXCLUDED_SENDERS,
               own: Sequence[str] = ()) -> str:
    """One scheduled run: export a snapshot stamped ``run_time``, then apply retention.

    ``own`` lists earlier snapshots of the same process, whose folders are deleted once expired.
    """
    use_utc(spark)
    t = Tables(spark, base_dir)
    name = export_snapshot(_report(t, t.movimento_processo, watched, excluded, ordered=False), export_dir, run_time)
    retain_snapshots(spark, export_dir, run_time, own)
    return name


def snapshot_retention(spark: SparkSession, base_dir: str, export_dir: str | None = None,
                       run_times: Sequence[_dt.datetime] = DEFAULT_RUN_TIMES) -> DataFrame:
    """Snapshots still live after a sequence of runs."""
    export_dir = export_dir or fresh_work_dir(spark, "report")
    own: list[str] = []
    for run_time in run_times:
        own.append(report_run(spark, base_dir, export_dir, run_time, own=own))
    return live_snapshots(spark, export_dir)


def report_csv_export(spark: SparkSession, base_dir: str, export_dir: str | None = None,
                      run_time: _dt.datetime | None = None) -> DataFrame:
    """Write the report as a CSV snapshot and return its records by position, the header first."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    records = csv_records(_report(t, t.movimento_processo, ordered=False))
    write_snapshot(records, export_dir or fresh_work_dir(spark, "report"), run_time or _dt.datetime.now())
    return records


# -- incremental refresh ----------------------------------------------------

# Hand-offs whose cases share a bucket, about. The first run fixes the number of buckets by it.
BUCKET_ROWS = 500_000
STATE_SCHEMA = StructType([StructField("version", LongType()), StructField("max_movimento_id", LongType()),
                           StructField("buckets", LongType())])
BUCKET_SCHEMA = StructType([StructField("bucket", IntegerType()), StructField("version", LongType())])


class StoredReport:
    """A report stored by case bucket, each bucket rewritten only when its cases change.

    Data lives under ``data/v=V/bucket=B``; ``_buckets`` maps each bucket to
    the version holding it and ``_state`` records the highest movement id
    processed per version and the number of buckets, which stays as the first
    run chose it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = 1

    def _read(self, sub: str, schema: StructType) -> DataFrame:
        return read_if_written(self.spark, f"{self.path}/{sub}", schema)

    def state(self) -> tuple[int, int | None]:
        row = self._read("_state", STATE_SCHEMA).orderBy(F.col("version").desc()).first()
        if row is None:
            return 0, None
        self.buckets = row.buckets
        return int(row.version), row.max_movimento_id

    def bucket_of(self, case: str = "case_id"):
        return F.pmod(F.xxhash64(F.col(case)), F.lit(self.buckets)).cast("int")

    def read(self) -> DataFrame:
        self.state()  # the number of buckets; a first run that was cut short may have had more
        known = self._read("_buckets", BUCKET_SCHEMA).where(F.col("bucket") < self.buckets)
        latest = known.groupBy("bucket").agg(F.max("version").alias("version"))
        wanted = [(r.bucket, r.version) for r in latest.collect()]  # at most one row per bucket
        data = self.spark.read.parquet(f"{self.path}/data") if wanted else None
        if data is None:
            return self.spark.createDataFrame([], _report_schema(self.spark))
        folders = [f"{version}/{bucket}" for bucket, version in wanted]
        return data.where(F.concat_ws("/", "v", "bucket").isin(folders)).drop("bucket", "v")

    def write(self, rows: DataFrame, buckets: list[int] | None, max_id: int) -> None:
        # A new number for each attempt: one that was cut short leaves files that nothing refers to.
        version = max(self.state()[0] + 1, time.time_ns() // 1000)
        (rows.withColumn("bucket", self.bucket_of()).repartition("bucket").write.mode("errorifexists")
         .partitionBy("bucket").parquet(f"{self.path}/data/v={version}"))
        touched = list(range(self.buckets)) if buckets is None else buckets
        self.spark.createDataFrame([(b, version) for b in touched], BUCKET_SCHEMA).coalesce(1).write.mode(
            "append").parquet(f"{self.path}/_buckets")
        self.spark.createDataFrame([(version, max_id, self.buckets)], STATE_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.path}/_state")


def _report_schema(spark: SparkSession):
    from brasa.sources.tables import SCHEMAS

    empty = {n: spark.createDataFrame([], s) for n, s in SCHEMAS.items()}
    return case_routing_report(empty["movimento_processo"], empty["processo"], empty["processo_cliente"],
                               empty["cliente"], empty["cep"], empty["municipio"], empty["municipio_ba"],
                               empty["area"], empty["usuario"], empty["codigo_processo"]).schema


def refresh_report(spark: SparkSession, t: Tables, movements: DataFrame, store: StoredReport) -> bool:
    """Bring the stored report up to date with ``movements``; False when nothing was new."""
    _, done = store.state()
    top, rows = movements.agg(F.max("movimento_id"), F.count(F.lit(1))).first()
    if top is None or (done is not None and top <= done):
        return False
    if done is None:
        store.buckets = max(8, rows // BUCKET_ROWS)
        store.write(_report(t, movements, ordered=False), None, int(top))
        return True
    fresh = movements.where(F.col("movimento_id") > done)
    touched = fresh.where(F.col("processo_id").isNotNull()).select("processo_id").distinct()
    touched = touched.withColumn("bucket", store.bucket_of("processo_id")).persist(StorageLevel.MEMORY_AND_DISK)
    buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]  # at most the bucket count
    recomputed = _report(t, movements.join(touched.select("processo_id"), "processo_id", "left_semi"), ordered=False)
    kept = (store.read().withColumn("bucket", store.bucket_of()).where(F.col("bucket").isin(buckets))
            .join(touched.select(F.col("processo_id").alias("case_id")), "case_id", "left_anti").drop("bucket"))
    store.write(kept.unionByName(recomputed), buckets, int(top))
    touched.unpersist()
    return True


def case_report_incremental_refresh(spark: SparkSession, base_dir: str, store_path: str | None = None,
                                    cut: int | None = None) -> DataFrame:
    """Store the report of movements up to ``cut``, refresh it with the rest, return the store."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    mov = t.movimento_processo
    if cut is None:
        cut = int(mov.agg(F.percentile_approx("movimento_id", 0.9, 10_000).alias("c")).first().c)
    store = StoredReport(spark, store_path or fresh_work_dir(spark, "stored-report"))
    refresh_report(spark, t, mov.where(F.col("movimento_id") <= cut), store)
    refresh_report(spark, t, mov, store)
    return store.read()
