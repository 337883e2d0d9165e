"""Stream jobs: each reads the source tables of a folder as streams and returns a result.

Tables and stream state go to ``table_path``, or to a new folder under the
session's shared folder. Given the same path again, a job goes on from there.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from brasa.params import AS_OF, STATE
from brasa.session import fresh_work_dir, use_utc
from brasa.streaming import hotspot_stream as H
from brasa.streaming.movement_stream import run_latest_movement_stream


def hotspots_stream_ingest(spark: SparkSession, base_dir: str, table_path: str | None = None,
                           as_of: _dt.date = AS_OF, state: str = STATE) -> DataFrame:
    """The stored table after the yearly archives and all monthly and daily files."""
    return H.ingest_feed(spark, base_dir, table_path or fresh_work_dir(spark, "stream"), as_of, state).read()


def hotspot_stream_file_ledger(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Which files the stream processed, in what order and with what outcome."""
    return H.file_ledger(H.ingest_feed(spark, base_dir, table_path or fresh_work_dir(spark, "stream")))


def hotspot_stream_daily_counts(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Rows the stream inserted per detection day and municipality."""
    return H.daily_counts(H.ingest_feed(spark, base_dir, table_path or fresh_work_dir(spark, "stream")))


def hotspot_load_audit(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """What became of each accepted file's lines."""
    files = H.ingest_feed(spark, base_dir, table_path or fresh_work_dir(spark, "stream")).files()
    return files.where("status = 'accepted'").drop("seq", "status").select(
        "arquivo", "rows_read", "filtered", "invalid", "quarantined", "duplicate", "inserted", "no_state_rows")


def surrogate_ids(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """The id of every stored detection."""
    return hotspots_stream_ingest(spark, base_dir, table_path).select("lat", "lon", "data", "id")


def movement_stream_latest(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Newest live movement of each case, from the hand-off log read as a stream."""
    use_utc(spark)
    root = table_path or fresh_work_dir(spark, "movement-stream")
    return run_latest_movement_stream(spark, f"{base_dir}/movimento_processo.parquet*", f"{root}/changes",
                                      f"{root}/_checkpoint")
