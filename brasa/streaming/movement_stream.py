"""Each case's newest live movement, maintained from the hand-off log as a stream.

The log is read as a stream and reduced with a streaming aggregation:
``max`` over (time, movement id, payload) per case. Spark keeps that per-case
state in the checkpoint's state store, so a restart resumes with it; ``max``
ignores repeated rows and out-of-order arrivals. Each micro-batch's updated
cases are appended to a change table; because the values only grow, the
current answer is the ``max`` per case over the changes, and a micro-batch
replayed after a crash changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.operators.movements import is_blank
from brasa.sources.tables import SCHEMAS

STATE_COLUMNS = ["processo_id", "movimento_id", "data_hora", "area_usuario_destino_id", "status_processo_id"]


def _newest(frame: DataFrame) -> DataFrame:
    return frame.groupBy("processo_id").agg(F.max(F.struct(
        F.col("data_hora"), F.col("movimento_id"), F.col("area_usuario_destino_id"),
        F.col("status_processo_id"))).alias("m"))


def _unpack(frame: DataFrame) -> DataFrame:
    return frame.select("processo_id", F.col("m.movimento_id").alias("movimento_id"),
                        F.col("m.data_hora").alias("data_hora"),
                        F.col("m.area_usuario_destino_id").alias("area_usuario_destino_id"),
                        F.col("m.status_processo_id").alias("status_processo_id"))


def live_timed(movements: DataFrame) -> DataFrame:
    """Live movements with a time and a non-blank case id."""
    return movements.where((F.col("excluido") == 0) & F.col("data_hora").isNotNull()
                           & ~is_blank(F.col("processo_id")))


def newest_per_case(movements: DataFrame) -> DataFrame:
    """Batch form: newest live movement with a time per non-blank case (ties: larger id)."""
    return _unpack(_newest(live_timed(movements)))


def read_latest(spark: SparkSession, changes_path: str) -> DataFrame:
    """Current newest movement per case from the change table."""
    changes = spark.read.parquet(changes_path)
    return _unpack(_newest(changes.select("processo_id", "m.*")))


def run_latest_movement_stream(spark: SparkSession, log_dir: str, changes_path: str, checkpoint_dir: str,
                               files_per_trigger: int | None = None) -> DataFrame:
    """Consume every landed log file not yet consumed, then return the current state."""
    reader = spark.readStream.schema(SCHEMAS["movimento_processo"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    updates = _newest(live_timed(reader.parquet(log_dir)))

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(changes_path)

    query = (updates.writeStream.outputMode("update")
             .foreachBatch(append_changes)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_latest(spark, changes_path)
