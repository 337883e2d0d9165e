"""Clients' cases in order of opening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.operators.sequences import ordered_steps

DAY_MICROS = 86_400_000_000


def days_between(earlier: F.Column, later: F.Column) -> F.Column:
    """Full 24-hour periods between two zone-less times."""
    micros = F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))
    return F.floor(micros / F.lit(DAY_MICROS)).cast("bigint")


def client_case_history(bridge: DataFrame, processo: DataFrame) -> DataFrame:
    """Each client's cases numbered by opening time, ties by smaller case id.

    Adds the case before, the days since, and how many earlier ones were of the
    same type. Pairs without a case or opening time are left out. A client with
    a large share of all cases is split over several tasks.
    """
    cases = processo.where(F.col("data_formacao").isNotNull()).select(
        "processo_id", F.col("data_formacao").alias("opened_at"), "tipo_processo_id")
    pairs = bridge.select("cliente_id", "processo_id").distinct().join(cases, "processo_id")
    order = [F.col("opened_at"), F.col("processo_id")]
    steps = (ordered_steps(pairs, "cliente_id", order, ["processo_id", "opened_at"])
             .withColumnRenamed("seq", "place")
             .withColumn("kind", F.concat_ws(":", F.col("cliente_id").cast("string"), F.col("tipo_processo_id").cast("string"))))
    steps = ordered_steps(steps, "kind", order, [])
    return steps.select(
        "cliente_id", "processo_id", F.col("place").cast("bigint").alias("seq"), "opened_at",
        F.col("prev_processo_id").alias("previous_case_id"),
        days_between(F.col("prev_opened_at"), F.col("opened_at")).alias("days_since_previous"),
        F.when(F.col("tipo_processo_id").isNull(), F.lit(0)).otherwise(F.col("seq") - 1).cast("bigint").alias("same_type_before"))
