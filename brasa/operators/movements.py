"""The case hand-off log: de-duplication, liveness and whole-log profiles.

A movement hands a case from a sending area/user to a receiving area/user.
Every profile here is a plain aggregation, so partial (map-side) aggregation
keeps a case holding a large share of the log from landing in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def dedupe_movements(movements: DataFrame) -> DataFrame:
    """One row per movimento_id; rows sharing an id are verbatim copies.

    Because copies are identical, filtering before de-duplicating gives the
    same rows and shuffles less; aggregations made only of min/max or
    distinct counts skip de-duplication altogether.
    """
    return movements.dropDuplicates(["movimento_id"])


def is_blank(col: Column) -> Column:
    """A case id that is null or empty after removing trailing spaces."""
    return col.isNull() | (F.rtrim(col) == "")


def live(movements: DataFrame) -> DataFrame:
    """Movements not soft-deleted; a null delete flag counts as deleted."""
    return movements.where(F.col("excluido") == 0)


def current(movements: DataFrame) -> DataFrame:
    """Live movements flagged as the current position of their case."""
    return live(movements).where(F.col("fim_da_fila") == 1)


def status_names(codes: DataFrame) -> DataFrame:
    """Status code -> name, from the combined code table."""
    return (codes.where(F.col("tabela") == "status_processo")
            .select(F.col("codigo").alias("status_processo_id"), F.col("nome").alias("status_name"))
            .dropDuplicates(["status_processo_id"]))


def code_names(codes: DataFrame, table: str, key: str, name: str) -> DataFrame:
    """One of the four code lists of the combined code table, as (key, name)."""
    return (codes.where(F.col("tabela") == table)
            .select(F.col("codigo").alias(key), F.col("nome").alias(name))
            .dropDuplicates([key]))


def movement_log_audit(movements: DataFrame, processo: DataFrame, area: DataFrame,
                       usuario: DataFrame, codes: DataFrame) -> DataFrame:
    """Counts of the log's quality problems, one row per metric."""
    whole = movements.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("movimento_id").alias("movements"))
    whole = whole.withColumn("repeated_rows", F.col("rows") - F.col("movements"))
    mov = dedupe_movements(movements)
    areas = area.select(F.col("area_id").alias("_area")).distinct()
    users = usuario.select(F.col("usuario_id").alias("_user")).distinct()
    statuses = status_names(codes).select(F.col("status_processo_id").alias("_status"))
    cases = processo.select(F.col("processo_id").alias("_case")).distinct()

    flagged = (
        mov.join(areas.withColumnRenamed("_area", "_from"), F.col("area_usuario_inicio_id") == F.col("_from"), "left")
        .join(areas.withColumnRenamed("_area", "_to"), F.col("area_usuario_destino_id") == F.col("_to"), "left")
        .join(users.withColumnRenamed("_user", "_sender"), F.col("usuario_inicio_id") == F.col("_sender"), "left")
        .join(users.withColumnRenamed("_user", "_owner"), F.col("usuario_destino_id") == F.col("_owner"), "left")
        .join(statuses, F.col("status_processo_id") == F.col("_status"), "left")
    )
    blank = is_blank(F.col("processo_id"))
    per_movement = flagged.agg(
        F.count_if(blank).alias("blank_case_ids"),
        F.count_if(F.col("data_hora").isNull()).alias("null_times"),
        F.count_if(F.col("area_usuario_destino_id").isNull()).alias("null_destinations"),
        F.count_if((F.col("area_usuario_inicio_id").isNotNull() & F.col("_from").isNull())
                   | (F.col("area_usuario_destino_id").isNotNull() & F.col("_to").isNull())).alias("unknown_areas"),
        F.count_if((F.col("usuario_inicio_id").isNotNull() & F.col("_sender").isNull())
                   | (F.col("usuario_destino_id").isNotNull() & F.col("_owner").isNull())).alias("unknown_users"),
        F.count_if(F.col("_status").isNull()).alias("unknown_statuses"),
    )
    # Counted before the join with the cases, which then sees one row a case however busy it is.
    per_case = (
        mov.where(~blank).groupBy("processo_id")
        .agg(F.count(F.lit(1)).alias("moves"), F.count_if((F.col("fim_da_fila") == 1) & (F.col("excluido") == 0)).alias("n"))
        .join(cases, F.col("processo_id") == F.col("_case"), "left")
        .agg(F.coalesce(F.sum(F.when(F.col("_case").isNull(), F.col("moves"))), F.lit(0)).alias("orphan_movements"),
             F.count_if(F.col("n") == 0).alias("cases_without_current"),
             F.count_if(F.col("n") >= 2).alias("cases_with_several_current"))
    )
    parts = [
        (whole, ["rows", "movements", "repeated_rows"]),
        (per_movement, ["blank_case_ids", "null_times", "null_destinations", "unknown_areas",
                        "unknown_users", "unknown_statuses"]),
        (per_case, ["orphan_movements", "cases_without_current", "cases_with_several_current"]),
    ]
    out = None
    for frame, names in parts:
        stacked = frame.select(F.stack(F.lit(len(names)), *[x for m in names for x in (F.lit(m), F.col(m).cast("bigint"))])
                               .alias("metric", "value"))
        out = stacked if out is None else out.unionByName(stacked)
    return out


def case_current_flag_anomalies(movements: DataFrame) -> DataFrame:
    """Non-blank cases whose count of live current movements is not one."""
    mov = dedupe_movements(movements).where(~is_blank(F.col("processo_id")))
    per_case = mov.groupBy("processo_id").agg(
        F.count_if((F.col("fim_da_fila") == 1) & (F.col("excluido") == 0)).cast("bigint").alias("current_rows"),
        F.max("data_hora").alias("last_at"),
    )
    return per_case.where(F.col("current_rows") != 1)


def area_handoff_matrix(movements: DataFrame) -> DataFrame:
    """Live hand-offs and distinct cases per (sending area, receiving area)."""
    mov = dedupe_movements(live(movements)).select(
        F.col("area_usuario_inicio_id").alias("from_area"),
        F.col("area_usuario_destino_id").alias("to_area"), "processo_id")
    # Count per (pair, case) first: the distinct count then needs no per-group set.
    per_case = mov.groupBy("from_area", "to_area", "processo_id").agg(F.count(F.lit(1)).alias("n"))
    return per_case.groupBy("from_area", "to_area").agg(
        F.sum("n").cast("bigint").alias("handoffs"),
        F.count("processo_id").cast("bigint").alias("cases"),
    )


def area_backlog_current(movements: DataFrame, area: DataFrame) -> DataFrame:
    """Cases currently sitting in each receiving area and the oldest wait."""
    # Distinct cases and min/max only: repeated copies change nothing.
    cur = current(movements).select(
        F.col("area_usuario_destino_id").alias("area_id"), "processo_id", "data_hora")
    per_case = cur.groupBy("area_id", "processo_id").agg(F.min("data_hora").alias("t"))
    per_area = per_case.groupBy("area_id").agg(
        F.count("processo_id").cast("bigint").alias("cases"), F.min("t").alias("oldest_at"))
    names = area.select("area_id", "sigla").dropDuplicates(["area_id"])
    return per_area.join(names, "area_id", "left").select("area_id", "sigla", "cases", "oldest_at")


def user_workload_current(movements: DataFrame, usuario: DataFrame) -> DataFrame:
    """Cases currently assigned to each receiving user and the latest assignment."""
    cur = current(movements).select(
        F.col("usuario_destino_id").alias("usuario_id"), "processo_id", "data_hora")
    per_case = cur.groupBy("usuario_id", "processo_id").agg(F.max("data_hora").alias("t"))
    per_user = per_case.groupBy("usuario_id").agg(
        F.count("processo_id").cast("bigint").alias("cases"), F.max("t").alias("latest_at"))
    names = usuario.select("usuario_id", "nome").dropDuplicates(["usuario_id"])
    return per_user.join(names, "usuario_id", "left").select("usuario_id", "nome", "cases", "latest_at")


def area_daily_flow(movements: DataFrame) -> DataFrame:
    """Live hand-offs into and out of each area per day."""
    mov = dedupe_movements(live(movements).where(F.col("data_hora").isNotNull()))
    day = F.to_date("data_hora")
    sides = mov.select(
        day.alias("day"),
        F.explode(F.array(
            F.struct(F.col("area_usuario_destino_id").alias("area_id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            F.struct(F.col("area_usuario_inicio_id").alias("area_id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        )).alias("s"),
    ).select("day", "s.*").where(F.col("area_id").isNotNull())
    return sides.groupBy("area_id", "day").agg(
        F.sum("i").cast("bigint").alias("inbound"), F.sum("o").cast("bigint").alias("outbound")
    ).select("area_id", "day", "inbound", "outbound")


def exact_distinct_where_small(df: DataFrame, keys: list[str], value: str, estimate: DataFrame,
                               estimate_col: str, below: float) -> DataFrame:
    """Replace estimates below ``below`` by exact distinct counts.

    Only the groups with small estimates are re-counted, through a (key, value)
    de-duplication that spreads every group over many tasks.
    """
    def same_group(left: DataFrame, right: DataFrame) -> Column:  # null is a group of its own
        return reduce(Column.__and__, [left[k].eqNullSafe(right[f"_{k}"]) for k in keys])

    named = [F.col(k).alias(f"_{k}") for k in keys]
    small = estimate.where(F.col(estimate_col) < below).select(*named)
    exact = (df.join(small, same_group(df, small), "left_semi").select(*keys, value).where(F.col(value).isNotNull())
             .distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("_exact")).select(*named, "_exact"))
    return (estimate.join(exact, same_group(estimate, exact), "left")
            .withColumn(estimate_col, F.coalesce(F.col("_exact").cast("double"), F.col(estimate_col).cast("double")))
            .select(*estimate.columns))


def area_monthly_distinct_cases_approx(movements: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct cases and exact hand-offs per receiving area and month."""
    mov = (dedupe_movements(live(movements)
           .where(F.col("data_hora").isNotNull() & F.col("area_usuario_destino_id").isNotNull()))
           .select(F.col("area_usuario_destino_id").alias("area_id"),
                   F.trunc(F.to_date("data_hora"), "month").alias("month"), "processo_id"))
    est = mov.groupBy("area_id", "month").agg(
        F.approx_count_distinct("processo_id", rsd).cast("double").alias("approx_cases"),
        F.count(F.lit(1)).cast("bigint").alias("handoffs"))
    # Sketches are loose for tiny groups; count those exactly instead.
    return exact_distinct_where_small(mov, ["area_id", "month"], "processo_id", est, "approx_cases", 200) \
        .select("area_id", "month", "approx_cases", "handoffs")
