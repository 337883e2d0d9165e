"""Ordered per-case sequences without sorting a whole case in one task.

``ordered_steps`` numbers the rows of each group in a given order and attaches
the previous row's values. A plain window partitioned by the group would put
a group holding a third of the data into a single task; here the rows are
range-partitioned on (group, order) instead, so sampling splits a large group
into consecutive chunks on several tasks. Each chunk is numbered by a window
on (group, chunk); a small table of per-chunk counts and last rows then gives
every chunk its offset and predecessor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brasa.operators.movements import is_blank, live
from brasa.params import WATCHED_AREAS
from brasa.session import ensure_checkpointing


def ordered_steps(df: DataFrame, group: str, order: Sequence[Column], carry: Sequence[str],
                  partitions: int | None = None, copies_of: str | None = None) -> DataFrame:
    """Add ``seq`` (1-based per group in ``order``) and ``prev_<c>`` for each carried column.

    ``order`` must be total within a group (end it with a unique column).
    With ``copies_of`` naming that column, verbatim repeated rows are dropped
    on the way: they share every sort key, so they sit next to each other in
    one chunk and no separate de-duplication shuffle is needed.
    """
    ranged = df.repartitionByRange(partitions, group, *order) if partitions else df.repartitionByRange(group, *order)
    # Non-null grouping keys, so that one hash partitioning serves windows, chunk table and join.
    keys = ["_gk", "_gnull", "_chunk"]
    chunked = (ranged.withColumn("_gk", F.coalesce(F.col(group).cast("string"), F.lit("")))
               .withColumn("_gnull", F.col(group).isNull())
               .withColumn("_chunk", F.spark_partition_id()))
    within = Window.partitionBy(*keys).orderBy(*order)
    if copies_of:
        repeat = F.coalesce(F.lag(copies_of).over(within) == F.col(copies_of), F.lit(False))
        chunked = chunked.withColumn("_repeat", repeat).where(~F.col("_repeat")).drop("_repeat")
    steps = chunked.withColumn("_rn", F.row_number().over(within))
    for c in carry:
        steps = steps.withColumn(f"prev_{c}", F.lag(c).over(within))
    # Both the chunk table and the final join read these rows: a reliable
    # checkpoint computes them once, fixes the chunk assignment for both, keeps
    # their partitioning and cuts the lineage.
    ensure_checkpointing(df.sparkSession)
    steps = steps.checkpoint()

    last = F.max_by(F.struct(*[F.col(c).alias(c) for c in carry]), F.col("_rn"))
    stats = steps.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), last.alias("_last"))
    by_chunk = Window.partitionBy("_gk", "_gnull").orderBy("_chunk")
    stats = (stats.withColumn("_offset", F.coalesce(F.sum("_n").over(
                 by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("_before", F.lag("_last").over(by_chunk))
             .select(*keys, "_offset", "_before"))

    out = steps.join(stats, keys).withColumn("seq", (F.col("_rn") + F.col("_offset")).cast("int"))
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_rn") == 1, F.col(f"_before.{c}")).otherwise(F.col(f"prev_{c}")))
    return out.drop(*keys, "_rn", "_offset", "_before")


def _history_order() -> list[Column]:
    return [F.col("data_hora").asc_nulls_last(), F.col("movimento_id").asc()]


def live_history(movements: DataFrame) -> DataFrame:
    """Live movements numbered per case in time order (nulls last), with predecessors."""
    return ordered_steps(live(movements), "processo_id", _history_order(),
                         ["area_usuario_destino_id", "data_hora", "status_processo_id"], copies_of="movimento_id")


def _seconds_between(later: Column, earlier: Column) -> Column:
    micros = F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def case_movement_history(movements: DataFrame) -> DataFrame:
    """Sequence number, previous receiving area and gap in seconds per live movement."""
    hist = live_history(movements)
    return hist.select("movimento_id", "processo_id", "seq", "data_hora",
                       F.col("prev_area_usuario_destino_id").alias("prev_destination"),
                       _seconds_between(F.col("data_hora"), F.col("prev_data_hora")).alias("gap_seconds"))


def dwell_rows(movements: DataFrame) -> DataFrame:
    """One row per live movement followed by another with both times known: its area and hours."""
    hist = live_history(movements)
    hours = (F.unix_micros(F.col("data_hora").cast("timestamp"))
             - F.unix_micros(F.col("prev_data_hora").cast("timestamp"))) / F.lit(3.6e9)
    return (hist.where((F.col("seq") > 1) & F.col("data_hora").isNotNull() & F.col("prev_data_hora").isNotNull())
            .select(F.col("prev_area_usuario_destino_id").alias("area_id"), hours.alias("hours")))


def area_dwell_time(movements: DataFrame) -> DataFrame:
    """Hand-offs, mean and max hours spent in each receiving area before the next hand-off."""
    return dwell_rows(movements).groupBy("area_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("handoffs"), F.avg("hours").alias("mean_hours"),
        F.max("hours").alias("max_hours"))


def area_dwell_quantiles_approx(movements: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of dwell hours per receiving area."""
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return (dwell_rows(movements).groupBy("area_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("handoffs"), q.alias("_q"))
            .select("area_id", "handoffs", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90")))


def case_status_transitions(movements: DataFrame) -> DataFrame:
    """How often each status follows another within cases' live sequences."""
    hist = live_history(movements).where(F.col("seq") > 1).select(
        F.col("prev_status_processo_id").alias("from_status"), F.col("status_processo_id").alias("to_status"),
        "processo_id")
    per_case = hist.groupBy("from_status", "to_status", "processo_id").agg(F.count(F.lit(1)).alias("n"))
    return per_case.groupBy("from_status", "to_status").agg(
        F.sum("n").cast("bigint").alias("transitions"), F.count("processo_id").cast("bigint").alias("cases"))


def case_path_variants(movements: DataFrame) -> DataFrame:
    """Distinct routes of receiving areas (consecutive repeats collapsed) and their case counts.

    A route is identified by an order-sensitive fingerprint summed over its
    steps, so cases are grouped without building per-case lists; only one
    representative case per distinct route has its route assembled.
    """
    mov = live(movements).where(~is_blank(F.col("processo_id")))
    hist = ordered_steps(mov, "processo_id", _history_order(), ["area_usuario_destino_id"], copies_of="movimento_id")
    same = F.col("area_usuario_destino_id").eqNullSafe(F.col("prev_area_usuario_destino_id"))
    kept = hist.where((F.col("seq") == 1) | ~same).select("processo_id", "movimento_id", "data_hora",
                                                         "area_usuario_destino_id")
    steps = ordered_steps(kept, "processo_id", _history_order(), [])
    code = F.coalesce(F.col("area_usuario_destino_id"), F.lit("\u0000"))
    fp = steps.groupBy("processo_id").agg(
        F.sum(F.xxhash64(F.col("seq"), code).cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.hash(code, F.col("seq")).cast("decimal(38,0)")).alias("_h2"),
        F.max("seq").alias("steps"))
    variants = fp.groupBy("_h1", "_h2", "steps").agg(F.count(F.lit(1)).cast("bigint").alias("cases"),
                                                     F.min("processo_id").alias("_rep"))
    reps = variants.select(F.col("_rep").alias("processo_id"), "cases", "steps")
    rep_steps = steps.join(reps.select("processo_id"), "processo_id", "left_semi")
    paths = rep_steps.groupBy("processo_id").agg(
        F.sort_array(F.collect_list(F.struct("seq", "area_usuario_destino_id"))).alias("_p"))
    return (paths.join(reps, "processo_id")
            .select(F.transform("_p", lambda s: s["area_usuario_destino_id"]).alias("path"), "cases",
                    F.col("steps").cast("int").alias("steps")))


def case_watched_reentries(movements: DataFrame, watched: Sequence[str] = WATCHED_AREAS) -> DataFrame:
    """Cases that entered the watched areas at least twice, leaving in between."""
    w = list(watched)
    mov = movements.where(F.col("data_hora").isNotNull() & ~is_blank(F.col("processo_id")))
    hist = ordered_steps(mov, "processo_id", [F.col("data_hora").asc(), F.col("movimento_id").asc()],
                         ["area_usuario_destino_id"], copies_of="movimento_id")
    prev_in = F.coalesce(F.col("prev_area_usuario_destino_id").isin(w), F.lit(False))
    entry = F.col("area_usuario_destino_id").isin(w) & ~prev_in
    entries = hist.where(entry).groupBy("processo_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"), F.min("data_hora").alias("first_entry_at"),
        F.max("data_hora").alias("last_entry_at"))
    return entries.where(F.col("entries") >= 2)
