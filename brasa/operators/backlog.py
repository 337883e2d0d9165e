"""How many cases each area held at the end of every month, rebuilt from the hand-off log.

A case stays where its latest hand-off put it until the next one. Its stays are
therefore intervals of months. Counting a stay in every month it covers would
make a row per case and month; instead each interval is cut into blocks of 1,
2, 4, ... months, aligned so that every area has few different blocks. Cases
are counted by block, and only those counts are spread over the months.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brasa.operators.movements import is_blank, live


def month_blocks(start: Column, end: Column, months: int) -> Column:
    """Aligned blocks ``(size, number)`` that cover the months from ``start`` to before ``end``.

    Months count from 0 to ``months``. Sizes are powers of two, and a block
    begins at its number times its size. An interval needs at most two of each.
    """
    blocks = []
    for level in range(months.bit_length()):
        size = 1 << level
        low, high = F.ceil(start / size).cast("int"), F.floor(end / size).cast("int")
        for number, odd in ((low, low % 2 == 1), (high - 1, high % 2 == 1)):
            blocks.append(F.when((low < high) & odd, F.struct(F.lit(size).alias("size"), number.alias("number"))))
    return F.array_compact(F.array(*blocks))


def month_end_backlog(movements: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Cases per area at the end of each month from ``first`` to ``last``.

    ``arrived`` counts those whose placing hand-off falls in the month,
    ``oldest_at`` is the earliest placing hand-off. Cases placed before the
    first month count from then on. A null area is a group of its own.
    """
    months = (last.year - first.year) * 12 + last.month - first.month + 1
    month = (F.year("data_hora") - first.year) * 12 + F.month("data_hora") - first.month
    kept = live(movements).where(F.col("data_hora").isNotNull() & ~is_blank(F.col("processo_id")))
    # The last hand-off of a case in a month decides; max() ignores repeated rows. Then a case has few rows.
    placed = (kept.withColumn("month", F.greatest(month, F.lit(-1))).where(F.col("month") < months)
              .groupBy("processo_id", "month")
              .agg(F.max(F.struct("data_hora", "movimento_id", "area_usuario_destino_id")).alias("m")))
    after = F.lead("month").over(Window.partitionBy("processo_id").orderBy("month"))
    stays = placed.select(
        F.col("m.area_usuario_destino_id").alias("area_id"), F.col("m.data_hora").alias("at"), "month",
        F.greatest("month", F.lit(0)).alias("start"), F.coalesce(after, F.lit(months)).alias("end"))
    covered = stays.select("area_id", "at", F.explode(month_blocks(F.col("start"), F.col("end"), months)).alias("b"),
                           F.lit(1).alias("cases"), F.lit(0).alias("arrived"))
    arrivals = stays.where("month >= 0").select(
        "area_id", F.lit(None).cast("timestamp_ntz").alias("at"),
        F.struct(F.lit(1).alias("size"), F.col("month").alias("number")).alias("b"),
        F.lit(0).alias("cases"), F.lit(1).alias("arrived"))
    blocks = covered.unionByName(arrivals).groupBy("area_id", "b").agg(
        F.sum("cases").alias("cases"), F.sum("arrived").alias("arrived"), F.min("at").alias("at"))
    size = F.col("b.size")
    spread = F.sequence(F.col("b.number") * size, (F.col("b.number") + 1) * size - 1)
    return (blocks.withColumn("n", F.explode(spread)).groupBy("n", "area_id")
            .agg(F.sum("cases").alias("cases"), F.sum("arrived").alias("arrived"), F.min("at").alias("oldest_at"))
            .select(F.add_months(F.lit(first), F.col("n")).alias("month"), "area_id", "cases", "arrived", "oldest_at"))
