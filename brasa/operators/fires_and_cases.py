"""Fire detections beside the casework of the same municipality.

The feed writes municipality names in capitals and the case system does not.
Names match ignoring letter case and leading or trailing spaces; accents and
inner spaces count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brasa.operators.clients import days_between
from brasa.operators.routing import case_municipality


def folded_name(name: Column) -> Column:
    """A municipality name in capitals without outer spaces; null if it is blank."""
    return F.nullif(F.upper(F.trim(name)), F.lit(""))


def located_cases(processo: DataFrame, municipio_ba: DataFrame, municipio: DataFrame) -> DataFrame:
    """``(municipality, processo_id, data_formacao)`` of cases with an opening time and a named municipality."""
    located = processo.where(F.col("municipio_id").isNotNull() & F.col("data_formacao").isNotNull())
    named = case_municipality(located, municipio_ba, municipio, ["data_formacao"])
    return (named.select(folded_name(F.col("case_municipality")).alias("municipality"), "processo_id", "data_formacao")
            .where(F.col("municipality").isNotNull()))


def fires_and_cases(detections: DataFrame, cases: DataFrame) -> DataFrame:
    """Detections and newly opened ``cases`` per municipality and month; 0 where one side has none."""
    def monthly(rows: DataFrame, name: Column, at: str, counted: str, other: str) -> DataFrame:
        month = F.trunc(F.to_date(at), "month")
        return (rows.groupBy(name.alias("municipality"), month.alias("month")).agg(F.count(F.lit(1)).alias(counted))
                .withColumn(other, F.lit(0).cast("bigint")).where(F.col("municipality").isNotNull()))

    fires = monthly(detections, folded_name(F.col("municipio")), "data", "detections", "cases")
    opened = monthly(cases, F.col("municipality"), "data_formacao", "cases", "detections")
    return fires.unionByName(opened).groupBy("municipality", "month").agg(
        F.sum("detections").alias("detections"), F.sum("cases").alias("cases"))


def next_case_after(events: DataFrame, detections: DataFrame, cases: DataFrame) -> DataFrame:
    """For each fire event, the first case opened in its municipality at or after its first detection.

    Events and cases are put in one order for each municipality and day, which
    finds a case later on the same day. The first cases of the days, at most one
    row a day, give the one after it. So a busy municipality is split by day,
    and no event is paired with more than one case.
    """
    first = detections.select(F.col("lat").alias("rep_lat"), F.col("lon").alias("rep_lon"), F.col("data").alias("rep_data"),
                              folded_name(F.col("municipio")).alias("municipality"))
    key = ["rep_lat", "rep_lon", "rep_data"]
    placed = events.select(*key, "members").join(first, key, "left")
    case = F.struct(F.col("data_formacao").alias("at"), F.col("processo_id").alias("id"))
    rows = (placed.withColumn("at", F.col("rep_data")).withColumn("case", F.lit(None).cast("struct<at:timestamp_ntz,id:string>"))
            .unionByName(cases.select("municipality", F.col("data_formacao").alias("at"), case.alias("case")),
                         allowMissingColumns=True).withColumn("day", F.to_date("at")))
    named = rows.where(F.col("municipality").isNotNull())
    # From late to early; rows of the same time see each other.
    same_day = named.withColumn("soon", F.min("case").over(Window.partitionBy("municipality", "day").orderBy(F.desc("at"))))
    later = Window.partitionBy("municipality").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (named.groupBy("municipality", "day").agg(F.min("case").alias("opening"))
            .select("municipality", "day", F.min("opening").over(later).alias("late")))
    found = (same_day.where(F.col("members").isNotNull()).join(days, ["municipality", "day"])
             .withColumn("next", F.coalesce("soon", "late")))
    unnamed = rows.where(F.col("municipality").isNull() & F.col("members").isNotNull())
    return (found.unionByName(unnamed, allowMissingColumns=True)
            .select(*key, "municipality", "members", F.col("next.id").alias("next_case_id"),
                    F.col("next.at").alias("next_case_at"), days_between(F.col("rep_data"), F.col("next.at")).alias("days_until")))
