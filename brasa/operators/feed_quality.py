"""Checks across feed files: due periods, lateness, re-issues and monthly/daily overlap."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.functions.periods import period_end, period_start, publication_name
from brasa.operators.hotspots import KEY, STORED_COLUMNS, first_per_key
from brasa.params import AS_OF, FIRST_YEAR


def period_manifest(spark: SparkSession, as_of: _dt.date = AS_OF, first_year: int = FIRST_YEAR) -> DataFrame:
    """Periods due by ``as_of``: past years, this year's past months, this month's past days."""
    start = F.lit(as_of).cast("date")
    years = F.when(F.lit(as_of.year - 1 >= first_year),
                   F.sequence(F.lit(first_year), F.lit(as_of.year - 1))).otherwise(F.array().cast("array<int>"))
    months = F.when(F.lit(as_of.month > 1), F.sequence(F.lit(1), F.lit(as_of.month - 1))).otherwise(
        F.array().cast("array<int>"))
    days = F.when(F.lit(as_of.day > 1), F.sequence(F.lit(1), F.lit(as_of.day - 1))).otherwise(
        F.array().cast("array<int>"))
    one = spark.range(1).select(start.alias("as_of"), years.alias("ys"), months.alias("ms"), days.alias("ds"))
    annual = one.select(F.lit("anual").alias("grao"), F.explode("ys").alias("n")).select(
        "grao", F.col("n").cast("string").alias("periodo"))
    monthly = one.select("as_of", F.explode("ms").alias("n")).select(
        F.lit("mensal").alias("grao"),
        F.date_format(F.make_date(F.year("as_of"), F.col("n"), F.lit(1)), "yyyyMM").alias("periodo"))
    daily = one.select("as_of", F.explode("ds").alias("n")).select(
        F.lit("diario").alias("grao"),
        F.date_format(F.make_date(F.year("as_of"), F.month("as_of"), F.col("n")), "yyyyMMdd").alias("periodo"))
    periods = annual.unionByName(monthly).unionByName(daily)
    return periods.withColumn("arquivo", publication_name(F.col("grao"), F.col("periodo")))


def pending_periods(spark: SparkSession, arquivos: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Due periods whose exactly named file had not landed before ``as_of``."""
    cutoff = F.lit(_dt.datetime.combine(as_of, _dt.time())).cast("timestamp_ntz")
    landed = arquivos.where(F.col("recebido_em") < cutoff).select("arquivo")
    return period_manifest(spark, as_of).join(landed, "arquivo", "left_anti").select("grao", "periodo", "arquivo")


def late_detections(clean: DataFrame) -> DataFrame:
    """Rows per (file, whole days between detection date and period start); clean has grao, periodo."""
    lag = F.greatest(F.datediff(period_start(F.col("grao"), F.col("periodo")), F.to_date("data")), F.lit(0))
    return clean.groupBy("arquivo", lag.cast("int").alias("lag_days")).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def _firsts_by_line(clean: DataFrame, extra_key: list[str]) -> DataFrame:
    keep = [*STORED_COLUMNS, "arquivo", "linha", *extra_key]
    return first_per_key(clean, [F.col("periodo"), F.col("linha")], keep, key=[*extra_key, *KEY])


def _differs(cols: list[str]) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    return cond


def reissued_file_diff(clean: DataFrame, arquivos: DataFrame) -> DataFrame:
    """Keys removed, added, changed or kept by each re-issued daily file versus the original."""
    reissues = (arquivos.where(F.col("arquivo").rlike(r"^focos_diario_br_\d{8}_v2\.csv$"))
                .select(F.regexp_extract("arquivo", r"(\d{8})", 1).alias("periodo"), F.col("arquivo").alias("_v2")))
    pairs = reissues.withColumn("_orig", F.format_string("focos_diario_br_%s.csv", "periodo"))
    originals = clean.join(F.broadcast(pairs.select(F.col("_orig").alias("arquivo"), F.col("periodo").alias("_p"))),
                           "arquivo").withColumn("_pair", F.col("_p"))
    reissued = clean.join(F.broadcast(pairs.select(F.col("_v2").alias("arquivo"), F.col("periodo").alias("_p"))),
                          "arquivo").withColumn("_pair", F.col("_p"))
    a = first_per_key(originals, [F.col("linha")], [*STORED_COLUMNS], key=["_pair", *KEY]).alias("a")
    b = first_per_key(reissued, [F.col("linha")], [*STORED_COLUMNS], key=["_pair", *KEY]).alias("b")
    cond = (F.col("a._pair") == F.col("b._pair"))
    for k in KEY:
        cond = cond & (F.col(f"a.{k}") == F.col(f"b.{k}"))
    joined = a.join(b, cond, "full_outer")
    change = (F.when(F.col("b.lat").isNull(), F.lit("removed")).when(F.col("a.lat").isNull(), F.lit("added"))
              .when(_differs(["satelite", "pais", "estado", "municipio", "bioma"]), F.lit("changed"))
              .otherwise(F.lit("same")))
    return joined.select(F.coalesce("a._pair", "b._pair").alias("periodo"),
                         *[F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in KEY], change.alias("change"))


def feed_overlap_check(clean: DataFrame) -> DataFrame:
    """Per month, keys of the monthly file and of that month's daily files, shared and disagreeing.

    ``clean`` holds clean rows of exactly named monthly and daily files with grao and periodo.
    """
    month = F.substring("periodo", 1, 6)
    monthly = clean.where(F.col("grao") == "mensal").withColumn("month", month)
    daily = clean.where(F.col("grao") == "diario").withColumn("month", month)
    m = first_per_key(monthly, [F.col("periodo"), F.col("linha")], STORED_COLUMNS, key=["month", *KEY])
    d = first_per_key(daily, [F.col("periodo"), F.col("linha")], STORED_COLUMNS, key=["month", *KEY])
    m_keys = m.groupBy("month").agg(F.count(F.lit(1)).cast("bigint").alias("monthly_keys"))
    d_keys = d.groupBy("month").agg(F.count(F.lit(1)).cast("bigint").alias("daily_keys"))
    both = m.alias("a").join(d.alias("b"), ["month", *KEY])
    shared = both.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("shared_keys"),
        F.count_if(_differs(["satelite", "municipio", "bioma"])).cast("bigint").alias("disagreeing"))
    return (m_keys.join(d_keys, "month").join(shared, "month", "left")
            .fillna(0, ["shared_keys", "disagreeing"])
            .select("month", "monthly_keys", "daily_keys", "shared_keys", "disagreeing"))


def feed_file_latency(arquivos: DataFrame) -> DataFrame:
    """Hours between the end of each landed file's period and its landing.

    Negative hours mean the file landed before its period ended; re-issues
    are marked so they can be told apart from first publications.
    """
    end = period_end(F.col("grao"), F.col("periodo")).cast("timestamp_ntz")
    hours = (F.unix_micros(F.col("recebido_em").cast("timestamp")) - F.unix_micros(end.cast("timestamp"))) / F.lit(3.6e9)
    return arquivos.select(
        "arquivo", "grao", "periodo", end.alias("period_end"), "recebido_em", hours.alias("hours_late"),
        (F.col("arquivo") != publication_name(F.col("grao"), F.col("periodo"))).alias("reissue"))
