"""Hotspot rows: typing, validity, quarantine and first-row-wins de-duplication.

All steps are narrow column expressions except the de-duplication, which is a
single aggregation per key whose ``min`` over (load order, payload) is computed
partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasa.functions.geo import ewkt, point, point_from_ewkt
from brasa.params import STATE, TIME_FORMAT

KEY = ["lat", "lon", "data"]
TEXT_COLUMNS = ["satelite", "pais", "estado", "municipio", "bioma"]
STORED_COLUMNS = ["lat", "lon", "data", "satelite", "pais", "estado", "municipio", "bioma", "geom"]

# Stored column widths in characters, checked in this order.
TEXT_LIMITS: list[tuple[str, int]] = [("satelite", 30), ("pais", 50), ("estado", 50), ("municipio", 100), ("bioma", 50)]

# Coordinates are stored as decimal(10,6): magnitudes must stay below 10^4.
COORD_LIMIT = 10_000

# Text is parsed exactly into a wide decimal before rounding to 6 places.
_WIDE = "decimal(38,20)"


def typed_rows(parsed: DataFrame, state: str = STATE, time_format: str = TIME_FORMAT) -> DataFrame:
    """State rows of well-formed lines, with typed columns and validity/quarantine flags.

    Adds ``_valid`` (lat, lon and time all parse) and ``reason`` (first stored
    column whose value does not fit, null when the row fits).
    """
    rows = parsed.where(F.col("_fields_ok")) if "_fields_ok" in parsed.columns else parsed
    return flag_rows(rows, state, time_format).where(F.col("_in_state"))


def flag_rows(rows: DataFrame, state: str = STATE, time_format: str = TIME_FORMAT) -> DataFrame:
    """Typed columns and flags for every parsed line, in the state or not."""
    rows = rows.withColumn("_in_state", F.col("estado").eqNullSafe(F.lit(state)))
    lat_exact = F.col("lat_text").try_cast(_WIDE)
    lon_exact = F.col("lon_text").try_cast(_WIDE)
    rows = (rows
            .withColumn("_lat_exact", lat_exact)
            .withColumn("_lon_exact", lon_exact)
            .withColumn("data", F.try_to_timestamp(F.col("data_text"), F.lit(time_format)).cast("timestamp_ntz"))
            .withColumn("_lat6", F.round(F.col("_lat_exact"), 6))
            .withColumn("_lon6", F.round(F.col("_lon_exact"), 6)))
    # A number too long for the exact type is still a number, beyond the stored range.
    size = {side: F.coalesce(F.abs(F.col(f"_{side}6")).cast("double"), F.abs(F.col(f"{side}_text").try_cast("double")))
            for side in ("lat", "lon")}
    numbers = [F.col(f"_{side}_exact").isNotNull() | F.coalesce(
        (size[side] >= COORD_LIMIT) & (size[side] < float("inf")), F.lit(False)) for side in ("lat", "lon")]
    valid = F.col("_in_state") & numbers[0] & numbers[1] & F.col("data").isNotNull()
    if "_fields_ok" in rows.columns:  # a line with too few or too many fields gives no row
        valid = valid & F.col("_fields_ok")
    reason = F.when(size["lat"] >= COORD_LIMIT, F.lit("lat")).when(size["lon"] >= COORD_LIMIT, F.lit("lon"))
    for name, width in TEXT_LIMITS:
        reason = reason.when(F.char_length(F.col(name)) > width, F.lit(name))
    return (rows.withColumn("_valid", valid)
            .withColumn("reason", F.when(valid, reason))
            .withColumn("lat", F.when(valid & F.col("reason").isNull(), F.col("_lat6").cast("decimal(10,6)")))
            .withColumn("lon", F.when(valid & F.col("reason").isNull(), F.col("_lon6").cast("decimal(10,6)")))
            .withColumn("geom", point(F.col("lon_text").try_cast("double"), F.col("lat_text").try_cast("double"))))


def clean_rows(typed: DataFrame) -> DataFrame:
    """Valid rows that fit the stored schema."""
    return typed.where(F.col("_valid") & F.col("reason").isNull())


def quarantine_rows(typed: DataFrame) -> DataFrame:
    """Valid rows that break the stored schema, with the first failing column."""
    return typed.where(F.col("_valid") & F.col("reason").isNotNull())


def hotspot_rows_clean(parsed: DataFrame, state: str = STATE, time_format: str = TIME_FORMAT) -> DataFrame:
    """Typed, valid, schema-fitting rows of one state, with a point geometry."""
    return clean_rows(typed_rows(parsed, state, time_format)).select("arquivo", "linha", *STORED_COLUMNS)


def hotspot_quarantine(parsed: DataFrame, state: str = STATE, time_format: str = TIME_FORMAT) -> DataFrame:
    """State rows that are valid but do not fit the stored schema."""
    return quarantine_rows(typed_rows(parsed, state, time_format)).select("arquivo", "linha", "reason")


def point_ewkt(typed_clean: DataFrame) -> DataFrame:
    """EWKT text of each clean row's unrounded point, longitude first."""
    text = ewkt(F.col("geom.x"), F.col("geom.y"), F.col("_lon_exact"), F.col("_lat_exact"))
    return typed_clean.select("arquivo", "linha", text.alias("ewkt"))


def points_from_ewkt(texts: DataFrame) -> DataFrame:
    """Point structs read back from EWKT text."""
    return texts.select("arquivo", "linha", point_from_ewkt(F.col("ewkt")).alias("geom"))


def first_per_key(rows: DataFrame, order: list[Column], keep: list[str], key: list[str] = KEY) -> DataFrame:
    """The first row per key by ``order`` (lexicographic), keeping ``keep`` columns.

    One aggregation with ``min`` over a struct led by the order columns; the
    order must be unique per row for the result to be deterministic.
    """
    payload = [F.col(c).alias(c) for c in keep if c not in key]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *payload)
    firsts = rows.groupBy(*key).agg(F.min(packed).alias("_first"))
    return firsts.select(*key, *[F.col(f"_first.{c}").alias(c) for c in keep if c not in key])


def hotspot_duplicate_key_conflicts(clean: DataFrame) -> DataFrame:
    """Keys claimed by several clean rows, with distinct detail counts.

    Spark rewrites the distinct counts into an expand plus a two-level
    aggregation on (key, value), so no per-key value set is built.
    """
    per_key = clean.groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("satelite").cast("bigint").alias("distinct_satellites"),
        F.count_distinct("bioma").cast("bigint").alias("distinct_biomes"),
        F.count_distinct("municipio").cast("bigint").alias("distinct_municipios"))
    conflicting = (F.col("distinct_satellites") > 1) | (F.col("distinct_biomes") > 1) | (F.col("distinct_municipios") > 1)
    return per_key.where(F.col("rows") > 1).withColumn("conflicting", conflicting)
