"""Analyses of the stored detection table (one row per rounded location and time).

All are aggregations or filters on the stored columns; the table's year/month
partitioning and in-file ordering let the time and box filters skip data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brasa.functions.geo import great_circle_km
from brasa.operators.hotspots import STORED_COLUMNS
from brasa.operators.movements import exact_distinct_where_small


def counts_by_municipality_month(table: DataFrame) -> DataFrame:
    """Detections per municipality and calendar month."""
    return table.groupBy("municipio", F.trunc(F.to_date("data"), "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("detections"))


def counts_by_biome_year(table: DataFrame) -> DataFrame:
    """Detections per biome and year, with the biome's share of the year."""
    per = table.groupBy("bioma", F.year("data").cast("int").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("detections"))
    totals = per.groupBy("year").agg(F.sum("detections").alias("_total"))
    return (per.join(F.broadcast(totals), "year")  # one row per year
            .select("bioma", "year", "detections", (F.col("detections") / F.col("_total")).alias("share")))


def counts_by_satellite_day(table: DataFrame) -> DataFrame:
    """Detections per satellite and day."""
    return table.groupBy("satelite", F.to_date("data").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("detections"))


def in_box_period(table: DataFrame, lat_min=-15, lat_max=-10, lon_min=-46, lon_max=-41,
                  start=_dt.datetime(2024, 1, 1), end=_dt.datetime(2025, 1, 1)) -> DataFrame:
    """Detections inside a coordinate box (inclusive) and a half-open time window."""
    dec = "decimal(10,6)"
    cond = (F.col("lat").between(F.lit(lat_min).cast(dec), F.lit(lat_max).cast(dec))
            & F.col("lon").between(F.lit(lon_min).cast(dec), F.lit(lon_max).cast(dec))
            & (F.col("data") >= F.lit(start).cast("timestamp_ntz")) & (F.col("data") < F.lit(end).cast("timestamp_ntz")))
    return table.where(cond).select(*STORED_COLUMNS)


def within_radius(table: DataFrame, lat=-12.5, lon=-41.7, radius_km=50.0,
                  start=_dt.datetime(2025, 1, 1), end=_dt.datetime(2026, 1, 1)) -> DataFrame:
    """Detections in a period within a great-circle radius, with their distance.

    A bounding box around the circle is applied first on the stored decimals,
    which Parquet statistics can use; the exact distance then decides.
    """
    import math

    dlat = math.degrees(radius_km / 6371.0088) * 1.01 + 1e-6
    coslat = max(math.cos(math.radians(min(abs(lat) + dlat, 89.9))), 1e-6)
    dlon = min(dlat / coslat, 180.0)
    dec = "decimal(10,6)"
    box = (F.col("lat").between(F.lit(round(lat - dlat, 6)).cast(dec), F.lit(round(lat + dlat, 6)).cast(dec))
           & F.col("lon").between(F.lit(round(lon - dlon, 6)).cast(dec), F.lit(round(lon + dlon, 6)).cast(dec)))
    period = (F.col("data") >= F.lit(start).cast("timestamp_ntz")) & (F.col("data") < F.lit(end).cast("timestamp_ntz"))
    dist = great_circle_km(F.lit(lat), F.lit(lon), F.col("geom.y"), F.col("geom.x"))
    return (table.where(box & period).withColumn("distance_km", dist)
            .where(F.col("distance_km") <= radius_km).select(*STORED_COLUMNS, "distance_km"))


def grid_density(table: DataFrame, cell: str = "0.1") -> DataFrame:
    """Detections and distinct days per grid cell (rounded down) and year."""
    size = F.lit(cell).cast("decimal(10,1)")
    cell_lat = (F.floor(F.col("lat") / size) * size).cast("decimal(10,1)")
    cell_lon = (F.floor(F.col("lon") / size) * size).cast("decimal(10,1)")
    return table.groupBy(cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon"),
                         F.year("data").cast("int").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("detections"),
        F.count_distinct(F.to_date("data")).cast("bigint").alias("days"))


def top_municipalities_per_year(table: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` municipalities by detections in each year (ties by name)."""
    per = table.where(F.col("municipio").isNotNull()).groupBy(
        F.year("data").cast("int").alias("year"), "municipio").agg(F.count(F.lit(1)).cast("bigint").alias("detections"))
    # The ranked input has one row per (year, municipality), already aggregated.
    w = Window.partitionBy("year").orderBy(F.col("detections").desc(), F.col("municipio").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("year", F.col("rank").cast("int"), "municipio", "detections"))


def year_over_year_change(table: DataFrame) -> DataFrame:
    """Each municipality's yearly detections beside the year before."""
    per = table.groupBy("municipio", F.year("data").cast("int").alias("year")).agg(
        F.count(F.lit(1)).cast("bigint").alias("detections"))
    before = per.select(F.col("municipio").alias("_m"), (F.col("year") + 1).alias("_y"),
                        F.col("detections").alias("prev_detections"))
    joined = per.join(before, F.col("municipio").eqNullSafe(F.col("_m")) & (F.col("year") == F.col("_y")), "left")
    prev = F.coalesce(F.col("prev_detections"), F.lit(0)).cast("bigint")
    return joined.select("municipio", "year", "detections", prev.alias("prev_detections"),
                         (F.col("detections") - prev).alias("change"))


def distinct_cells_approx(table: DataFrame, cell: str = "0.01", rsd: float = 0.02) -> DataFrame:
    """Estimated distinct grid cells per municipality (exact for small counts)."""
    size = F.lit(cell).cast("decimal(10,2)")
    cells = table.select("municipio", F.concat_ws(
        ",", F.floor(F.col("lat") / size).cast("string"), F.floor(F.col("lon") / size).cast("string")).alias("cell"))
    est = cells.groupBy("municipio").agg(F.approx_count_distinct("cell", rsd).cast("double").alias("approx_cells"),
                                         F.count(F.lit(1)).cast("bigint").alias("exact_rows"))
    return exact_distinct_where_small(cells, ["municipio"], "cell", est, "approx_cells", 200) \
        .select("municipio", "approx_cells", "exact_rows")


def daily_count_quantiles_approx(table: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily detection counts per municipality."""
    daily = table.where(F.col("municipio").isNotNull()).groupBy("municipio", F.to_date("data").alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    return daily.groupBy("municipio").agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.percentile_approx("n", [0.5, 0.9], accuracy).alias("_q"),
    ).select("municipio", "days", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90"))
