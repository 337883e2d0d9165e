"""Stored detections as GeoJSON map layers, one file per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brasa.functions.geo import shortest_decimal_text
from brasa.operators.hotspots import TEXT_COLUMNS
from brasa.operators.sequences import ordered_steps


def json_text(value: Column) -> Column:
    """A text as a JSON string, null as ``null``. Everything but quotes, backslashes and control characters stays."""
    escaped = F.regexp_replace(value, r'(["\\])', r"\\$1")
    for code in range(32):
        escaped = F.replace(escaped, F.lit(chr(code)), F.lit(f"\\u{code:04x}"))
    return F.coalesce(F.concat(F.lit('"'), F.when(value.rlike(r'["\\\x00-\x1f]'), escaped).otherwise(value), F.lit('"')),
                      F.lit("null"))


def _number(value: Column) -> Column:
    return shortest_decimal_text(value, value.cast("string").cast("decimal(38,20)"))


def feature() -> Column:
    """A stored detection as a GeoJSON feature."""
    time = F.concat(F.lit('"'), F.date_format("data", "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit('"'))
    members = [F.lit('{"type":"Feature","geometry":{"type":"Point","coordinates":['), _number(F.col("geom.x")), F.lit(","),
               _number(F.col("geom.y")), F.lit(']},"properties":{"data":'), time]
    for name in TEXT_COLUMNS:
        members += [F.lit(f',"{name}":'), json_text(F.col(name))]
    return F.concat(*members, F.lit("}}"))


def numbered_features(table: DataFrame) -> DataFrame:
    """``(month, position, feature)``; positions count from 1 within a month by time, latitude and longitude."""
    months = table.withColumn("month", F.trunc(F.to_date("data"), "month"))
    steps = ordered_steps(months, "month", [F.col("data"), F.col("lat"), F.col("lon")], [])
    return steps.select("month", F.col("seq").cast("bigint").alias("position"), feature().alias("feature"))


def write_months(features: DataFrame, path: str) -> DataFrame:
    """Write a FeatureCollection to ``path/month=.../`` for each month and return ``features``.

    A month is one file, so one task writes it, line by line in sorted order.
    The same features give the same bytes.
    """
    last = features.groupBy("month").agg(F.max("position").alias("last"))
    closing = F.when(F.col("position") == F.col("last"), "]}").otherwise(",")
    opening = F.when(F.col("position") == 1, '{"type":"FeatureCollection","features":[').otherwise("")
    (features.join(last, "month").select("month", "position", F.concat(opening, "feature", closing).alias("value"))
     .repartition("month").sortWithinPartitions("month", "position").select("month", "value")
     .write.partitionBy("month").text(path))
    return features
