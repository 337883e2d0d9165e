"""Point geometry as a struct (x = longitude, y = latitude, srid) and its text forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brasa.params import SRID

# Mean Earth radius in kilometres used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088

# Most fractional digits tried when writing a coordinate back as text.
_MAX_FRACTION_DIGITS = 20


def point(x: Column, y: Column, srid: int = SRID) -> Column:
    """Point struct with longitude ``x`` and latitude ``y``."""
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"), F.lit(srid).cast("int").alias("srid"))


def shortest_decimal_text(value: Column, exact: Column) -> Column:
    """Shortest plain decimal text that reads back as the double ``value``.

    ``exact`` is the decimal the double was parsed from; it is rounded to 0, 1,
    2, ... fractional digits and the first rounding that converts back to the
    same double is written, with at least one digit after the point.
    """
    choice = None
    for k in range(_MAX_FRACTION_DIGITS + 1):
        rounded = F.round(exact, k)
        hit = rounded.cast("double") == value
        text = rounded.cast(f"decimal(38,{k})").cast("string")
        if k == 0:
            text = F.concat(text, F.lit(".0"))
        choice = F.when(hit, text) if choice is None else choice.when(hit, text)
    return choice.otherwise(F.lit(None).cast("string"))


def ewkt(x: Column, y: Column, x_exact: Column, y_exact: Column, srid: int = SRID) -> Column:
    """``SRID=4326;POINT(lon lat)`` with each coordinate in shortest plain form."""
    return F.concat(F.lit(f"SRID={srid};POINT("), shortest_decimal_text(x, x_exact), F.lit(" "),
                    shortest_decimal_text(y, y_exact), F.lit(")"))


_EWKT = r"^SRID=(\d+);POINT\(\s*([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s+([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s*\)$"


def point_from_ewkt(text: Column) -> Column:
    """Point struct read from EWKT point text; null when the text has another form."""
    matches = text.rlike(_EWKT)
    srid = F.regexp_extract(text, _EWKT, 1)
    x = F.regexp_extract(text, _EWKT, 2)
    y = F.regexp_extract(text, _EWKT, 3)
    built = F.struct(x.try_cast("double").alias("x"), y.try_cast("double").alias("y"),
                     srid.try_cast("int").alias("srid"))
    return F.when(matches, built)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                    radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * radius_km * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
