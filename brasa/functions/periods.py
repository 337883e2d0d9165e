"""Period keys, publication names and URLs as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts of period keys and stamps.
DAY_KEY = "yyyyMMdd"
MONTH_KEY = "yyyyMM"
YEAR_KEY = "yyyy"
DAY_DISPLAY = "dd-MM-yyyy"
RUN_STAMP = "yyyyMMdd_HHmmss"

# Published file names per grain: prefix and suffix around the period key.
PUBLICATION = {
    "anual": ("focos_br_todos-sats_", ".zip"),
    "mensal": ("focos_mensal_br_", ".csv"),
    "diario": ("focos_diario_br_", ".csv"),
}


def publication_name(grain: Column, period: Column) -> Column:
    """Published file name of a (grain, period)."""
    out = None
    for g, (prefix, suffix) in PUBLICATION.items():
        name = F.concat(F.lit(prefix), period, F.lit(suffix))
        out = F.when(grain == g, name) if out is None else out.when(grain == g, name)
    return out


def period_start(grain: Column, period: Column) -> Column:
    """First day of a period."""
    year = period.substr(1, 4).cast("int")
    month = F.coalesce(F.nullif(period.substr(5, 2), F.lit("")).cast("int"), F.lit(1))
    day = F.coalesce(F.nullif(period.substr(7, 2), F.lit("")).cast("int"), F.lit(1))
    return (F.when(grain == "anual", F.make_date(year, F.lit(1), F.lit(1)))
            .when(grain == "mensal", F.make_date(year, month, F.lit(1)))
            .otherwise(F.make_date(year, month, day)))


def period_end(grain: Column, period: Column) -> Column:
    """First day after a period."""
    start = period_start(grain, period)
    return (F.when(grain == "anual", F.add_months(start, 12))
            .when(grain == "mensal", F.add_months(start, 1))
            .otherwise(F.date_add(start, 1)))
