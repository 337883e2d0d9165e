"""Which rows of the case-routing report changed since an earlier point in time."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bag_difference(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Rows that only one side has, with ``change`` 'removed' or 'added'.

    Whole rows are compared, null equal to null. Each row counts +1 on the
    later side and -1 on the earlier one; what is left is repeated that often.
    """
    signed = earlier.withColumn("_n", F.lit(-1)).unionByName(later.withColumn("_n", F.lit(1)))
    left = signed.groupBy(*earlier.columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    change = F.when(F.col("_n") > 0, "added").otherwise("removed")
    return (left.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("_n"))))
            .select(change.alias("change"), *earlier.columns))


def report_changes(movements: DataFrame, since: _dt.datetime, report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Differences between ``report`` over the log before ``since`` and over the whole log.

    Only cases with a hand-off since then can differ, so both reports cover
    those alone. Hand-offs without a time belong to both.
    """
    new = F.col("data_hora") >= F.lit(since).cast("timestamp_ntz")
    touched = movements.where(new).select("processo_id").distinct()
    log = movements.join(touched, "processo_id", "left_semi")
    return bag_difference(report(log.where(~new | F.col("data_hora").isNull())), report(log))
