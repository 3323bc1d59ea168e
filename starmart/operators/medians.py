"""Exact medians of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import broadcast_if_small
from starmart.sources.storage import materialize

#: Quantile sketches are off by at most a share of 1 / ACCURACY of the ranks.
ACCURACY = 10_000
_REACH = 4 / ACCURACY


def exact_median(values: DataFrame, group: str, value: str) -> DataFrame:
    """(group, _total, _median): the middle value, or the mean of the two middle ones.

    A sketch of each group gives two values that surely enclose its middle.
    Those below are only counted, and the few between are sorted, so no task
    sorts a whole group.  A null group is a group; values are not null.
    """
    values = materialize(values.select(F.col(group).alias("_group"), F.col(value).alias("_value")), "medians")
    around = F.percentile_approx("_value", [0.5 - _REACH, 0.5 + _REACH], ACCURACY)
    bounds = values.groupBy("_group").agg(around.alias("_around"), F.count("*").alias("_total"))
    bounds = materialize(bounds.withColumnRenamed("_group", "_of"), "medians")
    rows = values.join(broadcast_if_small(bounds), F.col("_group").eqNullSafe(F.col("_of")))
    below = F.when(F.col("_value") < F.col("_around")[0], F.lit(None)).otherwise(F.col("_value"))
    # Values below the middle share one row of each group, which null puts first.
    counted = rows.where(F.col("_value") <= F.col("_around")[1]).groupBy("_group", "_total", below.alias("_value")).agg(F.count("*").alias("_n"))
    last = F.sum("_n").over(Window.partitionBy("_group").orderBy(F.col("_value").asc_nulls_first()))
    ranked = counted.withColumn("_last", last)
    lower, upper = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    holds = [(F.col("_last") - F.col("_n") < rank) & (F.col("_last") >= rank) for rank in (lower, upper)]
    middle = ranked.where(holds[0] | holds[1]).groupBy("_group", "_total").agg(F.avg("_value").alias("_median"))
    return middle.withColumnRenamed("_group", group)
