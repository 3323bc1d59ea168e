"""Generated relations: the calendar and the clock."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive: (day_index, day)."""
    days = (date.fromisoformat(end) - date.fromisoformat(start)).days + 1
    return spark.range(days).select(
        F.col("id").alias("day_index"),
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("day"),
    )


def minute_spine(spark: SparkSession) -> DataFrame:
    """The 24 x 60 grid of the day: (minute_of_day, hour, minute)."""
    return spark.range(24 * 60).select(
        F.col("id").alias("minute_of_day"),
        (F.col("id") / 60).cast("int").alias("hour"),
        (F.col("id") % 60).cast("int").alias("minute"),
    )
