"""Weekly crime reports per district: forecasts for held-out weeks.

Counts are of current records by ISO week (Monday start).  The forecast of a
district for a future week is its level, a mean of all earlier weeks that fades
with their age (empty weeks counting 0), scaled by the seasonal ratio observed
in all earlier years: reports in the same calendar weeks relative to the 8
weeks before them, pooled over districts so that it is stable.
All steps are grouped aggregations.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import parse_timestamp
from starmart.plans.records.current import current_crimes
from starmart.sources import read_source
from starmart.sources.storage import materialize

#: Weight of a week against the week after it.
FADING = 0.85


def weekly_counts(crimes: DataFrame) -> DataFrame:
    """(district, week_start, reports) of current records; empty weeks absent."""
    occurred = parse_timestamp("occurred_text")
    rows = current_crimes(crimes, "occurred_text", "district").where(occurred.isNotNull() & F.col("district").isNotNull())
    return rows.groupBy("district", F.date_trunc("week", occurred).cast("date").alias("week_start")).agg(
        F.count("*").alias("reports")
    )


def recent_level(weekly: DataFrame, until: date) -> DataFrame:
    """Mean weekly reports per district before ``until``; each week back weighs ``FADING`` of the next."""
    weeks_back = F.date_diff(F.lit(until), F.col("week_start")) / 7
    # The weights of all weeks, empty ones included, sum to FADING / (1 - FADING).
    level = F.sum(F.col("reports") * F.pow(F.lit(FADING), weeks_back)) * (1 - FADING) / FADING
    return weekly.where(F.col("week_start") < F.lit(until)).groupBy("district").agg(level.alias("level"))


def seasonal_ratio(weekly: DataFrame, until: date, weeks: int) -> float:
    """Reports in the coming calendar weeks against those in the eight weeks before, over all earlier years."""
    year_back = F.pmod(F.date_diff(F.lit(until), F.col("week_start")), F.lit(52 * 7))
    coming = (year_back == 0) | (year_back > (52 - weeks) * 7)
    earlier_years = F.date_diff(F.lit(until), F.col("week_start")) > (52 - weeks) * 7
    before = (year_back > 0) & (year_back <= 8 * 7)
    sums = weekly.where(earlier_years).agg(
        F.sum(F.when(coming, F.col("reports"))).alias("coming"), F.sum(F.when(before, F.col("reports"))).alias("before")
    ).first()
    return (sums["coming"] / weeks) / (sums["before"] / 8) if sums["coming"] and sums["before"] else 1.0


def forecast_weeks(crimes: DataFrame, holdout_start: date = date(2024, 11, 4), weeks: int = 8) -> DataFrame:
    """Forecast the weeks from ``holdout_start`` on: each district's recent level times the season's ratio."""
    weekly = materialize(weekly_counts(crimes), "weekly-counts")
    training = weekly.where(F.col("week_start") < F.lit(holdout_start))
    targets = F.array(*[F.lit(holdout_start + timedelta(weeks=i)) for i in range(weeks)])
    forecast = F.col("level") * F.lit(seasonal_ratio(training, holdout_start, weeks))
    return recent_level(training, holdout_start).select(
        "district", F.explode(targets).alias("week_start"), forecast.alias("forecast")
    )


def weekly_case_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast weekly reports per district for the last eight weeks of 2024."""
    return forecast_weeks(read_source(spark, source_dir, "crimes"))
