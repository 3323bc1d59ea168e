"""What later deliveries changed: offense descriptions and monthly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import parse_timestamp
from starmart.operators.versions import latest_per_key
from starmart.plans.records.current import current_crimes, version_order
from starmart.sources import read_source


def code_drift(crimes: DataFrame) -> DataFrame:
    """Descriptions of each offense code that has had several, with their periods of use."""
    updated = parse_timestamp("updated_text")
    versions = latest_per_key(
        crimes.where(updated.isNotNull()).select(
            "crime_id", "updated_text", "ingested_at", updated.cast("timestamp").alias("valid_from"), "offense_code", "primary_type", "secondary_type"
        ),
        ["crime_id", "updated_text"],
        F.col("ingested_at"),
    )
    by_time = Window.partitionBy("crime_id").orderBy("valid_from", "updated_text")
    before = F.lag(F.struct("offense_code", "primary_type", "secondary_type")).over(by_time)
    changed = (F.col("_before.offense_code") == F.col("offense_code")) & (
        (F.col("_before.primary_type") != F.col("primary_type")) | (F.col("_before.secondary_type") != F.col("secondary_type"))
    )
    descriptions = (
        versions.withColumn("_before", before)
        .groupBy("offense_code", "primary_type", "secondary_type")
        .agg(
            F.min("valid_from").alias("first_valid_from"),
            F.max("valid_from").alias("last_valid_from"),
            F.count("*").alias("versions"),
            F.count_distinct(F.when(changed, F.col("crime_id"))).alias("records_changed"),
        )
    )
    several = descriptions.groupBy("offense_code").count().where("count > 1").select("offense_code")
    return descriptions.join(several, "offense_code", "left_semi")


def offense_code_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offense codes whose description changed between record versions."""
    return code_drift(read_source(spark, source_dir, "crimes"))


def restated_months(crimes: DataFrame) -> DataFrame:
    """Each month's records and arrested records, as known at its end and as known now.

    A record can only count in a month that one of its versions names, so the
    version known at a month's end is looked up for just those months.
    """
    occurred = parse_timestamp("occurred_text")
    month = F.trunc(occurred.cast("date"), "month")
    rows = crimes.select("crime_id", month.alias("month"), "arrested", "ingested_at", version_order().alias("version"))
    asked = rows.where(F.col("month").isNotNull()).select("crime_id", F.col("month").alias("month_start")).distinct()
    in_time = F.col("ingested_at").cast("timestamp_ntz") < F.add_months("month_start", 1).cast("timestamp_ntz")
    first = (
        asked.join(rows, "crime_id")
        .where(in_time)
        .groupBy("crime_id", "month_start")
        .agg(F.max_by(F.struct("month", "arrested"), "version").alias("known"))
        .where(F.col("known.month") == F.col("month_start"))
        .groupBy("month_start")
        .agg(F.count("*").alias("first_records"), F.count_if("known.arrested").alias("first_arrested"))
    )
    final = (
        current_crimes(crimes, "occurred_text", "arrested")
        .select(month.alias("month_start"), "arrested")
        .where(F.col("month_start").isNotNull())
        .groupBy("month_start")
        .agg(F.count("*").alias("final_records"), F.count_if("arrested").alias("final_arrested"))
    )
    counts = ("first_records", "final_records", "first_arrested", "final_arrested")
    return first.join(final, "month_start", "full").select(
        "month_start", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def monthly_count_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late and corrected reports changed each month's counts."""
    return restated_months(read_source(spark, source_dir, "crimes", wall_clock=True))
