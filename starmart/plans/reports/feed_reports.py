"""Questions answered directly from the feeds (no star schema needed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import parse_timestamp
from starmart.operators.medians import exact_median
from starmart.plans.records.current import current_crimes
from starmart.sources import load_sources, read_source
from starmart.sources.storage import materialize


def victims_by_age_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct victims per age range, sex and gunshot flag."""
    victims = read_source(spark, source_dir, "victims")
    return victims.groupBy("age_range", "sex", "gunshot").agg(F.count_distinct("victim_id").alias("victims"))


def gunshot_share_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of victims with a gunshot injury per district of their case."""
    src = load_sources(spark, source_dir)
    districts = src.crimes.where(F.col("case_number").isNotNull() & F.col("district").isNotNull()).select(
        "case_number", "district"
    ).distinct()
    victims = src.victims.select("victim_id", "case_number", "gunshot").distinct()
    joined = victims.join(districts, "case_number")
    return (
        joined.groupBy("district")
        .agg(
            F.count_distinct("victim_id").alias("victims"),
            F.count_distinct(F.when(F.col("gunshot") == "YES", F.col("victim_id"))).alias("gunshot_victims"),
        )
        .withColumn("share", F.col("gunshot_victims") / F.col("victims"))
    )


def arrest_charge_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrests and their share per charge type and class of the first charge."""
    arrests = read_source(spark, source_dir, "arrests")
    groups = arrests.groupBy("charge_type", "charge_class").agg(F.count("*").alias("arrests"))
    return groups.withColumn("share", F.col("arrests") / F.sum("arrests").over(Window.partitionBy()))


def domestic_share_by_location_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of current crime records that are domestic, per kind of place."""
    current = current_crimes(read_source(spark, source_dir, "crimes"), "location_type", "domestic")
    return (
        current.groupBy("location_type")
        .agg(F.count("*").alias("records"), F.count_if("domestic").alias("domestic_records"))
        .withColumn("share", F.col("domestic_records") / F.col("records"))
    )


def case_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per case: reports, first occurrence, arrest flag, arrests, victims."""
    src = load_sources(spark, source_dir)
    crimes = src.crimes.where(F.col("case_number").isNotNull())
    reports = crimes.groupBy("case_number").agg(
        F.count_distinct("crime_id").alias("reports"),
        F.min(parse_timestamp("occurred_text")).alias("first_occurred"),
    )
    flags = (
        current_crimes(src.crimes, "case_number", "arrested")
        .where(F.col("case_number").isNotNull())
        .groupBy("case_number")
        .agg(F.bool_or("arrested").alias("flagged_arrest"))
    )
    arrests = src.arrests.groupBy("case_number").agg(F.count("*").alias("_arrests"))
    victims = src.victims.groupBy("case_number").agg(F.count_distinct("victim_id").alias("_victims"))
    zero = F.lit(0).cast("bigint")
    return (
        reports.join(flags, "case_number", "left")
        .join(arrests, "case_number", "left")
        .join(victims, "case_number", "left")
        .select(
            "case_number",
            "reports",
            "first_occurred",
            F.coalesce("flagged_arrest", F.lit(False)).alias("flagged_arrest"),
            F.coalesce("_arrests", zero).alias("arrests"),
            F.coalesce("_victims", zero).alias("victims"),
        )
    )


def arrest_flag_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases flagged without any arrest record, or with arrests but never flagged."""
    src = load_sources(spark, source_dir)
    flags = (
        current_crimes(src.crimes, "case_number", "arrested")
        .where(F.col("case_number").isNotNull())
        .groupBy("case_number")
        .agg(F.bool_or("arrested").alias("flagged"))
    )
    arrests = src.arrests.groupBy("case_number").agg(F.count("*").alias("_arrests"))
    joined = flags.join(arrests, "case_number", "left").withColumn(
        "arrests", F.coalesce("_arrests", F.lit(0).cast("bigint"))
    )
    kind = (
        F.when(F.col("flagged") & (F.col("arrests") == 0), F.lit("flag_without_arrest"))
        .when(~F.col("flagged") & (F.col("arrests") > 0), F.lit("arrest_without_flag"))
    )
    return joined.select("case_number", kind.alias("kind"), "arrests").where(F.col("kind").isNotNull())


def arrest_arrival_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from an arrest to the arrival of its record, per charge type, and the records still missing."""
    arrests = read_source(spark, source_dir, "arrests").select("arrest_id", "charge_type", parse_timestamp("arrested_text").alias("arrested_at"))
    arrivals = spark.read.schema("arrest_id bigint, arrived_at timestamp_ntz").parquet(f"{source_dir}/arrest_arrivals.parquet")
    first = arrivals.groupBy("arrest_id").agg(F.min("arrived_at").alias("arrived_at"))
    lag = F.timestamp_diff("MICROSECOND", "arrested_at", "arrived_at") / 86_400_000_000
    rows = materialize(arrests.join(first, "arrest_id", "left").select("charge_type", "arrived_at", lag.alias("lag")), "arrivals")
    counts = rows.groupBy("charge_type").agg(
        F.count("*").alias("arrests"),
        F.count_if(F.col("arrived_at").isNull()).alias("pending"),
        F.count("lag").alias("lags"),
        F.avg("lag").alias("mean_days"),
        F.max("lag").alias("max_days"),
    )
    medians = exact_median(rows.where("lag IS NOT NULL"), "charge_type", "lag").withColumnRenamed("charge_type", "_type")
    joined = counts.join(medians, F.col("charge_type").eqNullSafe(F.col("_type")), "left")
    return joined.select("charge_type", "arrests", "pending", "lags", "mean_days", F.col("_median").alias("median_days"), "max_days")
