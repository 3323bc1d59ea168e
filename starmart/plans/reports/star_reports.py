"""Questions answered from the incident fact and its dimensions.

A fact row is one combination of a case's keys, not one crime, so every count
here is a distinct count of case numbers (or of (case, delay) pairs for
delays); sums over fact rows would weight cases by their row multiplication.
The -1 placeholder marks an unresolved key and is excluded where a report
needs the dimension's attributes.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators import broadcast_if_small, count_distinct_by, expand_dimension
from starmart.operators.medians import exact_median
from starmart.plans.warehouse.fact import KEY_COLUMNS
from starmart.plans.warehouse.loads import build_warehouse, fact_without_key, incident_fact
from starmart.plans.warehouse.stored import open_star, warehouse_store
from starmart.sources import write_table
from starmart.sources.catalog import DEFAULT_DATABASE
from starmart.sources.storage import materialize


def _known_case():
    return F.col("case_number").isNotNull()


def _have(*keys: str):
    """Whether all these keys are resolved."""
    return reduce(and_, [F.col(k) != -1 for k in keys])


def _resolved(*keys: str):
    return _known_case() & _have(*keys)


def _with(fact: DataFrame, dim: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Inner-join dimension attributes by surrogate key (-1 finds no member)."""
    return fact.join(broadcast_if_small(dim.select(key, *attrs)), key)


def season_hour_cases(fact: DataFrame, dim_date: DataFrame, dim_time: DataFrame) -> DataFrame:
    rows = fact.where(_have("date_key", "time_key")).select("case_number", "date_key", "time_key")
    rows = _with(_with(rows, dim_date, "date_key", ["season"]), dim_time, "time_key", ["hour"])
    return count_distinct_by(rows, ["season", "hour"], "case_number", "cases")


def cases_by_season_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct cases per season and hour of day: the warehouse's first question."""
    fact, dims = fact_without_key(spark, source_dir, "date_key", "time_key")
    return season_hour_cases(fact, dims.date, dims.time)


def cases_by_district_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct cases per district (of the location) and year."""
    fact, dims = fact_without_key(spark, source_dir, "location_key", "date_key")
    rows = fact.where(_resolved("location_key", "date_key")).select("case_number", "location_key", "date_key")
    rows = _with(_with(rows, dims.location, "location_key", ["district"]), dims.date, "date_key", ["year"])
    return count_distinct_by(rows, ["district", "year"], "case_number", "cases")


def arrest_rate_by_primary_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of cases with a resolved arrest, per offense primary type."""
    fact, dims = fact_without_key(spark, source_dir, "offense_key", "arrest_count")
    rows = _with(fact.where(_resolved("offense_key")), dims.offense, "offense_key", ["primary_type"])
    per_case = rows.groupBy("primary_type", "case_number").agg(F.max(F.col("arrest_count") > 0).alias("arrested"))
    return (
        per_case.groupBy("primary_type")
        .agg(F.count("*").alias("cases"), F.count_if("arrested").alias("arrested_cases"))
        .withColumn("arrest_rate", F.col("arrested_cases") / F.col("cases"))
    )


def _type_delays(fact: DataFrame, dims) -> DataFrame:
    """Distinct (primary type, case, delay) with the placeholder excluded."""
    rows = fact.where(_resolved("offense_key") & (F.col("minutes_to_arrest") != -1))
    rows = _with(rows.select("case_number", "offense_key", "minutes_to_arrest"), dims.offense, "offense_key", ["primary_type"])
    return rows.select("primary_type", "case_number", "minutes_to_arrest").distinct()


def arrest_delay_stats_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum minutes to arrest per primary type."""
    fact, dims = fact_without_key(spark, source_dir, "offense_key", "minutes_to_arrest")
    return _type_delays(fact, dims).groupBy("primary_type").agg(
        F.count("*").alias("delays"),
        F.avg("minutes_to_arrest").alias("mean_minutes"),
        F.min("minutes_to_arrest").alias("min_minutes"),
        F.max("minutes_to_arrest").alias("max_minutes"),
    )


def approx_delay_quantiles_by_type(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of minutes to arrest per primary type.

    ``percentile_approx`` keeps a bounded summary per group (rank error at most
    n/accuracy), so a dominant type costs no more memory than a rare one.
    """
    fact, dims = fact_without_key(spark, source_dir, "offense_key", "minutes_to_arrest")
    q = F.percentile_approx("minutes_to_arrest", [0.5, 0.9, 0.99], accuracy)
    return (
        _type_delays(fact, dims)
        .groupBy("primary_type")
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select("primary_type", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def median_arrest_delay_by_district(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median minutes to arrest per district of the location."""
    fact, dims = fact_without_key(spark, source_dir, "location_key", "minutes_to_arrest")
    rows = fact.where(_resolved("location_key") & (F.col("minutes_to_arrest") != -1))
    rows = _with(rows.select("case_number", "location_key", "minutes_to_arrest"), dims.location, "location_key", ["district"])
    pairs = rows.select("district", "case_number", "minutes_to_arrest").distinct()
    med = exact_median(pairs, "district", "minutes_to_arrest")
    return med.select("district", F.col("_total").alias("delays"), F.col("_median").alias("median_minutes"))


def top_blocks_by_cases(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` (block, street) groups with the most cases; ties by block, street."""
    fact, dims = fact_without_key(spark, source_dir, "location_key")
    rows = _with(fact.where(_resolved("location_key")).select("case_number", "location_key"), dims.location, "location_key", ["block", "street"])
    counts = count_distinct_by(rows, ["block", "street"], "case_number", "cases")
    top = counts.orderBy(F.desc("cases"), F.asc_nulls_first("block"), F.asc_nulls_first("street")).limit(n)
    w = Window.orderBy(F.desc("cases"), F.asc_nulls_first("block"), F.asc_nulls_first("street"))
    return top.select(F.row_number().over(w).alias("rank"), "block", "street", "cases")


def _monthly(fact: DataFrame, dims, with_district: bool) -> DataFrame:
    keys = ["date_key"] + (["location_key"] if with_district else [])
    rows = fact.where(_resolved(*keys)).select("case_number", *keys)
    rows = _with(rows, dims.date, "date_key", ["year", "month"])
    group = ["year", "month"]
    if with_district:
        rows = _with(rows, dims.location, "location_key", ["district"])
        group = ["district", *group]
    return rows.groupBy(*group).agg(F.count_distinct("case_number").alias("cases"))


def monthly_cases_yoy(spark: SparkSession, source_dir: str, first_year: int = 1991) -> DataFrame:
    """Cases per month beside the same month a year earlier, and the change."""
    fact, dims = fact_without_key(spark, source_dir, "date_key")
    months = _monthly(fact, dims, with_district=False)
    prev = months.select((F.col("year") + 1).alias("year"), "month", F.col("cases").alias("_prev"))
    joined = months.join(prev, ["year", "month"], "left")
    prev_cases = F.when(F.col("year") - 1 < first_year, F.lit(None).cast("bigint")).otherwise(F.coalesce("_prev", F.lit(0).cast("bigint")))
    return joined.select("year", "month", "cases", prev_cases.alias("prev_year_cases")).withColumn(
        "change", F.col("cases") - F.col("prev_year_cases")
    )


def district_monthly_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cases per district with the running total over the months."""
    fact, dims = fact_without_key(spark, source_dir, "location_key", "date_key")
    months = _monthly(fact, dims, with_district=True)
    w = Window.partitionBy("district").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("running_cases", F.sum("cases").over(w))


def offense_rank_by_district(spark: SparkSession, source_dir: str, top: int = 3) -> DataFrame:
    """Top primary types per district by cases; equal counts share a rank."""
    fact, dims = fact_without_key(spark, source_dir, "location_key", "offense_key")
    rows = fact.where(_resolved("location_key", "offense_key")).select("case_number", "location_key", "offense_key")
    rows = _with(_with(rows, dims.location, "location_key", ["district"]), dims.offense, "offense_key", ["primary_type"])
    counts = count_distinct_by(rows, ["district", "primary_type"], "case_number", "cases")
    ranked = counts.withColumn("rank", F.rank().over(Window.partitionBy("district").orderBy(F.desc("cases"))).cast("int"))
    return ranked.where(F.col("rank") <= top)


def hour_weekday_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases per ISO weekday (Monday 1) and hour of day."""
    fact, dims = fact_without_key(spark, source_dir, "date_key", "time_key")
    days = dims.date.select("date_key", (F.weekday(F.make_date("year", "month", "day")) + 1).cast("int").alias("weekday"))
    rows = fact.where(_have("date_key", "time_key")).select("case_number", "date_key", "time_key")
    rows = _with(_with(rows, days, "date_key", ["weekday"]), dims.time, "time_key", ["hour"])
    return count_distinct_by(rows, ["weekday", "hour"], "case_number", "cases")


def repeat_locations(spark: SparkSession, source_dir: str, threshold: int = 25) -> DataFrame:
    """Location members reached by at least ``threshold`` distinct cases."""
    fact, dims = fact_without_key(spark, source_dir, "location_key")
    counts = (
        fact.where(_resolved("location_key"))
        .groupBy("location_key")
        .agg(F.count_distinct("case_number").alias("cases"))
        .where(F.col("cases") >= threshold)
    )
    return counts.join(dims.location.select("location_key", "block", "street", "location_type"), "location_key").select(
        "location_key", "block", "street", "location_type", "cases"
    )


def station_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct cases per police station, stations without cases at 0."""
    fact, dims = fact_without_key(spark, source_dir, "station_key")
    counts = fact.where(_resolved("station_key")).groupBy("station_key").agg(F.count_distinct("case_number").alias("_cases"))
    return dims.station.join(counts, "station_key", "left").select(
        "station_key", "district", "name", F.coalesce("_cases", F.lit(0).cast("bigint")).alias("cases")
    )


def station_response_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct cases and median minutes to arrest per police station."""
    fact, dims = fact_without_key(spark, source_dir, "station_key", "minutes_to_arrest")
    reached = materialize(fact.where(_resolved("station_key")), "station-delays")
    cases = count_distinct_by(reached, ["station_key"], "case_number", "_cases")
    delays = exact_median(reached.where(F.col("minutes_to_arrest") != -1), "station_key", "minutes_to_arrest")
    zero = F.lit(0).cast("bigint")
    return (
        dims.station.join(cases, "station_key", "left")
        .join(delays, "station_key", "left")
        .select(
            "station_key",
            "district",
            "name",
            F.coalesce("_cases", zero).alias("cases"),
            F.coalesce("_total", zero).alias("delays"),
            F.col("_median").alias("median_minutes"),
        )
    )


def yearbook_totals(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Cases and arrested cases by year, district and offense type, with every subtotal.

    Stores the warehouse and answers from its tables.  Unknown years, districts
    and types are NULL, like the attributes that do not split a row's total;
    the `by_` columns tell them apart.
    """
    build_warehouse(spark, source_dir, database)
    fact, dims = open_star(warehouse_store(spark, database))
    rows = fact.where(_known_case())
    rows = rows.select("case_number", "date_key", "location_key", "offense_key", (F.col("arrest_count") > 0).alias("_arrest"))
    for name, key, attribute in (("date", "date_key", "year"), ("location", "location_key", "district"), ("offense", "offense_key", "primary_type")):
        dim = getattr(dims, name).select(key, attribute)
        rows = rows.join(broadcast_if_small(dim), key, "left")
    return case_totals(rows, {"year": "by_year", "district": "by_district", "primary_type": "by_type"})


def case_totals(rows: DataFrame, split: dict[str, str]) -> DataFrame:
    """Distinct cases and arrested cases for all eight ways to split them by some of three attributes.

    `rows` has case_number, _arrest and the attributes.  `split` gives, for each
    attribute, the name of the column that tells whether it splits a row's total.

    A case counts once in a total: with the first of its rows that belong there.
    The rows of each case are put in three orders, which give the first ones for
    every way to split.  So no task holds copies of the rows to find distinct cases.
    """
    by_case = rows.groupBy("case_number", *split).agg(F.bool_or("_arrest").alias("_arrested"))
    a, b, c = split
    counts = {(a, b, c): (F.lit(True), F.col("_arrested"))}
    # By case alone first, so one shuffle serves all.  Each order starts with the last attribute of
    # the one before: the optimizer then leaves the ways in this sequence, and sorts only three times.
    for order, lengths in (((a, b, c), (0, 1, 2)), ((c, a, b), (1, 2)), ((b, c, a), (1, 2))):
        for n in lengths:
            way, name = order[:n], "_".join(order[:n])
            same_total = Window.partitionBy("case_number", *way).orderBy(*order[n:])
            whole = same_total.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            by_case = by_case.withColumns({f"_first_{name}": F.row_number().over(same_total) == 1, f"_any_{name}": F.max("_arrested").over(whole)})
            counts[way] = (F.col(f"_first_{name}"), F.col(f"_any_{name}"))

    def entry(way: tuple[str, ...]) -> Column:
        """What a row gives to the total of its values."""
        flags = [F.lit(name in way).alias(flag) for name, flag in split.items()]
        values = [F.when(F.lit(name in way), F.col(name)).alias(name) for name in split]
        first, arrested = counts[way]
        return F.struct(*flags, *values, first.alias("_first"), arrested.alias("_arrested"))

    entries = by_case.select(F.inline(F.array(*[entry(way) for way in counts]))).where("_first")
    return entries.groupBy(*split.values(), *split).agg(F.count("*").alias("cases"), F.count_if("_arrested").alias("arrested_cases"))


def fact_rows_per_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of fact rows per case, to watch row multiplication."""
    fact, _ = fact_without_key(spark, source_dir)
    per_case = fact.where(_known_case()).groupBy("case_number").agg(F.count("*").alias("rows_per_case"))
    return per_case.groupBy("rows_per_case").agg(F.count("*").alias("cases"))


def unresolved_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and cases carrying the -1 placeholder, per key or measure column."""
    fact, _ = fact_without_key(spark, source_dir)
    columns = [*KEY_COLUMNS, "minutes_to_arrest"]
    hits = fact.select(
        "case_number",
        F.explode(
            F.array_compact(
                F.array(*[F.when(F.col(c) == -1, F.lit(c)) for c in columns])
            )
        ).alias("column_name"),
    )
    counts = hits.groupBy("column_name").agg(
        F.count("*").alias("unresolved_rows"), F.count_distinct("case_number").alias("unresolved_cases")
    )
    names = fact.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    zero = F.lit(0).cast("bigint")
    return names.join(counts, "column_name", "left").select(
        "column_name",
        F.coalesce("unresolved_rows", zero).alias("unresolved_rows"),
        F.coalesce("unresolved_cases", zero).alias("unresolved_cases"),
    )


def wide_incidents(fact: DataFrame, dims) -> DataFrame:
    """Every fact row with the readable attributes of its dimensions."""
    rows = fact
    for dim, key, attrs in [
        (dims.date.select("date_key", F.col("label").alias("date_label"), "season"), "date_key", ["date_label", "season"]),
        (dims.time.select("time_key", F.col("label").alias("time_label")), "time_key", ["time_label"]),
        (dims.location, "location_key", ["district", "block", "street", "location_type"]),
        (dims.offense, "offense_key", ["primary_type", "secondary_type"]),
        (dims.arrest, "arrest_key", ["arrested", "charge"]),
        (dims.victim, "victim_key", ["age_range", "sex"]),
        (dims.station.select("station_key", F.col("name").alias("station_name")), "station_key", ["station_name"]),
    ]:
        rows = expand_dimension(rows, dim, key, attrs)
    return rows.select(
        "incident_key",
        "case_number",
        "date_label",
        "season",
        "time_label",
        "district",
        "block",
        "street",
        "location_type",
        "primary_type",
        "secondary_type",
        "arrested",
        "charge",
        "age_range",
        "sex",
        "station_name",
        F.when(F.col("minutes_to_arrest") != -1, F.col("minutes_to_arrest")).alias("minutes_to_arrest"),
    )


def incident_wide_view(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The denormalised star for reporting tools, stored as a table."""
    fact, dims = incident_fact(spark, source_dir)
    return write_table(wide_incidents(fact, dims), "incident_wide_view", database)


def arrest_delay_elapsed_time(spark: SparkSession, source_dir: str, tz: str = "America/Chicago") -> DataFrame:
    """Minutes from crime to arrest on the wall clock and as elapsed real time.

    Both ends are read as local times in ``tz`` for the elapsed figure: a time
    skipped by the spring change counts one hour later, a repeated autumn time
    takes its first occurrence.
    """
    from starmart.functions import crime_minute, minutes_between, parse_timestamp
    from starmart.plans.warehouse.fact import date_time_pairs
    from starmart.sources import load_sources

    src = load_sources(spark, source_dir)
    pairs = date_time_pairs(src.crimes).where(
        F.col("case_number").isNotNull() & F.col("time_key").isNotNull() & F.col("date_key").isNotNull()
    )
    times = src.arrests.select("case_number", parse_timestamp("arrested_text").alias("arrested_at")).where(
        F.col("arrested_at").isNotNull()
    ).distinct()
    crime = crime_minute("time_key", "date_key")
    return pairs.join(times, "case_number").select(
        "case_number",
        "time_key",
        "date_key",
        "arrested_at",
        minutes_between(crime, "arrested_at").alias("minutes_wall"),
        minutes_between(crime, "arrested_at", tz=tz).alias("minutes_elapsed"),
    )
