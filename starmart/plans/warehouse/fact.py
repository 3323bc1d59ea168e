"""The incident fact.

Grain: for one case, every distinct combination of its (time, date) pairs,
location, arrest profile, station, offense and victim keys, and arrest delay.
Every factor attaches by case number alone, so the fact of a case is the
product of independent per-case sets; a lookup that misses contributes -1.

Two plans produce it:

* the staged chain (``fact_date_time`` .. ``fact_victim_count``): each stage
  attaches one factor to the previous stage's rows, as a load that persists
  every stage does;
* ``fact_rows``: the same rows from one plan.  Each feed is read once, its keys
  are looked up row by row, and its rows are gathered by case.  The sets of
  values are then made and multiplied inside the case's one row, and no final
  DISTINCT is needed because a product of distinct sets is distinct.

In both, a case with very many fact rows is spread over several tasks by the
size of its product (see ``operators.products``).  ``fact_rows`` reduces each
factor of such cases to distinct (case, value) rows, and joins these on case.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import crime_minute, date_to_key, minutes_between, parse_timestamp, time_parts
from starmart.operators import attach_group_measure, dense_key, lookup_key, zero_if_unknown
from starmart.operators.joins import broadcast_if_small
from starmart.operators.products import ROWS_PER_TASK, join_groups
from starmart.sources.storage import materialize
from starmart.plans.warehouse.dimensions import (
    ARREST_ATTRS,
    LOCATION_ATTRS,
    OFFENSE_ATTRS,
    VICTIM_ATTRS,
    Dimensions,
    Star,
    arrest_pairs,
    location_tuples,
)
from starmart.sources.tables import Sources

KEY_COLUMNS = ["time_key", "date_key", "location_key", "arrest_key", "station_key", "offense_key", "victim_key"]
FACT_COLUMNS = ["case_number", *KEY_COLUMNS, "minutes_to_arrest", "arrest_count", "victim_count"]


# ---------------------------------------------------------------------------
# Per-crime-row keys and per-case factor tables.  Misses are NULL here; the
# placeholder -1 replaces them once all factors are attached.


def occurrence_keys(crimes: DataFrame, *kept: str) -> DataFrame:
    """(case_number, time_key, date_key) of every crime row, and the columns ``kept``."""
    parsed = crimes.select("case_number", *kept, parse_timestamp("occurred_text").alias("_occurred"))
    hour, minute = time_parts("_occurred")
    return parsed.select(
        "case_number",
        (hour * 60 + minute).cast("bigint").alias("time_key"),
        date_to_key("_occurred").alias("date_key"),
        *kept,
    )


def date_time_pairs(crimes: DataFrame) -> DataFrame:
    """Distinct (case, time key, date key); the NULL case is a value of its own."""
    return occurrence_keys(crimes).distinct()


def _known_cases(crimes: DataFrame) -> DataFrame:
    return crimes.where(F.col("case_number").isNotNull())


def case_locations(crimes: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Distinct (case, location key) over each case's crime rows."""
    tuples = location_tuples(_known_cases(crimes), "case_number").distinct()
    return lookup_key(tuples, dim_location, LOCATION_ATTRS, "location_key").select(
        "case_number", "location_key"
    ).distinct()


def case_stations(crimes: DataFrame, dim_station: DataFrame) -> DataFrame:
    """Distinct (case, station key): stations of every district the case names."""
    districts = _known_cases(crimes).select("case_number", "district").distinct()
    stations = broadcast_if_small(dim_station.select(F.col("district").alias("_d"), "station_key"))
    joined = districts.join(stations, districts["district"] == stations["_d"], "left")
    return joined.select("case_number", "station_key").distinct()


def case_offenses(crimes: DataFrame, dim_offense: DataFrame) -> DataFrame:
    """Distinct (case, offense key) over each case's crime rows."""
    codes = _known_cases(crimes).select("case_number", *OFFENSE_ATTRS).distinct()
    return lookup_key(codes, dim_offense, OFFENSE_ATTRS, "offense_key").select(
        "case_number", "offense_key"
    ).distinct()


def case_arrest_profiles(crimes: DataFrame, arrests: DataFrame, dim_arrest: DataFrame) -> DataFrame:
    """Distinct (case, arrest key) from the case's flags and arrest records."""
    pairs = arrest_pairs(_known_cases(crimes), arrests)
    return lookup_key(pairs, dim_arrest, ARREST_ATTRS, "arrest_key").select("case_number", "arrest_key").distinct()


def _cases(crimes: DataFrame) -> DataFrame:
    return _known_cases(crimes).select("case_number").distinct()


def case_victims(crimes: DataFrame, victims: DataFrame, dim_victim: DataFrame) -> DataFrame:
    """Distinct (case, victim key); a case without victims has one NULL key."""
    profiles = victims.select("case_number", *VICTIM_ATTRS).distinct()
    keyed = lookup_key(profiles, dim_victim, VICTIM_ATTRS, "victim_key").select("case_number", "victim_key")
    return _cases(crimes).join(keyed, "case_number", "left").distinct()


def case_arrest_times(crimes: DataFrame, arrests: DataFrame) -> DataFrame:
    """Distinct (case, arrest time); NULL when the case has no parsable arrest."""
    times = arrests.select("case_number", parse_timestamp("arrested_text").alias("arrested_at")).distinct()
    return _cases(crimes).join(times, "case_number", "left")


# ---------------------------------------------------------------------------
# The staged chain: one factor per stage.


def crowded_cases(src: Sources, rows_per_task: int = ROWS_PER_TASK) -> DataFrame | None:
    """Known cases (case_number) that could have more than ``rows_per_task`` fact rows, or None.

    Each factor of a case has at most as many values as the case has rows in a
    feed.  So one narrow count over the feeds finds every case worth sizing.
    A case without crime rows counts as if it had one.
    """
    feeds = [src.crimes, src.arrests, src.victims]
    counts = reduce(
        DataFrame.unionByName,
        [df.select("case_number", *[F.lit(int(i == j)).alias(f"n{j}") for j in range(3)]) for i, df in enumerate(feeds)],
    )
    most = F.pow(F.greatest("n0", F.lit(1)), F.lit(4)) * 2 * F.pow(F.col("n1") + 1, F.lit(2)) * (F.col("n2") + 1)
    crowded = (
        counts.where("case_number IS NOT NULL").groupBy("case_number").agg(*[F.sum(f"n{j}").alias(f"n{j}") for j in range(3)])
        .where(most > rows_per_task)
        .select("case_number")
    )
    crowded = materialize(crowded, "fact", "crowded")
    return None if crowded.isEmpty() else crowded


def _attach(stage: DataFrame, factor: DataFrame, crowded: DataFrame | None = None) -> DataFrame:
    """Pair each stage row with every value its case has in ``factor``.

    Stage rows and factor rows are distinct, so their product per case is
    distinct too; the NULL case matches nothing and keeps a NULL value.
    """
    return join_groups([stage, factor], "case_number", crowded, "left")


def fact_date_time(crimes: DataFrame) -> DataFrame:
    """Stage 1: distinct (case, time key, date key) of all crime rows."""
    return date_time_pairs(crimes)


def fact_location(stage1: DataFrame, crimes: DataFrame, dims: Dimensions, crowded: DataFrame | None = None) -> DataFrame:
    """Stage 2: every location key of the case."""
    return _attach(stage1, case_locations(crimes, dims.location), crowded)


def fact_arrest(stage2: DataFrame, crimes: DataFrame, arrests: DataFrame, dims: Dimensions, crowded: DataFrame | None = None) -> DataFrame:
    """Stage 3: every arrest-profile key of the case."""
    return _attach(stage2, case_arrest_profiles(crimes, arrests, dims.arrest), crowded)


def fact_station(stage3: DataFrame, crimes: DataFrame, dims: Dimensions, crowded: DataFrame | None = None) -> DataFrame:
    """Stage 4: the station key of every district the case's crime rows name."""
    return _attach(stage3, case_stations(crimes, dims.station), crowded)


def fact_offense(stage4: DataFrame, crimes: DataFrame, dims: Dimensions, crowded: DataFrame | None = None) -> DataFrame:
    """Stage 5: every offense key of the case."""
    return _attach(stage4, case_offenses(crimes, dims.offense), crowded)


def fact_victim(stage5: DataFrame, crimes: DataFrame, victims: DataFrame, dims: Dimensions, crowded: DataFrame | None = None) -> DataFrame:
    """Stage 6: every victim-profile key of the case."""
    return _attach(stage5, case_victims(crimes, victims, dims.victim), crowded)


def fact_arrest_delay(stage6: DataFrame, crimes: DataFrame, arrests: DataFrame, crowded: DataFrame | None = None) -> DataFrame:
    """Stage 7: minutes to each arrest time of the case; NULLs become -1."""
    timed = _attach(stage6, case_arrest_times(crimes, arrests), crowded)
    delay = minutes_between(crime_minute("time_key", "date_key"), "arrested_at")
    out = timed.select(
        "case_number",
        *[F.coalesce(F.col(k), F.lit(-1).cast("bigint")).alias(k) for k in KEY_COLUMNS],
        F.coalesce(delay, F.lit(-1.0)).alias("minutes_to_arrest"),
    )
    return out.distinct()


def _with_distinct_count(df: DataFrame, key: str, name: str, crowded: DataFrame | None) -> DataFrame:
    """Add the number of distinct ``key`` values of the row's case (0 on -1)."""
    counts = df.select("case_number", key).distinct().groupBy("case_number").agg(F.count("*").alias(name))
    filled = F.coalesce(F.col(name), F.lit(1).cast("bigint"))
    return _attach(df, counts, crowded).withColumn(name, zero_if_unknown(filled, key))


def fact_arrest_count(stage7: DataFrame, crowded: DataFrame | None = None) -> DataFrame:
    """Stage 8: distinct arrest-profile keys of the case, 0 where the key is -1."""
    return _with_distinct_count(stage7, "arrest_key", "arrest_count", crowded)


def fact_victim_count(stage8: DataFrame, crowded: DataFrame | None = None) -> DataFrame:
    """Stage 9: distinct victim-profile keys of the case, 0 where the key is -1."""
    return _with_distinct_count(stage8, "victim_key", "victim_count", crowded)


STAGES = [
    "fact_date_time",
    "fact_location",
    "fact_arrest",
    "fact_station",
    "fact_offense",
    "fact_victim",
    "fact_arrest_delay",
    "fact_arrest_count",
    "fact_victim_count",
]


def run_stage(
    name: str, previous: DataFrame | None, src: Sources, dims: Dimensions, crowded: DataFrame | None = None
) -> DataFrame:
    """Compute one named stage from the previous stage's rows; ``crowded`` as from :func:`crowded_cases`."""
    makers = {
        "fact_date_time": lambda: fact_date_time(src.crimes),
        "fact_location": lambda: fact_location(previous, src.crimes, dims, crowded),
        "fact_arrest": lambda: fact_arrest(previous, src.crimes, src.arrests, dims, crowded),
        "fact_station": lambda: fact_station(previous, src.crimes, dims, crowded),
        "fact_offense": lambda: fact_offense(previous, src.crimes, dims, crowded),
        "fact_victim": lambda: fact_victim(previous, src.crimes, src.victims, dims, crowded),
        "fact_arrest_delay": lambda: fact_arrest_delay(previous, src.crimes, src.arrests, crowded),
        "fact_arrest_count": lambda: fact_arrest_count(previous, crowded),
        "fact_victim_count": lambda: fact_victim_count(previous, crowded),
    }
    return makers[name]()


def staged_fact(src: Sources, dims: Dimensions, upto: str = "fact_victim_count") -> DataFrame:
    """Run the stage chain up to and including ``upto``."""
    df, crowded = None, crowded_cases(src)
    for name in STAGES[: STAGES.index(upto) + 1]:
        df = run_stage(name, df, src, dims, crowded)
        if crowded is not None:
            df = materialize(df, "fact", name)  # the next stage sizes it before joining it
    return df


# ---------------------------------------------------------------------------
# The one-plan fact.


def _gathered_rows(src: Sources, dims: Star, columns: Sequence[str]) -> DataFrame:
    """Fact rows of known cases that have few of them, made inside one row for each case."""
    minus_one = F.lit(-1).cast("bigint")
    attributes = {"location_key": LOCATION_ATTRS, "offense_key": OFFENSE_ATTRS, "station_key": ["district"]}
    kept = list(dict.fromkeys(["arrested", *(a for key, names in attributes.items() if key in columns for a in names)]))
    reports = occurrence_keys(location_tuples(_known_cases(src.crimes), "case_number", "occurred_text", "arrested", *OFFENSE_ATTRS), *kept)
    if "station_key" in columns:
        stations = dims.station.groupBy("district").agg(F.collect_set("station_key").alias("station_keys"))
        reports = reports.join(broadcast_if_small(stations), "district", "left")
    for key in ("location_key", "offense_key"):
        if key in columns:
            reports = lookup_key(reports, getattr(dims, key.removesuffix("_key")), attributes[key], key)

    def gathered(rows: DataFrame, name: str) -> DataFrame:
        """One row for each case, with its different rows as an array."""
        return rows.groupBy("case_number").agg(F.collect_set(F.struct(*[c for c in rows.columns if c != "case_number"])).alias(name))

    looked_up = [c for c in ("location_key", "offense_key", "station_keys") if c in reports.columns]
    cases = gathered(reports.select("case_number", "time_key", "date_key", "arrested", *looked_up), "reports")
    if {"minutes_to_arrest", "arrest_key", "arrest_count"} & set(columns):
        records = src.arrests.where("case_number IS NOT NULL").withColumn("arrested_at", parse_timestamp("arrested_text"))
        keys = []
        if {"arrest_key", "arrest_count"} & set(columns):
            profile = ARREST_ATTRS[1:]
            keys = [F.max(F.when(F.col("arrested") == flag, F.col("arrest_key"))).alias(f"key_{flag}".lower()) for flag in (True, False)]
            profiles = dims.arrest.groupBy(*profile).agg(F.struct(*keys).alias("keys"))
            records, keys = lookup_key(records, profiles, profile, "keys"), ["keys"]
        cases = cases.join(gathered(records.select("case_number", "arrested_at", *keys), "arrests"), "case_number", "left")
    if {"victim_key", "victim_count"} & set(columns):
        victims = lookup_key(src.victims.where("case_number IS NOT NULL"), dims.victim, VICTIM_ATTRS, "victim_key")
        cases = cases.join(gathered(victims.select("case_number", "victim_key"), "victims"), "case_number", "left")

    def each(rows: str, value: Callable[[Column], Column]) -> Column:
        return F.array_distinct(F.transform(rows, value))

    def each_pair(value: Callable[[Column, Column], Column], without: Column) -> Column:
        """Different values of all pairs of a report and an arrest; those of ``without`` if there is no arrest."""
        pairs = F.flatten(F.transform("reports", lambda r: F.transform("arrests", lambda a: value(r, a))))
        return F.when(F.col("arrests").isNull(), without).otherwise(F.array_distinct(pairs))

    def time(report: Column, delay: Column) -> Column:
        """The columns that a fact row has from one time of its case."""
        fields = {k: F.coalesce(report[k], minus_one) for k in ("time_key", "date_key")} | {"minutes_to_arrest": F.coalesce(delay, F.lit(-1.0))}
        return F.struct(*[value.alias(name) for name, value in fields.items() if name in of_times])

    of_times = [c for c in ("time_key", "date_key", "minutes_to_arrest") if c in columns]
    sets = {}
    if "minutes_to_arrest" in columns:
        delay = lambda r, a: minutes_between(crime_minute(r["time_key"], r["date_key"]), a["arrested_at"])
        sets["times"] = each_pair(lambda r, a: time(r, delay(r, a)), each("reports", lambda r: time(r, F.lit(None).cast("double"))))
    elif of_times:
        sets["times"] = each("reports", lambda r: time(r, F.lit(None).cast("double")))
    for key in ("location_key", "offense_key"):
        if key in columns:
            sets[key] = each("reports", lambda r: F.coalesce(r[key], minus_one))
    if "station_key" in columns:
        sets["station_key"] = F.array_distinct(F.flatten(F.transform("reports", lambda r: F.coalesce(r["station_keys"], F.array(minus_one)))))
    if {"arrest_key", "arrest_count"} & set(columns):
        known = lambda r, a: F.when(r["arrested"], a["keys"]["key_true"]).when(~r["arrested"], a["keys"]["key_false"])
        sets["arrest_key"] = each_pair(lambda r, a: F.coalesce(known(r, a), minus_one), F.array(minus_one))
    if {"victim_key", "victim_count"} & set(columns):
        sets["victim_key"] = F.coalesce(each("victims", lambda v: F.coalesce(v["victim_key"], minus_one)), F.array(minus_one))

    rows = cases.select("case_number", *[values.alias(f"{name}_set") for name, values in sets.items()])
    for key, number in (("arrest_key", "arrest_count"), ("victim_key", "victim_count")):
        if number in columns:
            size = F.size(f"{key}_set").cast("bigint")
            counted = F.transform(f"{key}_set", lambda k: F.struct(k.alias(key), F.when(k == -1, 0).otherwise(size).cast("bigint").alias(number)))
            if key not in columns:
                counted = F.array_distinct(F.transform(counted, lambda x: F.struct(x[number].alias(number))))
            rows = rows.withColumn(f"{key}_set", counted)
    for name in sets:
        others = [c for c in rows.columns if c != f"{name}_set"]
        structs = name == "times" or name.replace("_key", "_count") in columns
        rows = rows.select(*others, F.inline(f"{name}_set") if structs else F.explode(f"{name}_set").alias(name))
    return rows.select(*columns)


def _joined_rows(src: Sources, dims: Star, columns: Sequence[str], crowded: DataFrame, rows_per_task: int) -> DataFrame:
    """Fact rows of known cases, with those of ``crowded`` cases spread over tasks."""
    crimes, arrests = src.crimes, src.arrests
    minus_one = F.lit(-1).cast("bigint")
    times = date_time_pairs(_known_cases(crimes))
    if "minutes_to_arrest" in columns:
        delay = minutes_between(crime_minute("time_key", "date_key"), "arrested_at")
        times = join_groups([times, case_arrest_times(crimes, arrests)], "case_number", crowded, rows_per_task=rows_per_task)
        times = times.withColumn("minutes_to_arrest", F.coalesce(delay, F.lit(-1.0)))
    times = times.withColumns({k: F.coalesce(k, minus_one) for k in ("time_key", "date_key")})
    of_times = [c for c in ("time_key", "date_key", "minutes_to_arrest") if c in columns]
    times = times.select("case_number", *of_times).distinct()

    def filled(factor: DataFrame, key: str) -> DataFrame:
        return factor.select("case_number", F.coalesce(key, minus_one).alias(key)).distinct()

    def counted(factor: DataFrame, key: str, name: str) -> DataFrame:
        sized = attach_group_measure(factor, "case_number", F.count("*").alias(name))
        return sized.withColumn(name, zero_if_unknown(name, key))

    makers = {
        ("location_key",): lambda: filled(case_locations(crimes, dims.location), "location_key"),
        ("arrest_key", "arrest_count"): lambda: counted(
            filled(case_arrest_profiles(crimes, arrests, dims.arrest), "arrest_key"), "arrest_key", "arrest_count"
        ),
        ("station_key",): lambda: filled(case_stations(crimes, dims.station), "station_key"),
        ("offense_key",): lambda: filled(case_offenses(crimes, dims.offense), "offense_key"),
        ("victim_key", "victim_count"): lambda: counted(
            filled(case_victims(crimes, src.victims, dims.victim), "victim_key"), "victim_key", "victim_count"
        ),
    }
    factors = []
    for gives, make in makers.items():
        if kept := [c for c in gives if c in columns]:
            factor = make().select("case_number", *kept)
            factors.append(factor if len(kept) == len(gives) else factor.distinct())

    times = materialize(times, "fact", "times")  # sized first, then joined
    return join_groups([times, *factors], "case_number", crowded, rows_per_task=rows_per_task).select(*columns)


def fact_rows(
    src: Sources, dims: Star, rows_per_task: int = ROWS_PER_TASK, columns: Sequence[str] = FACT_COLUMNS
) -> DataFrame:
    """All fact rows without the surrogate key (see the module docstring).

    With fewer ``columns``, the rows are the distinct combinations of just
    these.  Every known case has a value in each factor, so a factor that gives
    none of them is left out, and its dimension is never built.
    """
    columns = [c for c in FACT_COLUMNS if c == "case_number" or c in columns]
    crowded = crowded_cases(src, rows_per_task)
    if crowded is None:
        known_rows = _gathered_rows(src, dims, columns)
    else:
        few, feeds = broadcast_if_small(crowded), (src.crimes, src.arrests, src.victims)
        inside, others = (Sources(*(df.join(few, "case_number", how) for df in feeds), src.stations) for how in ("left_semi", "left_anti"))
        known_rows = _gathered_rows(others, dims, columns).unionByName(_joined_rows(inside, dims, columns, crowded, rows_per_task))

    minus_one, zero = F.lit(-1).cast("bigint"), F.lit(0).cast("bigint")
    without_case = {
        "case_number": F.col("case_number"),
        "time_key": F.coalesce("time_key", minus_one),
        "date_key": F.coalesce("date_key", minus_one),
        "minutes_to_arrest": F.lit(-1.0),
        "arrest_count": zero,
        "victim_count": zero,
    }
    unknown_rows = date_time_pairs(src.crimes.where("case_number IS NULL")).select(
        *[without_case.get(c, minus_one).alias(c) for c in columns]
    )
    return known_rows.unionByName(unknown_rows if {"time_key", "date_key"} <= set(columns) else unknown_rows.distinct())


def with_incident_key(rows: DataFrame) -> DataFrame:
    """Number fact rows 0..n-1 ascending by all columns, NULLs first."""
    return dense_key(rows, "incident_key", FACT_COLUMNS)


def fact_incident(src: Sources, dims: Dimensions) -> DataFrame:
    """The finished fact with its dense ``incident_key``."""
    return with_incident_key(fact_rows(src, dims))
