"""The seven dimensions of the crime star schema.

Generated: ``dim_date`` (calendar) and ``dim_time`` (clock).  Extracted from
the feeds: ``dim_station``, ``dim_location``, ``dim_offense``, ``dim_arrest``
and ``dim_victim``, each a set of distinct attribute tuples with a dense key
in a documented total order (ascending, NULLs first, text by code point), so
the same input always yields the same keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import (
    CALENDAR_END,
    CALENDAR_START,
    date_parts,
    format_clock,
    format_date,
    season,
    split_block,
)
from starmart.operators import dense_key, recode
from starmart.sources import date_spine, load_sources, minute_spine, write_table
from starmart.sources.catalog import DEFAULT_DATABASE

LOCATION_ATTRS = ["location_type", "beat", "district", "ward", "x", "y", "latitude", "longitude", "block", "street"]
LOCATION_ORDER = ["district", "location_type", "beat", "ward", "x", "y", "latitude", "longitude", "block", "street"]
OFFENSE_ATTRS = ["offense_code", "primary_type", "secondary_type"]
ARREST_ATTRS = ["arrested", "race", "charge", "charge_type", "charge_class"]
VICTIM_ATTRS = ["age_range", "sex", "race", "gunshot"]
STATION_ORDER = ["district", "zip", "x", "y", "latitude", "longitude", "name"]


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Calendar: one row per day; the key is days since ``start``."""
    spine = date_spine(spark, start, end)
    year, month, day = date_parts("day")
    return spine.select(
        F.col("day_index").alias("date_key"),
        format_date("day").alias("label"),
        year.alias("year"),
        month.alias("month"),
        season("day").alias("season"),
        day.alias("day"),
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """Clock: one row per minute of the day; the key is ``60*hour + minute``."""
    return minute_spine(spark).select(
        F.col("minute_of_day").alias("time_key"),
        format_clock("hour", "minute").alias("label"),
        "hour",
        "minute",
    )


def station_district(district_text) -> F.Column:
    """District number of a station: 'Headquarters' is 0, other text an integer."""
    c = F.col(district_text) if isinstance(district_text, str) else district_text
    return recode(c, {"Headquarters": "0"}).try_cast("int")


def dim_station(stations: DataFrame) -> DataFrame:
    """One member per station row, keyed by district order."""
    rows = stations.select(
        station_district("district_text").alias("district"),
        "zip",
        "x",
        "y",
        "latitude",
        "longitude",
        "name",
    )
    return dense_key(rows, "station_key", STATION_ORDER)


def location_tuples(crimes: DataFrame, *kept: str) -> DataFrame:
    """The ten place attributes of each crime row, block address split, after the columns ``kept``."""
    block, street = split_block("block_address")
    cols = [
        "location_type",
        "beat",
        "district",
        "ward",
        "x",
        "y",
        "latitude",
        "longitude",
        block.alias("block"),
        street.alias("street"),
    ]
    return crimes.select(*kept, *cols)


def dim_location(crimes: DataFrame) -> DataFrame:
    """Distinct place tuples of all crime rows, keyed by district order."""
    return dense_key(location_tuples(crimes).distinct(), "location_key", LOCATION_ORDER).select(
        *LOCATION_ATTRS, "location_key"
    )


def dim_offense(crimes: DataFrame) -> DataFrame:
    """Distinct (code, primary type, secondary type), keyed by code."""
    return dense_key(crimes.select(*OFFENSE_ATTRS).distinct(), "offense_key", OFFENSE_ATTRS)


def arrest_pairs(crimes: DataFrame, arrests: DataFrame) -> DataFrame:
    """Each case's arrest flags paired with its arrest records (or NULLs).

    Both sides are reduced to distinct (case, attributes) before the join, so
    a case with many repeated rows does not multiply.
    """
    flags = crimes.select("case_number", "arrested").distinct()
    records = arrests.select("case_number", "race", "charge", "charge_type", "charge_class").distinct()
    joined = flags.join(records, flags["case_number"] == records["case_number"], "left")
    return joined.select(flags["case_number"], "arrested", "race", "charge", "charge_type", "charge_class")


def dim_arrest(crimes: DataFrame, arrests: DataFrame) -> DataFrame:
    """Distinct arrest profiles, ordered by the first case that shows each."""
    profiles = arrest_pairs(crimes, arrests).groupBy(*ARREST_ATTRS).agg(F.min("case_number").alias("_first_case"))
    keyed = dense_key(profiles, "arrest_key", ["_first_case", *ARREST_ATTRS])
    return keyed.select(*ARREST_ATTRS, "arrest_key")


def dim_victim(victims: DataFrame) -> DataFrame:
    """Distinct victim profiles with a constant victim flag, keyed by age range."""
    profiles = victims.select(*VICTIM_ATTRS).distinct()
    keyed = dense_key(profiles, "victim_key", VICTIM_ATTRS)
    return keyed.select(*VICTIM_ATTRS, F.lit(True).alias("is_victim"), "victim_key")


class Star:
    """The seven dimensions by table name, for any class that has them as attributes."""

    NAMES = ("date", "time", "station", "location", "offense", "arrest", "victim")

    def as_tables(self) -> dict[str, DataFrame]:
        return {f"dim_{name}": getattr(self, name) for name in self.NAMES}


@dataclass(frozen=True)
class Dimensions(Star):
    """The seven dimensions of one load."""

    date: DataFrame
    time: DataFrame
    station: DataFrame
    location: DataFrame
    offense: DataFrame
    arrest: DataFrame
    victim: DataFrame


class FeedDimensions(Star):
    """The dimensions of some feeds, each built when it is first used."""

    def __init__(self, spark: SparkSession, sources) -> None:
        self._spark, self._sources = spark, sources

    @cached_property
    def date(self) -> DataFrame:
        return dim_date(self._spark)

    @cached_property
    def time(self) -> DataFrame:
        return dim_time(self._spark)

    @cached_property
    def station(self) -> DataFrame:
        return dim_station(self._sources.stations)

    @cached_property
    def location(self) -> DataFrame:
        return dim_location(self._sources.crimes)

    @cached_property
    def offense(self) -> DataFrame:
        return dim_offense(self._sources.crimes)

    @cached_property
    def arrest(self) -> DataFrame:
        return dim_arrest(self._sources.crimes, self._sources.arrests)

    @cached_property
    def victim(self) -> DataFrame:
        return dim_victim(self._sources.victims)


def build_dimensions(spark: SparkSession, sources) -> FeedDimensions:
    """The dimensions of the feeds in ``sources``; only those that are used cost anything."""
    return FeedDimensions(spark, sources)


# Jobs: build one dimension from a source folder and replace its catalog table.


def build_dim_station(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Station dimension, stored as ``dim_station``."""
    return write_table(dim_station(load_sources(spark, source_dir).stations), "dim_station", database)


def build_dim_location(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Location dimension, stored as ``dim_location``."""
    return write_table(dim_location(load_sources(spark, source_dir).crimes), "dim_location", database)


def build_dim_offense(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Offense dimension, stored as ``dim_offense``."""
    return write_table(dim_offense(load_sources(spark, source_dir).crimes), "dim_offense", database)


def build_dim_arrest(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Arrest-profile dimension, stored as ``dim_arrest``."""
    src = load_sources(spark, source_dir)
    return write_table(dim_arrest(src.crimes, src.arrests), "dim_arrest", database)


def build_dim_victim(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Victim-profile dimension, stored as ``dim_victim``."""
    return write_table(dim_victim(load_sources(spark, source_dir).victims), "dim_victim", database)


def build_dim_date(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Calendar dimension, stored as ``dim_date`` (needs no source)."""
    return write_table(dim_date(spark), "dim_date", database)


def build_dim_time(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Clock dimension, stored as ``dim_time`` (needs no source)."""
    return write_table(dim_time(spark), "dim_time", database)
