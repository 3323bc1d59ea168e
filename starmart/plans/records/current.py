"""The crime feed reduced to versions: current rows, history, upserts, row ids.

The feed delivers a crime record again whenever the source corrects it (a
later ``updated_text``) and sometimes re-delivers identical rows.  The current
version of a record is its row with the latest parsed update time;
unparseable update text counts as earlier than any parsed time; ties go to
the latest arrival (``ingested_at``), then to the greater update text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import parse_timestamp
from starmart.operators import unique_key
from starmart.operators.versions import latest_per_key, upsert_latest, validity_intervals
from starmart.sources import read_source, write_table
from starmart.sources.catalog import DEFAULT_DATABASE
from starmart.sources.storage import materialize
from starmart.sources.versions import TableStore


def version_order(df: DataFrame | None = None) -> Column:
    """Order of crime versions: parsed update time (unparseable first), arrival, text."""
    updated = parse_timestamp("updated_text")
    return F.struct(updated.isNotNull(), updated, F.col("ingested_at"), F.col("updated_text"))


def current_crimes(crimes: DataFrame, *columns: str) -> DataFrame:
    """One row per crime_id: its current version, values unchanged.

    With ``columns``, only those are kept beside ``crime_id``, and only they and
    what orders the versions are read and shuffled.
    """
    if not columns:
        return latest_per_key(crimes, "crime_id", version_order())
    kept = [c for c in dict.fromkeys(columns) if c != "crime_id"]
    narrow = crimes.select("crime_id", F.struct(*kept).alias("_kept"), version_order().alias("_version"))
    latest = narrow.groupBy("crime_id").agg(F.max_by("_kept", "_version").alias("_kept"))
    return latest.select("crime_id", "_kept.*")


def crimes_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current version of every crime record."""
    return current_crimes(read_source(spark, source_dir, "crimes"))


def version_history(crimes: DataFrame) -> DataFrame:
    """One row per (crime_id, update text) version with its validity interval."""
    updated = parse_timestamp("updated_text")
    versions = crimes.where(updated.isNotNull()).select(
        "crime_id",
        "updated_text",
        "ingested_at",
        updated.cast("timestamp").alias("valid_from"),
        "arrested",
        "offense_code",
        "location_type",
        "block_address",
    )
    latest = latest_per_key(versions, ["crime_id", "updated_text"], F.col("ingested_at"))
    timed = validity_intervals(latest, "crime_id", "valid_from", "updated_text")
    return timed.select(
        "crime_id",
        "valid_from",
        "valid_to",
        "is_current",
        "arrested",
        "offense_code",
        "location_type",
        "block_address",
    )


def crime_version_history(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Change history of every crime record, stored as ``crime_version_history``."""
    history = version_history(read_source(spark, source_dir, "crimes"))
    return write_table(history, "crime_version_history", database)


def merge_crimes(current: DataFrame, latest: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Upsert the current versions of a batch (see `current_crimes`) into a current-records table.

    For ``within``, see `upsert_latest`.
    """
    return upsert_latest(current, latest, "crime_id", version_order, within)


CURRENT = "crimes_current"


def merge_into_store(store: TableStore, batch: DataFrame) -> DataFrame:
    """Merge a batch of crime rows into the stored table of current records, and return that.

    Only the parts of the table that hold a record of the batch are read and
    written anew.  The first batch makes the table.  Merging a batch again, or
    an older one later, changes no row.
    """
    table = store.stored().get(CURRENT)
    latest = materialize(current_crimes(batch), "batch")
    if table is None:
        table = store.write(CURRENT, latest, "crime_id")
    else:
        table = store.merge(CURRENT, table, latest, lambda stored, new: merge_crimes(stored, new, ["part", "piece"]))
    store.commit({CURRENT: table})
    store.forget()
    return store.read(table)


def tag_rows(crimes: DataFrame) -> DataFrame:
    """A unique 64-bit id on every raw row, without sorting or shuffling."""
    return unique_key(crimes.select("crime_id", "updated_text", "ingested_at"), "row_uid").select(
        "row_uid", "crime_id", "updated_text", "ingested_at"
    )


def tag_rows_unique_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw crime row with a unique row id."""
    return tag_rows(read_source(spark, source_dir, "crimes"))
