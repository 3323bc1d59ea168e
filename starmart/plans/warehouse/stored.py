"""The stored warehouse: eight tables that are loaded, corrected and undone as one.

Readers open the star through `open_star` and see the tables of one load, also
while another is being written.  The fact is stored in parts by case number and
the location dimension by its key, so that a change of some cases rewrites
little of either.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import broadcast_if_small
from starmart.plans.warehouse.dimensions import (
    ARREST_ATTRS,
    LOCATION_ATTRS,
    OFFENSE_ATTRS,
    VICTIM_ATTRS,
    Dimensions,
    arrest_pairs,
    build_dimensions,
    location_tuples,
)
from starmart.plans.warehouse.fact import fact_incident
from starmart.sources.catalog import DEFAULT_DATABASE, ensure_database
from starmart.sources.storage import materialize
from starmart.sources.tables import Sources
from starmart.sources.versions import TableStore

FACT = "fact_incident"
PART_KEYS = {FACT: "case_number", "dim_location": "location_key"}


def warehouse_store(spark: SparkSession, database: str = DEFAULT_DATABASE) -> TableStore:
    """The store of a database's warehouse, in the database's folder."""
    ensure_database(spark, database)
    return TableStore(spark, spark.catalog.getDatabase(database).locationUri.rstrip("/") + "/star")


def store_star(
    store: TableStore, src: Sources, make_fact: Callable[[Sources, Dimensions], DataFrame] = fact_incident
) -> int:
    """Load all eight tables from the feeds and switch to them at once; returns the version.

    The fact is built from the stored dimensions, so its keys are theirs.
    """
    built = build_dimensions(store.spark, src).as_tables()
    tables = {name: store.write(name, df, PART_KEYS.get(name)) for name, df in built.items()}
    dims = Dimensions(**{name: store.read(tables[f"dim_{name}"]) for name in Dimensions.NAMES})
    tables[FACT] = store.write(FACT, make_fact(src, dims), PART_KEYS[FACT])
    return store.commit(tables)


def open_star(store: TableStore, version: int | None = None) -> tuple[DataFrame, Dimensions]:
    """The fact and the dimensions of one load, the last by default."""
    tables = store.tables(version)
    return tables[FACT], Dimensions(**{name: tables[f"dim_{name}"] for name in Dimensions.NAMES})


def _same(left: str, right: str, columns: list[str]):
    condition = F.lit(True)
    for c in columns:
        condition &= F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return condition


def _given_by_none_else(sealed: DataFrame, others: DataFrame) -> DataFrame:
    """Distinct rows of `sealed` that `others` lacks; nulls are equal.

    Only the rows of `others` that are candidates are shuffled.
    """
    candidates = materialize(sealed.distinct(), "sealed")
    condition = _same("other", "candidate", sealed.columns)
    still = others.alias("other").join(broadcast_if_small(candidates).alias("candidate"), condition, "left_semi")
    return materialize(candidates.subtract(still), "sealed")


def seal_cases(store: TableStore, src: Sources, cases: DataFrame) -> int:
    """Remove cases from the stored warehouse for good; returns the new version.

    `cases` has a column `case_number`; `src` are the feeds that the warehouse
    was loaded from.  Fact rows of these cases go, and so do members of the
    location, offense, arrest and victim dimensions that no other feed row
    gives.  All other rows keep their keys.  Only the parts that hold a sealed
    case or a removed place are written anew.  Earlier versions still hold the
    cases, so they are given up and their files removed; where an earlier
    process wrote them, this fails after the change and names what to remove.
    """
    cases = materialize(cases.where("case_number IS NOT NULL").select("case_number").distinct(), "sealed")
    few = broadcast_if_small(cases)
    stored = store.stored()
    tables = {FACT: store.rewrite(FACT, stored[FACT], cases, lambda rows: rows.join(few, "case_number", "left_anti").select(*rows.columns))}

    inside = Sources(*(df.join(few, "case_number", "left_semi") for df in (src.crimes, src.arrests, src.victims)), src.stations)
    others = Sources(*(df.join(few, "case_number", "left_anti") for df in (src.crimes, src.arrests, src.victims)), src.stations)
    members = {
        "dim_location": lambda feeds: location_tuples(feeds.crimes).select(*LOCATION_ATTRS),
        "dim_offense": lambda feeds: feeds.crimes.select(*OFFENSE_ATTRS),
        "dim_arrest": lambda feeds: arrest_pairs(feeds.crimes, feeds.arrests).select(*ARREST_ATTRS),
        "dim_victim": lambda feeds: feeds.victims.select(*VICTIM_ATTRS),
    }
    for name, given in members.items():
        gone = _given_by_none_else(given(inside), given(others))
        if gone.isEmpty():
            continue
        table = stored[name]
        found = store.read(table).alias("member").join(broadcast_if_small(gone).alias("gone"), _same("member", "gone", gone.columns), "left_semi")
        key = f"{name.removeprefix('dim_')}_key"
        removed = materialize(found.select(key), "sealed")

        def without(rows: DataFrame) -> DataFrame:
            return rows.join(broadcast_if_small(removed), key, "left_anti").select(*rows.columns)

        tables[name] = store.write(name, without(store.read(table))) if table.key is None else store.rewrite(name, table, removed, without)
    version = store.commit(tables)
    if left := store.forget(keep=1):
        raise RuntimeError(f"earlier processes stored files that may still hold sealed cases; remove {', '.join(left)}")
    return version
