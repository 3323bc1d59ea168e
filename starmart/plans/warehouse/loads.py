"""Warehouse jobs over a source folder: dimension and fact loads.

Every job takes ``(spark, source_dir)``, reads the four feeds from parquet in
``source_dir`` and returns a DataFrame.  Jobs that the warehouse persists
write catalog tables in ``database`` or staged parquet under the session's
checkpoint folder, and return what they stored.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import replace
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import filter_case, preview
from starmart.plans.records.current import current_crimes
from starmart.plans.warehouse import fact as F_
from starmart.plans.warehouse.dimensions import (
    ARREST_ATTRS,
    OFFENSE_ATTRS,
    STATION_ORDER,
    VICTIM_ATTRS,
    Dimensions,
    Star,
    build_dimensions,
    dim_arrest,
    dim_date,
    dim_location,
    dim_offense,
    dim_station,
    dim_time,
    dim_victim,
)
from starmart.plans.warehouse.exports import read_exports
from starmart.plans.warehouse.stored import store_star, warehouse_store
from starmart.sources import SOURCE_SCHEMAS, checkpoint_stage, load_sources, scratch_path, write_table
from starmart.sources.catalog import DEFAULT_DATABASE
from starmart.sources.storage import file_system, materialize, path_exists, stage_complete
from starmart.sources.tables import Sources


def load_star(spark: SparkSession, source_dir: str) -> tuple[Sources, Star]:
    """The feeds of ``source_dir`` and their seven dimensions."""
    src = load_sources(spark, source_dir)
    return src, build_dimensions(spark, src)


def _persisted_stage(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    src, dims = load_star(spark, source_dir)
    return checkpoint_stage(F_.staged_fact(src, dims, upto=name), scratch_path(spark, "stages", name))


def fact_date_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage 1, persisted: distinct (case, time key, date key) of all crime rows."""
    return _persisted_stage(spark, source_dir, "fact_date_time")


def fact_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage 2, persisted: stage 1 with every location key of the case."""
    return _persisted_stage(spark, source_dir, "fact_location")


def fact_arrest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage 3, persisted: stage 2 with every arrest-profile key of the case."""
    return _persisted_stage(spark, source_dir, "fact_arrest")


def fact_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage 4, persisted: stage 3 with the stations of the case's districts."""
    return _persisted_stage(spark, source_dir, "fact_station")


def fact_offense(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage 5, persisted: stage 4 with every offense key of the case."""
    return _persisted_stage(spark, source_dir, "fact_offense")


def fact_victim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage 6, persisted: stage 5 with every victim-profile key of the case."""
    return _persisted_stage(spark, source_dir, "fact_victim")


def fact_arrest_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage 7, persisted: minutes to each arrest; missing keys become -1."""
    return _persisted_stage(spark, source_dir, "fact_arrest_delay")


def fact_arrest_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage 8, persisted: distinct arrest profiles per case."""
    return _persisted_stage(spark, source_dir, "fact_arrest_count")


def fact_victim_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage 9, persisted: distinct victim profiles per case."""
    return _persisted_stage(spark, source_dir, "fact_victim_count")


def fact_incident(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The finished incident fact, stored as ``fact_incident``."""
    src, dims = load_star(spark, source_dir)
    return write_table(F_.fact_incident(src, dims), "fact_incident", database)


def fact_incident_current(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """The incident fact of the current version of each crime record, stored under its own name.

    Corrected reports leave no superseded time, place or offense behind.  The
    dimensions are those of all versions, so keys mean the same in both facts.
    """
    src, dims = load_star(spark, source_dir)
    current = replace(src, crimes=materialize(current_crimes(src.crimes), "current"))
    return write_table(F_.fact_incident(current, dims), "fact_incident_current", database)


def incident_fact(spark: SparkSession, source_dir: str) -> tuple[DataFrame, Star]:
    """The finished fact (not stored) and its dimensions, for reports."""
    src, dims = load_star(spark, source_dir)
    return F_.fact_incident(src, dims), dims


def fact_without_key(spark: SparkSession, source_dir: str, *columns: str) -> tuple[DataFrame, Star]:
    """Distinct fact rows without ``incident_key``, and the dimensions.

    With ``columns``, the rows hold just these beside the case number.
    """
    src, dims = load_star(spark, source_dir)
    return F_.fact_rows(src, dims, columns=columns or F_.FACT_COLUMNS), dims


FIRST_CASE = object()  # stands for the smallest case number of the feed


def case_fact_rows(spark: SparkSession, source_dir: str, case=FIRST_CASE) -> DataFrame:
    """All finished fact rows of one case number, matched exactly.

    ``case`` is the case number text; by default the feed's smallest case
    number is inspected.  A NULL (``None``) case returns no rows.
    """
    fact, _ = incident_fact(spark, source_dir)
    if case is FIRST_CASE:
        first = load_sources(spark, source_dir).crimes.agg(F.min("case_number")).first()[0]
        case = first
    return filter_case(fact, case)


def preview_fact(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` fact rows in key order."""
    fact, _ = incident_fact(spark, source_dir)
    return preview(fact, ["incident_key"], n)


WAREHOUSE_TABLES = [
    "dim_date",
    "dim_time",
    "dim_station",
    "dim_location",
    "dim_offense",
    "dim_arrest",
    "dim_victim",
    "fact_incident",
]


def build_warehouse(spark: SparkSession, source_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Full refresh of the eight tables; one row per table with its row count.

    Readers that open the star (``stored.open_star``) find all tables of one
    load at any moment; the catalog's tables follow once the load is complete.
    """
    store = warehouse_store(spark, database)
    version = store_star(store, load_sources(spark, source_dir))
    store.register(database)
    store.forget()
    stored = store.tables(version)
    counts = (stored[name].agg(F.lit(name).alias("table_name"), F.count("*").alias("rows")) for name in WAREHOUSE_TABLES)
    return reduce(DataFrame.unionByName, counts)


_PLACE = ("x", "y", "latitude", "longitude")

#: The columns of each feed that the star is made from.
STAR_COLUMNS = {
    "crimes": ["case_number", "occurred_text", "arrested", *OFFENSE_ATTRS, "location_type", "block_address", "beat", "district", "ward", *_PLACE],
    "arrests": ["case_number", "arrested_text", *ARREST_ATTRS[1:]],
    "victims": ["case_number", *VICTIM_ATTRS],
    "stations": ["district_text", *STATION_ORDER[1:]],
}


def warehouse_from_exports(spark: SparkSession, export_dir: str, database: str = DEFAULT_DATABASE) -> int:
    """Load the whole star from the city's CSV exports, replacing what an earlier load stored.

    ``export_dir`` holds the headered exports ``crimes``, ``arrests``,
    ``victims`` and ``stations``, each a file or a folder of files.  Returns the
    version of the warehouse, for ``stored.open_star``.
    """
    exports = read_exports(spark, export_dir)
    # Parse each file once, and of it only what the star needs.
    typed = {name: materialize(getattr(exports, name).select(*columns), "exports", name) for name, columns in STAR_COLUMNS.items()}
    store = warehouse_store(spark, database)
    version = store_star(store, Sources(**typed))
    store.register(database)
    store.forget()
    return version


FINISHED = "_FINISHED"


def _unfinished_load(spark: SparkSession, source_dir: str) -> str:
    """Stage folder of the unfinished load of these input files, or of a new one.

    The folder depends on the path, size and change time of every input file,
    so changed inputs never meet stages of older ones.
    """
    files = []
    for name in SOURCE_SCHEMAS:
        store, path = file_system(spark, os.path.join(source_dir, f"{name}.parquet"))
        found = store.listFiles(path, True)
        while found.hasNext():
            status = found.next()
            files.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    inputs = hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()[:24]
    loads = (scratch_path(spark, "fact_load", f"{inputs}-{n}", unique=False) for n in count())
    return next(path for path in loads if not path_exists(spark, os.path.join(path, FINISHED)))


def checkpointed_fact_load(
    spark: SparkSession,
    source_dir: str,
    stage_root: str | None = None,
    database: str = DEFAULT_DATABASE,
    stop_after: str | None = None,
) -> DataFrame:
    """Load the fact through persisted stages, resuming after a stop.

    Each stage is written under ``stage_root/<stage>``.  By default, that is a
    folder that belongs to these very input files: an unfinished load of them
    goes on where it stopped, in this session or a later one, and once a load
    has finished the next starts afresh.  A stage whose folder holds a completion marker is read back instead of recomputed, and a folder
    without one (a stage cut off midway) is rewritten.  Dimensions are staged
    the same way, so a resumed load looks up the very same keys.  ``stop_after``
    ends the run after the named stage (to rehearse a stop).  The finished
    fact gets its dense key and replaces ``fact_incident``.
    """
    if stage_root is None:
        stage_root = _unfinished_load(spark, source_dir)
    src = load_sources(spark, source_dir)

    def staged(name: str, make) -> DataFrame:
        path = os.path.join(stage_root, name)
        if stage_complete(spark, path):
            return spark.read.parquet(path)
        return checkpoint_stage(make(), path)

    makers = {
        "date": lambda: dim_date(spark),
        "time": lambda: dim_time(spark),
        "station": lambda: dim_station(src.stations),
        "location": lambda: dim_location(src.crimes),
        "offense": lambda: dim_offense(src.crimes),
        "arrest": lambda: dim_arrest(src.crimes, src.arrests),
        "victim": lambda: dim_victim(src.victims),
    }
    dims = Dimensions(**{k: staged(f"dim_{k}", make) for k, make in makers.items()})
    previous, crowded = None, F_.crowded_cases(src)
    for name in F_.STAGES:
        previous = staged(name, lambda n=name, p=previous: F_.run_stage(n, p, src, dims, crowded))
        if name == stop_after:
            return previous
    fact = write_table(F_.with_incident_key(previous), "fact_incident", database)
    store, marker = file_system(spark, os.path.join(stage_root, FINISHED))
    store.create(marker, True).close()
    return fact
