"""The star schema kept up to date while crime, arrest and victim rows arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.warehouse.dimensions import Dimensions, build_dimensions, dim_date, dim_station, dim_time
from starmart.plans.warehouse.fact import fact_rows
from starmart.plans.warehouse.incremental import new_members, refresh_fact_rows
from starmart.plans.warehouse.stored import FACT
from starmart.sources import SOURCE_SCHEMAS
from starmart.sources.storage import materialize
from starmart.sources.tables import Sources
from starmart.sources.versions import TableStore
from starmart.streaming.feed import run_to_end

#: The feeds that arrive row by row.
FEEDS = ("crimes", "arrests", "victims")
GROWING = ("location", "offense", "arrest", "victim")


def _start(store: TableStore, stations: DataFrame, parts: int) -> None:
    """Store empty feeds, the fixed dimensions and an empty fact as the first version."""
    spark = store.spark
    none = {name: spark.createDataFrame([], SOURCE_SCHEMAS[name]) for name in FEEDS}
    empty = Sources(**none, stations=stations)
    dims = build_dimensions(spark, empty)
    fixed = Dimensions(dim_date(spark), dim_time(spark), dim_station(stations), *(getattr(dims, name) for name in GROWING))
    tables = {name: store.write(name, rows, "case_number", parts) for name, rows in none.items()}
    tables |= {name: store.write(name, df) for name, df in fixed.as_tables().items()}
    tables[FACT] = store.write(FACT, fact_rows(empty, fixed), "case_number", parts)
    store.commit(tables)


def apply_batch(store: TableStore, feed: str, batch: DataFrame) -> None:
    """Add arriving rows of a feed, and compute the fact rows of their cases anew.

    Only the parts that hold these cases are read and written.  New dimension
    members are added after the stored ones, whose keys never change.  Rows that
    arrive again change nothing.
    """
    batch = materialize(batch, "batch")
    if batch.isEmpty():
        return
    tables = store.stored()
    tables[feed] = store.rewrite(feed, tables[feed], batch, lambda rows: rows.unionByName(batch).distinct())
    touched = store.parts_with(tables[feed], batch)
    stations = store.spark.createDataFrame([], SOURCE_SCHEMAS["stations"])  # their dimension is stored
    everything = Sources(*(store.read(tables[name], touched) for name in FEEDS), stations)
    none = {name: store.spark.createDataFrame([], SOURCE_SCHEMAS[name]) for name in FEEDS}
    new = Sources(**(none | {feed: batch}), stations=stations)

    def dimensions() -> Dimensions:
        return Dimensions(**{name: store.read(tables[f"dim_{name}"]) for name in Dimensions.NAMES})

    for name, members in new_members(dimensions(), everything, new).items():
        members = materialize(members, "members")
        if not members.isEmpty():
            tables[f"dim_{name}"] = store.append(f"dim_{name}", tables[f"dim_{name}"], members)
    dims = dimensions()
    tables[FACT] = store.rewrite(FACT, tables[FACT], batch, lambda rows: refresh_fact_rows(rows, everything, new, dims))
    store.commit(tables)
    store.forget()


def fact_maintenance_stream(
    spark: SparkSession,
    feed_dirs: dict[str, str],
    stations: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    parts: int = 16,
    files_per_batch: int = 1,
) -> TableStore:
    """Follow the three feeds in ``feed_dirs`` and return the store of the star, for ``open_star``.

    Each feed is a stream with a checkpoint of its own.  Every batch, of
    whichever feed, refreshes the cases that it names and switches to all changed
    tables at once.  Fact rows have no ``incident_key``, which a full load gives.
    ``parts`` is the number of parts of a new store; plan for some 256 MB each.
    """
    store = TableStore(spark, out_dir)
    if not store.versions():
        _start(store, stations, parts)
    for name in FEEDS:
        rows = spark.readStream.schema(SOURCE_SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch).parquet(feed_dirs[name])
        writer = rows.writeStream.foreachBatch(lambda batch, batch_id, name=name: apply_batch(store, name, batch))
        run_to_end(writer, os.path.join(checkpoint_dir, name))
    return store
