"""Incremental maintenance of the warehouse as new feed rows arrive.

Dimensions only grow: new attribute tuples are appended with keys after the
largest stored key, so fact rows already stored keep valid keys.  The fact
is refreshed case by case: every case touched by a new crime, arrest or
victim row is recomputed from all rows of that case, and its old rows are
replaced.  Untouched cases are not read again by the fact plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import extend_dense_key
from starmart.plans.warehouse import fact as F_
from starmart.plans.warehouse.dimensions import (
    LOCATION_ATTRS,
    LOCATION_ORDER,
    OFFENSE_ATTRS,
    VICTIM_ATTRS,
    ARREST_ATTRS,
    Dimensions,
    arrest_pairs,
    location_tuples,
)
from starmart.sources.catalog import DEFAULT_DATABASE
from starmart.sources.storage import materialize
from starmart.sources.tables import Sources


def extend_location(stored: DataFrame, crimes: DataFrame) -> DataFrame:
    """New place tuples of ``crimes`` keyed after the stored location members."""
    return extend_dense_key(stored.select(*LOCATION_ATTRS, "location_key"), location_tuples(crimes), "location_key", LOCATION_ORDER)


def extend_dim_location_table(spark: SparkSession, crimes_batch: DataFrame, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Append the batch's new place tuples to the stored ``dim_location``."""
    table = f"`{database}`.`dim_location`"
    new = extend_location(spark.table(table), crimes_batch)
    new.write.mode("append").format("parquet").saveAsTable(table)
    return spark.table(table)


def new_members(dims: Dimensions, everything: Sources, new: Sources) -> dict[str, DataFrame]:
    """The members that new feed rows add to each extracted dimension, keyed after the stored ones.

    Of ``everything``, only the rows of cases in ``new`` matter.
    """
    touched = _touched_cases(new)
    pairs = arrest_pairs(_only(everything.crimes, touched), _only(everything.arrests, touched))
    victims = extend_dense_key(
        dims.victim.select(*VICTIM_ATTRS, "victim_key"), new.victims.select(*VICTIM_ATTRS), "victim_key", VICTIM_ATTRS
    )
    return {
        "location": extend_location(dims.location, new.crimes),
        "offense": extend_dense_key(dims.offense, new.crimes.select(*OFFENSE_ATTRS), "offense_key", OFFENSE_ATTRS),
        "arrest": extend_dense_key(dims.arrest, pairs.select(*ARREST_ATTRS), "arrest_key", ARREST_ATTRS),
        "victim": victims.withColumn("is_victim", F.lit(True)).select(*dims.victim.columns),
    }


def extend_dimensions(dims: Dimensions, everything: Sources, new: Sources) -> Dimensions:
    """Dimensions grown by the members that new feed rows introduce."""
    grown = {name: getattr(dims, name).unionByName(members) for name, members in new_members(dims, everything, new).items()}
    return Dimensions(dims.date, dims.time, dims.station, **grown)


def _touched_cases(new: Sources) -> DataFrame:
    return (
        new.crimes.select("case_number")
        .unionByName(new.arrests.select("case_number"))
        .unionByName(new.victims.select("case_number"))
        .distinct()
    )


def _only(df: DataFrame, cases: DataFrame) -> DataFrame:
    """Rows of ``df`` whose case is in ``cases`` (NULL-safe: the NULL case too)."""
    c = cases.select(F.col("case_number").alias("_touched"))
    return df.join(c, df["case_number"].eqNullSafe(c["_touched"]), "left_semi")


def _except_cases(df: DataFrame, cases: DataFrame) -> DataFrame:
    c = cases.select(F.col("case_number").alias("_touched"))
    return df.join(c, df["case_number"].eqNullSafe(c["_touched"]), "left_anti")


def refresh_fact_rows(stored: DataFrame, everything: Sources, new: Sources, dims: Dimensions) -> DataFrame:
    """Fact rows after recomputing only the cases that ``new`` rows touch.

    ``everything`` holds all feed rows including the new ones; ``dims`` must
    already contain the new members (see ``extend_dimensions``).
    """
    touched = materialize(_touched_cases(new), "touched")
    scoped = Sources(
        crimes=_only(everything.crimes, touched),
        arrests=_only(everything.arrests, touched),
        victims=_only(everything.victims, touched),
        stations=everything.stations,
    )
    fresh = F_.fact_rows(scoped, dims)
    return _except_cases(stored.select(*F_.FACT_COLUMNS), touched).unionByName(fresh.select(*F_.FACT_COLUMNS))
