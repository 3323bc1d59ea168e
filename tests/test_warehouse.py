"""Warehouse loads: repeatable keys, valid foreign keys, resumable staging."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F
from starmart.plans.records.current import tag_rows_unique_id
from starmart.plans.warehouse import exports, loads
from starmart.plans.warehouse.fact import KEY_COLUMNS
from starmart.plans.warehouse.stored import store_star, warehouse_store
from starmart.sources import CSV_HEADERS, load_sources, read_source, write_csv
from starmart.sources.storage import materialize
from starmart.sources.versions import TableStore
from tests.conftest import data_root, sf_dir

ODD = os.path.join(data_root(), "odd")

DIM_OF = {
    "time_key": "dim_time",
    "date_key": "dim_date",
    "location_key": "dim_location",
    "arrest_key": "dim_arrest",
    "station_key": "dim_station",
    "offense_key": "dim_offense",
    "victim_key": "dim_victim",
}


def test_build_warehouse_twice_gives_same_tables(spark):
    d = sf_dir("0.001")
    first = dict(map(tuple, loads.build_warehouse(spark, d, database="wh_a").collect()))
    second = dict(map(tuple, loads.build_warehouse(spark, d, database="wh_b").collect()))
    assert first == second and set(first) == set(loads.WAREHOUSE_TABLES)
    for t in loads.WAREHOUSE_TABLES:
        assert exports.same_rows(spark.table(f"wh_a.{t}"), spark.table(f"wh_b.{t}")), t
    fact = spark.table("wh_a.fact_incident")
    for key, dim in DIM_OF.items():
        orphans = fact.where(F.col(key) != -1).join(spark.table(f"wh_a.{dim}"), key, "left_anti")
        assert orphans.count() == 0, key
    assert fact.select("incident_key").distinct().count() == fact.count()
    assert fact.agg(F.min("incident_key"), F.max("incident_key")).first() == (0, fact.count() - 1)


def test_no_case_is_lost(spark):
    fact, _ = loads.fact_without_key(spark, ODD)
    crimes = read_source(spark, ODD, "crimes")
    assert crimes.select("case_number").distinct().join(fact, "case_number", "left_anti").where(
        "case_number IS NOT NULL"
    ).count() == 0
    for k in KEY_COLUMNS:
        assert fact.where(F.col(k).isNull()).count() == 0


def test_checkpointed_load_resumes(spark, scratch_dir):
    d = ODD
    stage_root = os.path.join(scratch_dir, "stages")
    partial = loads.checkpointed_fact_load(spark, d, stage_root=stage_root, database="wh_c", stop_after="fact_offense")
    assert partial.count() > 0
    # A stage cut off midway: a folder without its completion marker is redone.
    os.makedirs(os.path.join(stage_root, "fact_victim"))
    with open(os.path.join(stage_root, "fact_victim", "part-00000-broken.parquet"), "w") as fh:
        fh.write("not parquet")
    resumed = loads.checkpointed_fact_load(spark, d, stage_root=stage_root, database="wh_c")
    direct, _ = loads.incident_fact(spark, d)
    assert exports.same_rows(resumed, direct)


def test_export_round_trip(spark, scratch_dir):
    result = exports.export_star_csv(spark, ODD, os.path.join(scratch_dir, "export"))
    rows = {r.table_name: (r.rows, r.round_trip) for r in result.collect()}
    assert set(rows) == set(loads.WAREHOUSE_TABLES)
    assert all(ok for _, ok in rows.values())


def test_tag_rows_unique(spark):
    tagged = tag_rows_unique_id(spark, ODD)
    n = read_source(spark, ODD, "crimes").count()
    assert tagged.count() == n == tagged.select("row_uid").distinct().count()
    assert tagged.where("row_uid IS NULL").count() == 0


def test_exports_are_parsed_only_for_what_the_star_needs(spark, scratch_dir, monkeypatch):
    root, parsed = os.path.join(scratch_dir, "exports"), {}
    src = load_sources(spark, sf_dir("0.001"))
    for name, headers in CSV_HEADERS.items():
        write_csv(getattr(src, name), os.path.join(root, name), headers=headers)

    def recorded(df, *parts):
        parsed[parts[-1]] = df._jdf.queryExecution().executedPlan().toString()
        return materialize(df, *parts)

    monkeypatch.setattr(loads, "materialize", recorded)
    loads.warehouse_from_exports(spark, root, "wh_exports")
    assert "Case Number" in parsed["crimes"] and "Updated On" not in parsed["crimes"]
    whole = TableStore(spark, os.path.join(scratch_dir, "whole"))
    store_star(whole, exports.read_exports(spark, root))
    for name, table in warehouse_store(spark, "wh_exports").tables().items():
        assert exports.same_rows(table, whole.tables()[name]), name
