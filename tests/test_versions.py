"""Stored tables that change together, part by part."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

import pytest
from pyspark.sql import functions as F

from starmart.operators.versions import upsert_latest
from starmart.plans.records.current import current_crimes, merge_crimes, merge_into_store
from starmart.plans.warehouse.exports import same_rows
from starmart.sources import read_source
from starmart.sources.versions import TableStore, part_of
from tests.conftest import sf_dir


def _store(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    rows = spark.range(100).selectExpr("id", "id * 2 AS twice")
    store.commit({"numbers": store.write("numbers", rows, "id", 8), "names": store.write("names", spark.range(3))})
    return store


def test_a_change_rewrites_only_the_parts_of_its_keys(spark, scratch_dir):
    store = _store(spark, scratch_dir)
    before, keys = store.stored()["numbers"], spark.range(5, 7)
    changed = store.rewrite("numbers", before, keys, lambda rows: rows.where("id <> 5"))
    assert store.tables()["numbers"].count() == 100  # no reader sees it yet
    store.commit({"numbers": changed})
    now = store.stored()["numbers"]
    touched = {r[0] for r in keys.select(part_of("id", 8)).collect()}
    assert {p for p in before.folders if before.folders[p] != now.folders.get(p)} == touched
    assert sorted(r.id for r in store.tables()["numbers"].collect()) == [i for i in range(100) if i != 5]
    assert store.tables()["names"].count() == 3


def test_going_back_and_forgetting(spark, scratch_dir):
    store = _store(spark, scratch_dir)
    store.commit({"names": store.write("names", spark.range(9)), "numbers": store.write("numbers", spark.range(0).selectExpr("id", "id AS twice"), "id")})
    assert {k: t.count() for k, t in store.tables().items()} == {"numbers": 0, "names": 9}
    store.go_back()
    assert {k: t.count() for k, t in store.tables().items()} == {"numbers": 100, "names": 3}
    assert store.forget(keep=1) == [] and len(store.versions()) == 1
    assert {k: t.count() for k, t in store.tables().items()} == {"numbers": 100, "names": 3}
    with pytest.raises(LookupError):
        store.go_back()


def test_a_change_that_another_one_overtook_fails(spark, scratch_dir):
    store = _store(spark, scratch_dir)
    seen = store.versions()[-1]
    store.commit({"names": store.write("names", spark.range(4))}, after=seen)
    with pytest.raises(RuntimeError):
        store.commit({"names": store.write("names", spark.range(5))}, after=seen)
    assert store.tables()["names"].count() == 4


def test_a_later_process_reads_and_undoes_but_removes_nothing(spark, scratch_dir):
    store = _store(spark, scratch_dir)
    store.commit({"names": store.write("names", spark.range(9))})
    script = textwrap.dedent(
        """
        import sys
        from pyspark.sql import SparkSession
        from starmart.sources.versions import TableStore
        spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.sql.warehouse.dir", sys.argv[1] + "-w").getOrCreate()
        store = TableStore(spark, sys.argv[1])
        store.go_back()
        store.register("later")
        print("rows", spark.table("later.names").count(), spark.table("later.numbers").count(), len(store.forget(keep=1)))
        """
    )
    env = os.environ | {"PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    done = subprocess.run([sys.executable, "-c", script, store.root], capture_output=True, text=True, timeout=300, cwd=scratch_dir, env=env)
    assert "rows 3 100 3" in done.stdout, done.stderr[-2000:]  # two versions and the nine names
    assert store.tables()["names"].count() == 3


def test_merging_records_again_or_out_of_order_changes_nothing(spark, scratch_dir):
    crimes = read_source(spark, sf_dir("0.001"), "crimes")
    store = TableStore(spark, os.path.join(scratch_dir, "records"))
    thirds = [crimes.where(F.pmod(F.xxhash64("updated_text"), F.lit(3)) == i) for i in range(3)]
    for part in (thirds[2], thirds[0], thirds[1], thirds[0]):
        merged = merge_into_store(store, part)
    assert same_rows(merged, current_crimes(crimes))


def test_merging_rewrites_only_the_parts_of_its_keys(spark, scratch_dir):
    store = _store(spark, scratch_dir)
    before = store.stored()["numbers"]
    new = spark.createDataFrame([(5, 0), (6, 100), (None, 1)], "id bigint, twice bigint")

    def greatest(stored, rows):
        return upsert_latest(stored, rows, "id", lambda df: F.col("twice"), ["part", "piece"])

    for _ in range(2):  # merging the rows again changes nothing
        now = store.merge("numbers", store.stored()["numbers"], new, greatest)
        store.commit({"numbers": now})
        rows = {r.id: r.twice for r in store.tables()["numbers"].collect()}
        assert rows == {i: 2 * i for i in range(100)} | {6: 100, None: 1}
    touched = {r[0] for r in new.select(part_of("id", 8)).collect()}
    assert {p for p in range(8) if before.folders.get(p) != now.folders.get(p)} == touched
    assert store.tables()["numbers"].columns == ["id", "twice"]


def test_current_records_are_merged_and_stored_with_one_shuffle(spark, scratch_dir, monkeypatch):
    crimes = current_crimes(read_source(spark, sf_dir("0.001"), "crimes"))
    store, plans = TableStore(spark, os.path.join(scratch_dir, "records")), []

    def planned(*args):
        merged = merge_crimes(*args)
        plans.append(merged._jdf.queryExecution().executedPlan().toString())
        return merged

    monkeypatch.setattr("starmart.plans.records.current.merge_crimes", planned)
    merge_into_store(store, crimes.where("crime_id % 2 = 0"))
    merge_into_store(store, crimes)
    assert [plan.count("Exchange") for plan in plans] == [1]
