"""Stored tables can be replaced in the same session, in a new one, and from themselves."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

import pytest
from pyspark.sql import functions as F

from starmart.plans.warehouse import loads
from starmart.sources import read_table, write_table
from tests.conftest import sf_dir

DATABASE = "replaced_tables"


def test_a_table_is_replaced_from_itself_and_older_results_stay_readable(spark):
    first = write_table(spark.range(3), "numbers", DATABASE)
    second = write_table(first.withColumn("id", F.col("id") + 10), "numbers", DATABASE)
    assert sorted(r.id for r in first.collect()) == [0, 1, 2]
    write_table(second.select("id", F.lit("x").alias("other")), "numbers", DATABASE)
    assert sorted(map(tuple, read_table(spark, "numbers", DATABASE).collect())) == [(10, "x"), (11, "x"), (12, "x")]
    with pytest.raises(Exception):
        write_table(spark.range(1).select(F.raise_error(F.lit("stopped")).alias("id")), "numbers", DATABASE)
    assert read_table(spark, "numbers", DATABASE).count() == 3


def test_a_new_session_replaces_the_tables_of_an_earlier_one(scratch_dir):
    script = textwrap.dedent(
        """
        import sys
        from pyspark.sql import SparkSession
        from starmart.plans.warehouse.dimensions import build_dim_station
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.sql.warehouse.dir", sys.argv[1]).getOrCreate())
        print("rows", build_dim_station(spark, sys.argv[2]).count())
        """
    )
    for _ in range(2):
        done = subprocess.run(
            [sys.executable, "-c", script, os.path.join(scratch_dir, "warehouse"), sf_dir("0.001")],
            capture_output=True, text=True, timeout=300, cwd=scratch_dir,
            env=os.environ | {"PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))},
        )
        assert "rows 23" in done.stdout, done.stderr[-2000:]


def test_a_stopped_load_goes_on_and_a_finished_one_starts_afresh(spark):
    source = sf_dir("0.001")
    loads.checkpointed_fact_load(spark, source, stop_after="fact_station")
    root = loads._unfinished_load(spark, source)
    written = lambda stage: os.path.getmtime(os.path.join(root, stage, "_SUCCESS"))
    before = written("fact_station")
    resumed = loads.checkpointed_fact_load(spark, source)
    assert written("fact_station") == before
    assert loads._unfinished_load(spark, source) != root
    whole = loads.fact_incident(spark, source)
    assert resumed.exceptAll(whole).isEmpty() and whole.exceptAll(resumed).isEmpty()
