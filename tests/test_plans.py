"""Physical plans keep to the shapes that scale: no Python evaluation, no
cartesian or nested-loop joins, and no funnelling of fact or location rows
into a single partition."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

from starmart.plans.spatial.geo import _located_current
from starmart.plans.reports.star_reports import case_totals
from starmart.plans.warehouse import fact
from starmart.plans.warehouse.dimensions import build_dimensions, location_tuples
from starmart.operators.grid import pairs_within
from starmart.sources import load_sources
from tests.conftest import data_root

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "SinglePartition")


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_shape(spark):
    src = load_sources(spark, os.path.join(data_root(), "sf0.001"))
    dims = build_dimensions(spark, src)
    plan = _physical(fact.fact_rows(src, dims))
    for word in FORBIDDEN:
        assert word not in plan, word
    staged = _physical(fact.staged_fact(src, dims))
    for word in FORBIDDEN:
        assert word not in staged, word


def test_location_and_proximity_plans(spark):
    src = load_sources(spark, os.path.join(data_root(), "sf0.001"))
    assert not any(w in _physical(location_tuples(src.crimes).distinct()) for w in FORBIDDEN)
    points = _located_current(src.crimes).select("crime_id", "x", "y")
    other = points.select("crime_id", "x", "y").toDF("other", "rx", "ry")
    plan = _physical(pairs_within(points, other, 100.0, "x", "y", "rx", "ry"))
    assert not any(w in plan for w in FORBIDDEN)


def test_scan_prunes_columns(spark):
    src = load_sources(spark, os.path.join(data_root(), "sf0.001"))
    plan = _physical(fact.date_time_pairs(src.crimes))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "occurred_text" in scan and "block_address" not in scan


def test_fact_reads_each_feed_once_for_known_cases(spark):
    """Beside it, only the rows without a case are read, for their times."""
    src = load_sources(spark, os.path.join(data_root(), "sf0.001"))
    dims = build_dimensions(spark, src)
    plan = _physical(fact.fact_rows(src, dims))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len([line for line in scans if "occurred_text" in line]) == 2
    assert len([line for line in scans if "arrested_text" in line]) == 1
    assert not [line for line in scans if "block_address" in line and "occurred_text" not in line]


def test_case_totals_count_a_case_once_in_each_total(spark):
    rng = random.Random(3)
    values = ([None, 2001, 2002], [None, 1, 2, 3], [None, "THEFT", "theft"])
    rows = [(f"C{rng.randrange(60)}", rng.random() < 0.2, *map(rng.choice, values)) for _ in range(300)]
    split = {"year": "by_year", "district": "by_district", "primary_type": "by_type"}
    df = spark.createDataFrame(rows, "case_number string, _arrest boolean, year int, district int, primary_type string")
    cases, arrested = defaultdict(set), defaultdict(set)
    for case, arrest, *attributes in rows:
        for way in itertools.product([True, False], repeat=3):
            total = (*way, *(value if used else None for value, used in zip(attributes, way)))
            cases[total].add(case)
            if arrest:
                arrested[total].add(case)
    totals = case_totals(df, split)
    assert sorted(map(tuple, totals.collect()), key=repr) == sorted(((*k, len(v), len(arrested[k])) for k, v in cases.items()), key=repr)
    plan = _physical(case_totals(df, split))
    assert "Expand" not in plan and plan.count(" Sort [") == 3 and plan.count("Exchange hashpartitioning") == 3
    assert case_totals(df.limit(0), split).count() == 0
