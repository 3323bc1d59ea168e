"""Estimates within their stated bounds, checked against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starmart.plans.reports.star_reports import _type_delays, approx_delay_quantiles_by_type
from starmart.plans.sketches import estimates
from starmart.plans.warehouse.loads import fact_without_key
from starmart.sources import read_source
from tests.conftest import sf_dir


def test_approx_distinct_cases_within_five_percent(spark):
    d = sf_dir("0.01")
    got = {r.district: r.approx_cases for r in estimates.approx_distinct_cases_by_district(spark, d).collect()}
    crimes = read_source(spark, d, "crimes")
    exact = {r[0]: r[1] for r in crimes.groupBy("district").agg(F.count_distinct("case_number")).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_heavy_hitter_blocks_bounds(spark):
    d = sf_dir("0.01")
    crimes = read_source(spark, d, "crimes")
    n = crimes.count()
    exact = {r[0]: r[1] for r in crimes.where("block_address IS NOT NULL").groupBy("block_address").count().collect()}
    got = {r.block_address: r.approx_rows for r in estimates.heavy_hitter_blocks(spark, d).collect()}
    for block, count in exact.items():
        if count >= 0.01 * n:
            assert block in got
    for block, approx in got.items():
        assert exact[block] >= 0.005 * n and abs(approx - exact[block]) <= 0.005 * n


def test_sample_cases_by_district_sizes(spark):
    d = sf_dir("0.01")
    crimes = read_source(spark, d, "crimes").where("case_number IS NOT NULL")
    strata = {r[0]: r[1] for r in crimes.select("district", "case_number").distinct().groupBy("district").count().collect()}
    got = {r[0]: r[1] for r in estimates.sample_cases_by_district(spark, d).groupBy("district").count().collect()}
    assert got == {k: max(1, int(math.floor(0.01 * m + 0.5))) for k, m in strata.items()}


def test_approx_delay_quantiles_rank_bounds(spark):
    d = sf_dir("0.001")
    fact, dims = fact_without_key(spark, d)
    values = {}
    for r in _type_delays(fact, dims).collect():
        values.setdefault(r.primary_type, []).append(r.minutes_to_arrest)
    for r in approx_delay_quantiles_by_type(spark, d).collect():
        vals = sorted(values[r.primary_type])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r.primary_type, q, v)
