"""Proximity, density and series jobs against brute force on the odd tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from starmart.functions import parse_timestamp
from starmart.operators.grid import nearest_site
from starmart.plans.records.current import current_crimes
from starmart.plans.spatial import geo, repeats, series
from starmart.plans.warehouse.dimensions import dim_location
from starmart.sources import read_source
from tests.conftest import data_root

ODD = os.path.join(data_root(), "odd")


class UnionFind:
    def __init__(self, n):
        self.parent = list(range(n))

    def find(self, a):
        while self.parent[a] != a:
            self.parent[a] = self.parent[self.parent[a]]
            a = self.parent[a]
        return a

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def test_merge_nearby_locations(spark):
    members = dim_location(read_source(spark, ODD, "crimes")).where("x IS NOT NULL AND y IS NOT NULL")
    m = members.select("location_key", "x", "y").toPandas()
    xs, ys = m.x.to_numpy(float), m.y.to_numpy(float)
    uf = UnionFind(len(m))
    for i in range(len(m)):
        for j in np.nonzero(np.hypot(xs - xs[i], ys - ys[i]) <= 50)[0]:
            uf.union(i, int(j))
    m["root"] = [uf.find(i) for i in range(len(m))]
    m["component_id"] = m.groupby("root").location_key.transform("min")
    m["members"] = m.groupby("root").location_key.transform("size")
    want = m[["location_key", "component_id", "members"]].sort_values("location_key").to_numpy().tolist()
    got = geo.merge_nearby_locations(spark, ODD).toPandas().sort_values("location_key").to_numpy().tolist()
    assert got == want


def test_density_hotspots(spark):
    pts = current_crimes(read_source(spark, ODD, "crimes")).where("x IS NOT NULL AND y IS NOT NULL").select("crime_id", "x", "y").toPandas()
    X, Y, ids = pts.x.to_numpy(float), pts.y.to_numpy(float), pts.crime_id.to_numpy()
    n = len(pts)
    within = [np.hypot(X - X[i], Y - Y[i]) <= 100 for i in range(n)]
    core = np.array([w.sum() >= 30 for w in within])
    uf = UnionFind(n)
    core_idx = np.nonzero(core)[0]
    for i in core_idx:
        for j in core_idx[within[i][core_idx]]:
            uf.union(int(i), int(j))
    label = {}
    for i in core_idx:
        r = uf.find(int(i))
        label[r] = min(label.get(r, 1 << 62), int(ids[i]))
    cluster = [label[uf.find(i)] if core[i] else None for i in range(n)]
    for i in range(n):
        if core[i]:
            continue
        near = [(float(np.hypot(X[j] - X[i], Y[j] - Y[i])), cluster[j]) for j in core_idx if within[i][j]]
        if near:
            cluster[i] = min(near)[1]
    want = sorted(zip(ids.tolist(), cluster, core.tolist()))
    got = sorted((r.crime_id, r.cluster_id, r.is_core) for r in geo.density_hotspots(spark, ODD).collect())
    assert got == want


def test_case_series_components(spark):
    occ = parse_timestamp("occurred_text")
    rows = (
        current_crimes(read_source(spark, ODD, "crimes"))
        .where(F.col("case_number").isNotNull() & F.col("block_address").isNotNull() & occ.isNotNull())
        .select("case_number", "block_address", occ.cast("date").alias("day"))
        .distinct()
        .toPandas()
    )
    cases = sorted(rows.case_number.unique())
    index = {c: i for i, c in enumerate(cases)}
    uf = UnionFind(len(cases))
    rows["n"] = pd.to_datetime(rows.day).map(lambda d: d.toordinal())
    for _, g in rows.groupby("block_address"):
        vals = g.sort_values("n")[["n", "case_number"]].to_numpy().tolist()
        for i in range(len(vals)):
            j = i + 1
            while j < len(vals) and vals[j][0] - vals[i][0] <= 1:
                uf.union(index[vals[i][1]], index[vals[j][1]])
                j += 1
    comp = pd.DataFrame({"case_number": cases, "root": [uf.find(i) for i in range(len(cases))]})
    comp["series_id"] = comp.groupby("root").case_number.transform("min")
    comp["series_size"] = comp.groupby("root").case_number.transform("size")
    want = sorted(map(tuple, comp[comp.series_size >= 2][["case_number", "series_id", "series_size"]].to_numpy().tolist()))
    got = sorted(map(tuple, series.case_series_components(spark, ODD).collect()))
    assert got == want


def test_nearest_station_without_any_located_record(spark):
    points = spark.createDataFrame([(1, None, None)], "crime_id bigint, x int, y int")
    sites = spark.createDataFrame([("1", 5.0, 5.0)], "name string, x double, y double")
    (row,) = nearest_site(points, sites, ["name"]).select("crime_id", "nearest.name", "nearest.distance").collect()
    assert tuple(row) == (1, None, None)


def test_pairs_are_counted_once_whichever_cells_they_lie_in(spark):
    records = [(x, y, day) for x in (0, 90, 110, 210) for y in (-60, 5, 105) for day in (2, 3, 4, 7)] * 2
    table = spark.createDataFrame([("THEFT", *r) for r in records], "primary_type string, x int, y int, day int")
    counted = repeats.count_pairs(table, ["primary_type"], 100, 2)
    assert "Broadcast" not in counted._jdf.queryExecution().executedPlan().toString()
    near = Counter()
    for a, b in combinations(records, 2):
        apart = math.dist(a[:2], b[:2])
        if apart <= 100 and abs(a[2] - b[2]) <= 2:
            near[math.ceil(apart / 100), abs(a[2] - b[2])] += 1
    assert {(r.distance_band, r.days_apart): r.pairs for r in counted.collect()} == near
