"""Surrogate keys, version order and graph components against brute force."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators import dense_key, distinct_on, unique_key
from starmart.operators.graph import connected_components
from starmart.operators.keys import extend_dense_key
from starmart.plans.sketches.estimates import stratified_sample


def _random_rows(n, seed=3):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        rows.append((rnd.choice([None, "a", "b", "B", " a"]), rnd.choice([None, 1, 2, 3]), rnd.choice([True, False, None])))
    return rows


def test_dense_key_equals_global_row_number(spark):
    rows = _random_rows(500)
    df = spark.createDataFrame(rows, "s string, i int, b boolean").distinct()
    order = ["s", "i", "b"]
    for parts in (1, 3, 7):
        keyed = dense_key(df.repartition(5), "k", order, partitions=parts)
        expected = df.withColumn(
            "k", F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])) - 1
        )
        assert sorted(map(tuple, keyed.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_dense_key_with_repeated_rows(spark):
    df = spark.createDataFrame([("x",), ("x",), (None,), ("a",)], "s string")
    keys = sorted((r.s, r.k) for r in dense_key(df, "k", ["s"], partitions=2).collect() if r.s is not None)
    assert [k for _, k in keys] == [1, 2, 3]


def test_unique_key_and_distinct_on(spark):
    df = spark.range(1000).repartition(4)
    ids = unique_key(df, "uid")
    assert ids.select("uid").distinct().count() == 1000
    pairs = spark.createDataFrame([(1, "b"), (1, "a"), (2, None), (2, "c")], "k int, v string")
    assert sorted(map(tuple, distinct_on(pairs, ["k"], ["v"]).collect())) == [(1, "a"), (2, None)]


def test_extend_dense_key_keeps_members(spark):
    stored = spark.createDataFrame([("a", None, 0), ("c", 1, 1)], "s string, i int, k bigint")
    cands = spark.createDataFrame([("a", None), ("b", 2), ("c", 1), ("0", None)], "s string, i int")
    new = sorted(map(tuple, extend_dense_key(stored, cands, "k", ["s", "i"]).collect()))
    assert new == [("0", None, 2), ("b", 2, 3)]


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    roots = {n: find(n) for n in nodes}
    low = {}
    for n, r in roots.items():
        low[r] = min(low.get(r, n), n)
    return {n: low[r] for n, r in roots.items()}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(5)
    nodes = list(range(300))
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(220)]
    edges += [(i, i + 1) for i in range(100, 160)]  # a long chain
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id long"),
        spark.createDataFrame(edges, "src long, dst long"),
    )
    assert dict(map(tuple, got.collect())) == _union_find(nodes, edges)


def test_stratified_sample_sizes(spark):
    rows = [(d, f"C{i:05d}") for d in (None, 1, 2) for i in range({None: 40, 1: 260, 2: 1750}[d])]
    pairs = spark.createDataFrame(rows, "district int, case_number string")
    drawn = stratified_sample(pairs, "district", "case_number", 0.01, seed=3)
    sizes = {r[0]: r[1] for r in drawn.groupBy("district").count().collect()}
    assert sizes == {None: 1, 1: 3, 2: 18}
    p = pairs.select(F.col("district").alias("d"), F.col("case_number").alias("c"))
    cond = drawn["district"].eqNullSafe(p["d"]) & (drawn["case_number"] == p["c"])
    assert drawn.join(p, cond, "left_anti").count() == 0
