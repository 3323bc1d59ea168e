"""The small DataFrame operators, one behaviour each."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starmart.functions import convert_epoch, join_parts, timestamp_from_parts
from starmart.operators import (
    attach_group_measure,
    count_distinct_by,
    expand_dimension,
    filter_case,
    lookup_key,
    preview,
    recode,
    zero_if_unknown,
)
from starmart.sources import checkpoint_stage, date_spine, minute_spine, read_csv, write_csv
from starmart.sources.storage import stage_complete


def test_filters_and_recodes(spark):
    df = spark.createDataFrame([("A1", "Headquarters"), ("a1", "3"), (None, None)], "case_number string, d string")
    assert filter_case(df, "A1").count() == 1
    assert filter_case(df, None).count() == 0
    assert [r[0] for r in df.select(recode("d", {"Headquarters": "0"})).collect()] == ["0", "3", None]
    zeroed = spark.createDataFrame([(-1, 5), (3, 5)], "key bigint, m bigint").select(zero_if_unknown("m", "key"))
    assert [r[0] for r in zeroed.collect()] == [0, 5]


def test_joins(spark):
    left = spark.createDataFrame([("A", "x", None), ("B", "y", "q"), (None, "x", "p")], "case_number string, a string, b string")
    right = spark.createDataFrame([("A", 1), ("A", 2)], "case_number string, n int")
    dim = spark.createDataFrame([("x", None, 10), ("y", "q", 11)], "a string, b string, key bigint")
    keys = {(r.case_number, r.key) for r in lookup_key(left, dim, ["a", "b"], "key").collect()}
    assert keys == {("A", None), ("B", 11), (None, None)}
    fact = spark.createDataFrame([(11,), (-1,)], "key bigint")
    assert sorted((r.key, r.a) for r in expand_dimension(fact, dim, "key", ["a"]).collect()) == [(-1, None), (11, "y")]
    measured = attach_group_measure(right, "case_number", F.count("*").alias("rows"))
    assert {r.rows for r in measured.collect()} == {2}


def test_aggregates_and_preview(spark):
    df = spark.createDataFrame([("A", 1), ("A", 1), ("A", None), ("B", 2)], "c string, k int")
    counts = {r.c: r.distinct_k for r in count_distinct_by(df, "c", "k").collect()}
    assert counts == {"A": 1, "B": 1}
    assert [r.k for r in preview(spark.range(100).withColumnRenamed("id", "k"), ["k"], 3).collect()] == [0, 1, 2]


def test_generators_and_time_parts(spark):
    days = date_spine(spark, "2024-02-28", "2024-03-01")
    assert [str(r.day) for r in days.orderBy("day_index").collect()] == ["2024-02-28", "2024-02-29", "2024-03-01"]
    clock = minute_spine(spark)
    assert clock.count() == 1440 and clock.agg(F.max("hour"), F.max("minute")).first() == (23, 59)
    df = spark.createDataFrame([(2024, 2, 29, 18, 5), (2024, None, 1, 0, 0)], "y int, mo int, d int, h int, mi int")
    built = [r[0] for r in df.select(timestamp_from_parts("y", "mo", "d", "h", "mi")).collect()]
    assert str(built[0]) == "2024-02-29 18:05:00" and built[1] is None
    assert df.select(join_parts("-", "y", "mo", "d")).collect()[1][0] == "2024-1"
    assert spark.range(1).select(convert_epoch(F.lit(0), "timestamp").alias("t")).select(convert_epoch("t", "seconds")).first()[0] == 0


def test_csv_round_trip_and_staging(spark, scratch_dir):
    # Made-up values chosen to stress quoting, spaces and empty text.
    rows = [(" lead", "a,b", ""), ('say "hi"', None, "trail "), ("multi\nline", "x", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = os.path.join(scratch_dir, "csv")
    write_csv(df, path, headers={"a": "First Col"})
    back = read_csv(spark, path, df.schema, headers={"a": "FIRST COL"})
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    staged_path = os.path.join(scratch_dir, "stage")
    staged = checkpoint_stage(df, staged_path)
    assert staged.count() == 3 and stage_complete(spark, staged_path)
    assert not stage_complete(spark, os.path.join(scratch_dir, "missing"))
