"""CSV files with line breaks in their fields, read by one task and by many."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starmart.plans.warehouse import exports
from starmart.sources import read_csv, write_csv

SCHEMA = StructType([StructField("id", LongType()), StructField("note", StringType()), StructField("other", StringType())])


@pytest.fixture()
def small_ranges(spark):
    """Lets tasks read 4 kB of a file each."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    for name in names:
        spark.conf.set(name, "4096")
    yield
    for name in names:
        spark.conf.unset(name)


def _rows(seed, n=600):
    """Made-up notes with quotes, commas and line breaks, some longer than a range."""
    rng = random.Random(seed)
    parts = ['"', ",", "\n", "\r\n", "x", " ", "word ", '""', "é", "\n\n"]
    notes = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(n)]
    notes[7], notes[300], notes[301] = "line\n" * 4000, "\n" * 3000, None
    return [(i, note, rng.choice(["", None, " 007 ", "a\nb"])) for i, note in enumerate(notes)]


def _key(row):
    return row[0] is None, row[0] or 0, str(row)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_line_breaks_survive_when_many_tasks_read_one_file(spark, scratch_dir, small_ranges, seed):
    rows, path = _rows(seed), os.path.join(scratch_dir, "notes")
    write_csv(spark.createDataFrame(rows, SCHEMA), path, files=1)
    back = read_csv(spark, path, SCHEMA)
    assert spark.read.text(path).rdd.getNumPartitions() > 3
    assert sorted(map(tuple, back.collect()), key=_key) == sorted(rows, key=_key)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_files_of_other_writers(spark, scratch_dir, small_ranges, ending):
    """The rows are made up; headers come in another order and case, and a blank line follows them."""
    lines = ["OTHER,extra,ID,Note", "", '"a,b",1,5,plain', ' c ,2,x,"two', 'lines"', 'd,3,7,""', *(f"e{i},4,{i},n" for i in range(800))]
    path = os.path.join(scratch_dir, "file.csv")
    with open(path, "w", newline="") as f:
        f.write(ending.join(lines) + ending)
    back = sorted(map(tuple, read_csv(spark, path, SCHEMA).collect()), key=_key)
    expected = [(5, "plain", "a,b"), (None, f"two{ending}lines", " c "), (7, "", "d"), *((i, "n", f"e{i}") for i in range(800))]
    assert back == sorted(expected, key=_key)


def test_a_file_without_line_breaks_in_fields_and_an_empty_one(spark, scratch_dir, small_ranges):
    rows = [(i, f'say "{i}", then', None) for i in range(900)]
    for name, some in (("plain", rows), ("empty", [])):
        path = os.path.join(scratch_dir, name)
        write_csv(spark.createDataFrame(some, SCHEMA), path, files=1)
        assert sorted(map(tuple, read_csv(spark, path, SCHEMA).collect())) == some


def test_exported_tables_are_read_once_to_compare_them(spark, scratch_dir):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    table = spark.range(10).mapInArrow(counted, "id bigint")
    assert [tuple(r) for r in exports.export_tables({"ids": table}, scratch_dir).collect()] == [("ids", 10, True)]
    assert read.value == 20  # once to write them, once to compare them


def test_comparing_rows_counts_copies_and_nulls(spark):
    rows = lambda *ids: spark.createDataFrame([(i, None) for i in ids], "id int, text string")
    assert exports.compare_rows(rows(1, 1, 2), rows(2, 1, 1).select("text", "id")) == (3, True)
    assert exports.compare_rows(rows(1, 1, 2), rows(1, 2, 2)) == (3, False)
    assert exports.compare_rows(rows(), rows()) == (0, True)
    assert exports.compare_rows(rows(), rows(1)) == (0, False)
