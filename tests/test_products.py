"""A crowded group's combinations are made by several tasks, and none is lost or repeated."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import functions as F

from starmart.operators.products import join_groups
from starmart.plans.warehouse import fact
from starmart.plans.warehouse.dimensions import Dimensions, build_dimensions
from starmart.plans.warehouse.exports import same_rows
from starmart.sources import load_sources
from starmart.sources.tables import Sources
from tests.conftest import sf_dir


@pytest.fixture()
def plain_shuffles(spark):
    """Leaves every shuffled partition a task of its own."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _largest_share(df) -> float:
    counts = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_combinations_of_groups(spark, how):
    tables = [
        spark.createDataFrame([(g, i) for g, n in sizes for i in range(n)], f"g string, {name} int")
        for name, sizes in (("a", [("x", 3), ("y", 50), ("z", 1), (None, 2)]), ("b", [("x", 2), ("y", 2), (None, 1)]), ("c", [("x", 40), ("y", 3)]))
    ]
    plain = reduce(lambda left, right: left.join(right, "g", how), tables)
    crowded = spark.createDataFrame([("x",), ("y",), ("z",), ("w",)], "g string")
    assert same_rows(join_groups(tables, "g", None, how), plain)
    assert same_rows(join_groups(tables, "g", crowded, how, rows_per_task=7), plain)


def test_a_crowded_case_is_spread_over_tasks(spark, plain_shuffles):
    """One made-up case gets 24 reports of different time and place, 12 arrests and 5 victims."""
    src = load_sources(spark, sf_dir("0.001"))
    case = F.lit("XX000001").alias("case_number")

    def made_up(df, n, **columns):
        rows = df.limit(1).crossJoin(spark.range(n).withColumnRenamed("id", "_i")).withColumns({"case_number": case, **columns})
        return df.limit(300).unionByName(rows.select(*df.columns))

    minute = F.format_string("03/04/2015 01:%02d:00 PM", F.col("_i"))
    crowded = Sources(
        made_up(src.crimes, 24, occurred_text=minute, block_address=F.format_string("011XX N %02d", F.col("_i"))),
        made_up(src.arrests, 12, arrested_text=minute, charge=F.col("_i").cast("string")),
        made_up(src.victims, 5, age_range=F.col("_i").cast("string")),
        src.stations,
    )
    dims = build_dimensions(spark, crowded)
    dims = Dimensions(**{name: getattr(dims, name).persist() for name in Dimensions.NAMES})
    rows = fact.fact_rows(crowded, dims, rows_per_task=5000)
    assert rows.where("case_number = 'XX000001'").count() == 24 * 24 * 12 * 12 * 5
    assert _largest_share(rows) < 0.4
    assert same_rows(rows, fact.fact_rows(crowded, dims))
