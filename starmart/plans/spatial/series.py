"""Possible crime series: cases at one block address on (nearly) adjacent days.

Two cases are linked when rows of each share a block address and their dates
are at most one day apart; a series is a connected set of cases.  Instead of
pairing every two cases of a block (quadratic on a busy block), the days of
each block are cut into runs of consecutive days ("islands"); rows in one
island are all chained to each other, so each case is only linked to the
smallest case of every island it appears in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import parse_timestamp
from starmart.operators.graph import connected_components
from starmart.plans.records.current import current_crimes
from starmart.sources import read_source


def block_day_islands(rows: DataFrame) -> DataFrame:
    """(block_address, day, island) where an island is a run of consecutive days."""
    days = rows.select("block_address", "day").distinct()
    order = Window.partitionBy("block_address").orderBy("day")
    return days.withColumn(
        "island", F.date_sub("day", F.row_number().over(order).cast("int"))
    )


def series_components(crimes: DataFrame) -> DataFrame:
    occurred = parse_timestamp("occurred_text")
    rows = (
        current_crimes(crimes, "case_number", "block_address", "occurred_text")
        .where(F.col("case_number").isNotNull() & F.col("block_address").isNotNull() & occurred.isNotNull())
        .select("case_number", "block_address", occurred.cast("date").alias("day"))
        .distinct()
    )
    islands = block_day_islands(rows)
    members = rows.join(islands, ["block_address", "day"]).select("case_number", "block_address", "island").distinct()
    heads = members.groupBy("block_address", "island").agg(F.min("case_number").alias("head"))
    edges = members.join(heads, ["block_address", "island"]).where(F.col("case_number") != F.col("head")).select(
        F.col("case_number").alias("src"), F.col("head").alias("dst")
    )
    nodes = members.select(F.col("case_number").alias("id")).distinct()
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count("*").alias("series_size"))
    return (
        comps.join(sizes, "component")
        .where(F.col("series_size") >= 2)
        .select(F.col("id").alias("case_number"), F.col("component").alias("series_id"), "series_size")
    )


def case_series_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases linked into possible series, with the series id and size."""
    return series_components(read_source(spark, source_dir, "crimes"))
