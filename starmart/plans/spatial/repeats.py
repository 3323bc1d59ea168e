"""Near repeats: how often like crimes follow each other nearby."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import parse_timestamp
from starmart.plans.records.current import current_crimes
from starmart.sources import read_source
from starmart.sources.storage import materialize

BAND_FEET = 100
_POINT = ("x", "y", "day")
#: A cell itself and one of each two opposite neighbours.
_HALF = [move for move in product((-1, 0, 1), repeat=3) if move >= (0, 0, 0)]


def count_pairs(records: DataFrame, by: list[str], feet: int, days: int) -> DataFrame:
    """(primary_type, distance_band, days_apart, pairs) of records with equal ``by``.

    Records of one place and day are one point with a weight, and points meet in
    cells of space and time just as large as the reach, so a crowded spot costs
    one point a day and a quiet cell next to nothing.  Of two neighbouring cells
    only one is copied to the other.  The copies far outgrow the table that they
    come from, whose size says nothing of theirs, so the join is always shuffled.
    """
    points = records.groupBy(*by, *_POINT).agg(F.count("*").alias("n"))
    sizes = {"cx": ("x", feet), "cy": ("y", feet), "ct": ("day", days + 1)}
    points = points.withColumns({cell: F.floor(F.col(c) / size) for cell, (c, size) in sizes.items()})
    moves = [F.struct(*[(F.col(c) + d).alias(c) for c, d in zip(sizes, move)], F.lit(move == (0, 0, 0)).alias("same")) for move in _HALF]
    other = points.withColumnsRenamed({c: f"_{c}" for c in (*_POINT, "n")})
    other = other.select(*by, *[f"_{c}" for c in (*_POINT, "n")], F.inline(F.array(*moves)))
    square = F.pow(F.col("x") - F.col("_x"), F.lit(2)) + F.pow(F.col("y") - F.col("_y"), F.lit(2))
    apart = F.abs(F.col("day") - F.col("_day"))
    later = F.struct(*_POINT) < F.struct(*[F.col(f"_{c}").alias(c) for c in _POINT])
    near = points.join(other.hint("merge"), [*by, *sizes]).where((square <= feet * feet) & (apart <= days) & (~F.col("same") | later))
    between = near.select(
        "primary_type",
        F.ceil(F.sqrt(square) / BAND_FEET).cast("int").alias("distance_band"),
        apart.cast("int").alias("days_apart"),
        (F.col("n") * F.col("_n")).alias("pairs"),
    )
    within = points.where("n > 1").selectExpr("primary_type", "0 AS distance_band", "0 AS days_apart", "n * (n - 1) div 2 AS pairs")
    return between.unionByName(within).groupBy("primary_type", "distance_band", "days_apart").agg(F.sum("pairs").alias("pairs"))


def near_repeats(crimes: DataFrame, feet: int = 1000, days: int = 14) -> DataFrame:
    """Pairs of current records of one type by distance band and days apart; records of one case are no pair."""
    current = current_crimes(crimes, "case_number", "occurred_text", "primary_type", "x", "y")
    day = F.unix_date(parse_timestamp("occurred_text").cast("date"))
    records = current.select("case_number", "primary_type", "x", "y", day.alias("day")).where("x IS NOT NULL AND y IS NOT NULL AND day IS NOT NULL")
    records = materialize(records, "near-repeats")
    every = count_pairs(records, ["primary_type"], feet, days)
    case = ["primary_type", "case_number"]
    repeated = records.groupBy(*case).agg(F.count("*").alias("n")).where("n > 1 AND case_number IS NOT NULL")
    same_case = count_pairs(records.join(repeated, case, "left_semi"), case, feet, days)
    both = every.unionByName(same_case.withColumn("pairs", -F.col("pairs")))
    return both.groupBy("primary_type", "distance_band", "days_apart").agg(F.sum("pairs").alias("pairs")).where("pairs > 0")


def near_repeat_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many pairs of like crimes lie how near in space and time."""
    return near_repeats(read_source(spark, source_dir, "crimes"))
