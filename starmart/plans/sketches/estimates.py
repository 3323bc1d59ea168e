"""Approximate distinct counts, heavy hitters and stratified samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources import read_source


def approx_distinct_cases_by_district(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cases per district (fixed memory per group)."""
    crimes = read_source(spark, source_dir, "crimes")
    return crimes.groupBy("district").agg(F.approx_count_distinct("case_number", rsd).alias("approx_cases"))


def heavy_hitter_blocks(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Block addresses holding at least ``share`` of all crime rows.

    Counts are combined map-side (partial aggregation) before the shuffle, so
    a block holding a large part of the feed reaches the reducers as one
    partial count per input partition.  The counts reported are exact, which
    is within any error bound asked of an approximate count.
    """
    crimes = read_source(spark, source_dir, "crimes")
    total = crimes.count()
    counts = crimes.where(F.col("block_address").isNotNull()).groupBy("block_address").agg(F.count("*").alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(share * total))


def uniform_hash(*cols, seed: int) -> F.Column:
    """A repeatable uniform number in [0, 1) from the row's values and a seed."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))


def stratified_sample(
    pairs: DataFrame, stratum: str, item: str, fraction: float = 0.01, seed: int = 17, slack: float = 6.0
) -> DataFrame:
    """Exactly max(1, round(fraction*m)) items per stratum of m distinct items.

    Every item draws a repeatable uniform number; a stratum keeps its k
    smallest.  To avoid sorting whole strata, only candidates below a
    threshold a few standard deviations above k/m are ranked; a stratum whose
    candidates fall short (vanishingly rare) ranks all of its items instead.
    """
    u = uniform_hash(F.col(stratum), F.col(item), seed=seed)
    drawn = pairs.select(stratum, item, u.alias("_u"))
    sizes = drawn.groupBy(stratum).agg(F.count("*").alias("_m")).withColumn(
        "_k", F.greatest(F.lit(1).cast("bigint"), F.round(F.col("_m") * fraction).cast("bigint"))
    )
    sizes = sizes.withColumn(
        "_cut", F.least(F.lit(1.0), (F.col("_k") + F.lit(slack) * F.sqrt("_k") + 10) / F.col("_m"))
    )
    # NULL strata must match themselves, so join with null-safe equality.
    with_size = drawn.join(sizes.withColumnRenamed(stratum, "_s"), drawn[stratum].eqNullSafe(F.col("_s"))).drop("_s")
    candidates = with_size.where(F.col("_u") <= F.col("_cut"))
    short = (
        candidates.groupBy(stratum).agg(F.count("*").alias("_c"), F.first("_k").alias("_k2"))
        .where(F.col("_c") < F.col("_k2"))
        .select(F.col(stratum).alias("_short"))
    )
    fallback = with_size.join(short, with_size[stratum].eqNullSafe(F.col("_short"))).drop("_short")
    pool = candidates.unionByName(fallback.where(F.col("_u") > F.col("_cut")))
    w = Window.partitionBy(stratum).orderBy("_u", item)
    return pool.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("_k")).select(stratum, item)


def sample_cases_by_district(spark: SparkSession, source_dir: str, seed: int = 17) -> DataFrame:
    """One percent of the cases of every district, drawn for manual review."""
    crimes = read_source(spark, source_dir, "crimes")
    pairs = crimes.where(F.col("case_number").isNotNull()).select("district", "case_number").distinct()
    return stratified_sample(pairs, "district", "case_number", 0.01, seed)
