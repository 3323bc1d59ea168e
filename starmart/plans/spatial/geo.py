"""Proximity questions over map coordinates (feet) of crimes and stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import distance
from starmart.operators.graph import connected_components
from starmart.operators.grid import nearest_site, pairs_within
from starmart.operators.joins import broadcast_if_small
from starmart.plans.records.current import current_crimes
from starmart.plans.warehouse.dimensions import dim_location
from starmart.sources import load_sources, read_source


def _located_current(crimes: DataFrame) -> DataFrame:
    return current_crimes(crimes, "x", "y").where(F.col("x").isNotNull() & F.col("y").isNotNull())


def nearest_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearest police station of every current crime record with coordinates."""
    src = load_sources(spark, source_dir)
    points = _located_current(src.crimes).select("crime_id", "x", "y")
    found = nearest_site(points, src.stations, ["district_text", "name"], cell=4096.0)
    return found.select(
        "crime_id",
        F.col("nearest.district_text").alias("district_text"),
        F.col("nearest.name").alias("name"),
        F.col("nearest.distance").alias("distance_ft"),
    )


def crimes_near_stations(spark: SparkSession, source_dir: str, radius: float = 1000.0) -> DataFrame:
    """Current crime records within ``radius`` feet of each station."""
    src = load_sources(spark, source_dir)
    points = _located_current(src.crimes).select("x", "y")
    stations = src.stations.select("district_text", "name", F.col("x").alias("sx"), F.col("y").alias("sy"))
    near = pairs_within(points, broadcast_if_small(stations), radius, "x", "y", "sx", "sy")
    counts = near.groupBy("district_text", "name").agg(F.count("*").alias("_n"))
    return src.stations.select("district_text", "name").join(counts, ["district_text", "name"], "left").select(
        "district_text", "name", F.coalesce("_n", F.lit(0).cast("bigint")).alias("crimes_within")
    )


def point_components(points: DataFrame, radius: float) -> DataFrame:
    """Components of distinct points chained within ``radius``.

    ``points`` has (x, y, node) with one row per distinct point, ``node`` a
    comparable id.  Returns (node, component) with the smallest node id of
    each component.
    """
    right = points.select(F.col("x").alias("rx"), F.col("y").alias("ry"), F.col("node").alias("other"))
    links = pairs_within(points, right, radius, "x", "y", "rx", "ry").where(F.col("node") < F.col("other"))
    comps = connected_components(points.select(F.col("node").alias("id")), links.select(F.col("node").alias("src"), F.col("other").alias("dst")))
    return comps.select(F.col("id").alias("node"), "component")


def merge_nearby_locations(spark: SparkSession, source_dir: str, radius: float = 50.0) -> DataFrame:
    """Location members whose points chain together within ``radius`` feet."""
    members = dim_location(read_source(spark, source_dir, "crimes")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    points = members.groupBy("x", "y").agg(F.min("location_key").alias("node"))
    comps = point_components(points, radius)
    labelled = members.join(points, ["x", "y"]).join(comps, "node").select("location_key", F.col("component").alias("component_id"))
    sizes = labelled.groupBy("component_id").agg(F.count("*").alias("members"))
    return labelled.join(sizes, "component_id").select("location_key", "component_id", "members")


def density_hotspots(spark: SparkSession, source_dir: str, radius: float = 100.0, min_points: int = 30) -> DataFrame:
    """Density-based clusters (DBSCAN) of current crime records.

    Records at the same point are merged into one weighted point first, so
    neighbour counting and linking run over distinct points only.
    """
    located = _located_current(read_source(spark, source_dir, "crimes")).select("crime_id", "x", "y")
    points = located.groupBy("x", "y").agg(F.count("*").alias("w"), F.min("crime_id").alias("node"))
    right = points.select(F.col("x").alias("rx"), F.col("y").alias("ry"), F.col("w").alias("rw"), F.col("node").alias("other"))
    near = pairs_within(points, right, radius, "x", "y", "rx", "ry").withColumn("d", distance("x", "y", "rx", "ry"))
    density = near.groupBy("node").agg(F.sum("rw").alias("_within"))
    cores = points.join(density, "node").where(F.col("_within") >= min_points).select("x", "y", "node")
    core_right = cores.select(F.col("x").alias("rx"), F.col("y").alias("ry"), F.col("node").alias("other"))
    links = pairs_within(cores, core_right, radius, "x", "y", "rx", "ry").where(F.col("node") < F.col("other"))
    comps = connected_components(cores.select(F.col("node").alias("id")), links.select(F.col("node").alias("src"), F.col("other").alias("dst")))
    core_cluster = cores.join(comps.select(F.col("id").alias("node"), F.col("component").alias("cluster_id")), "node")
    # Border points: the cluster of the nearest core point within the radius.
    border_cands = pairs_within(
        points.select("x", "y", "node"),
        core_cluster.select(F.col("x").alias("rx"), F.col("y").alias("ry"), "cluster_id"),
        radius,
        "x",
        "y",
        "rx",
        "ry",
    )
    border = border_cands.groupBy("node").agg(
        F.min(F.struct(distance("x", "y", "rx", "ry").alias("d"), F.col("cluster_id"))).alias("_best")
    ).select("node", F.col("_best.cluster_id").alias("_border_cluster"))
    point_cluster = (
        points.select("x", "y", "node")
        .join(core_cluster.select("node", "cluster_id"), "node", "left")
        .join(border, "node", "left")
        .select(
            "x",
            "y",
            F.col("cluster_id").isNotNull().alias("is_core"),
            F.coalesce("cluster_id", "_border_cluster").alias("cluster_id"),
        )
    )
    return located.join(point_cluster, ["x", "y"]).select("crime_id", "cluster_id", "is_core")
