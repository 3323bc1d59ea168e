"""Patrol zones: k-means clusters of current crime locations."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.records.current import current_crimes
from starmart.sources import read_source


def crime_zones(crimes: DataFrame, k: int = 25, seed: int = 7) -> DataFrame:
    """Assign every located current record to one of ``k`` zones.

    Spark ML's k-means (k-means|| initialisation) runs distributed; the only
    data on the driver are the ``k`` centres.  Coordinates are in feet on
    both axes, so no scaling is needed.
    """
    points = current_crimes(crimes, "x", "y").where(F.col("x").isNotNull() & F.col("y").isNotNull()).select("crime_id", "x", "y")
    features = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        points.withColumns({"x": F.col("x").cast("double"), "y": F.col("y").cast("double")})
    )
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="zone", maxIter=40).fit(features)
    centres = model.clusterCenters()
    spark = crimes.sparkSession
    centre_df = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)], "zone int, center_x double, center_y double"
    )
    assigned = model.transform(features).select("crime_id", "x", "y", F.col("zone").cast("int").alias("zone"))
    return assigned.join(F.broadcast(centre_df), "zone").select("crime_id", "x", "y", "zone", "center_x", "center_y")


def kmeans_crime_zones(spark: SparkSession, source_dir: str, k: int = 25) -> DataFrame:
    """Current crime locations partitioned into ``k`` patrol zones."""
    return crime_zones(read_source(spark, source_dir, "crimes"), k)


