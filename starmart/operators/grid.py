"""Proximity joins on planar points through a uniform grid.

Points within distance r of each other lie in the same or adjacent cells of a
grid of width r, so "pairs within r" becomes an equi-join on cell ids after
one side is repeated into its 3 x 3 neighbourhood.  Duplicate points should be
merged (with a multiplicity) before pairing, so a crowded spot costs one
point, not one per record.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import distance, grid_cell
from starmart.operators.joins import broadcast_if_small
from starmart.sources.storage import materialize


def _offsets():
    return F.array(*[F.lit(i) for i in (-1, 0, 1)])


def with_cell(df: DataFrame, x: str, y: str, size: float, prefix: str = "") -> DataFrame:
    return df.withColumns({f"{prefix}cx": grid_cell(x, size), f"{prefix}cy": grid_cell(y, size)})


def around_cells(df: DataFrame, x: str, y: str, size: float) -> DataFrame:
    """Repeat each row into the 3 x 3 cells around its own (columns cx, cy)."""
    return (
        df.withColumn("_dx", F.explode(_offsets()))
        .withColumn("_dy", F.explode(_offsets()))
        .withColumn("cx", grid_cell(x, size) + F.col("_dx"))
        .withColumn("cy", grid_cell(y, size) + F.col("_dy"))
        .drop("_dx", "_dy")
    )


def pairs_within(left: DataFrame, right: DataFrame, radius: float, lx="x", ly="y", rx="rx", ry="ry") -> DataFrame:
    """All (left, right) row pairs whose points lie within ``radius`` (inclusive).

    Column names of the two sides must differ.  ``right`` is repeated into
    neighbouring cells, so pass the smaller side as ``right``.
    """
    a = with_cell(left, lx, ly, radius)
    b = around_cells(right, rx, ry, radius)
    joined = a.join(b, ["cx", "cy"]).drop("cx", "cy")
    return joined.where(distance(lx, ly, rx, ry) <= F.lit(float(radius)))


def nearest_site(
    points: DataFrame,
    sites: DataFrame,
    site_fields: list[str],
    px: str = "x",
    py: str = "y",
    sx: str = "x",
    sy: str = "y",
    cell: float = 4096.0,
) -> DataFrame:
    """For each point, the site at the smallest distance (exact).

    Sites are few and bounded (a station list): each site is repeated into the
    3 x 3 cells around it and grouped into one candidate list per cell, which
    is broadcast after a size check.  A point takes the best candidate of its
    cell; the answer is exact when that distance is at most the cell width
    (every site within it is a candidate).  Points left over try again with a
    cell twice as wide, until one cell spans the whole extent and every site
    is a candidate.  Ties go to the smaller ``site_fields`` values in order.

    Returns the point columns plus ``nearest`` = struct(distance, *site_fields).
    """
    ext = points.agg(F.min(px), F.max(px), F.min(py), F.max(py)).first()
    sext = sites.agg(F.min(sx), F.max(sx), F.min(sy), F.max(sy)).first()
    if ext[0] is None or sext[0] is None:
        types = "".join(f", {f}: {sites.schema[f].dataType.simpleString()}" for f in site_fields)
        return points.withColumn("nearest", F.lit(None).cast(f"struct<distance: double{types}>"))
    span = math.hypot(max(ext[1], sext[1]) - min(ext[0], sext[0]), max(ext[3], sext[3]) - min(ext[2], sext[2]))
    site_struct = F.struct(F.col(sx).cast("double").alias("sx"), F.col(sy).cast("double").alias("sy"), *[F.col(f) for f in site_fields])
    results = []
    remaining = points
    size = float(cell)
    while True:
        last = size >= span
        per_cell = (
            around_cells(sites.select(site_struct.alias("s"), sx, sy), sx, sy, size)
            .groupBy("cx", "cy")
            .agg(F.collect_list("s").alias("_cands"))
        )
        located = with_cell(remaining, px, py, size)
        joined = located.join(broadcast_if_small(per_cell), ["cx", "cy"], "left").drop("cx", "cy")
        scored = F.transform(
            F.coalesce(F.col("_cands"), F.array()),
            lambda s: F.struct(
                F.hypot(F.col(px).cast("double") - s["sx"], F.col(py).cast("double") - s["sy"]).alias("distance"),
                *[s[f].alias(f) for f in site_fields],
            ),
        )
        best = joined.withColumn("nearest", F.array_min(scored)).drop("_cands")
        exact = F.col("nearest").isNotNull() & (F.col("nearest.distance") <= F.lit(size))
        if last:
            results.append(best)
            break
        results.append(best.where(exact))
        remaining = materialize(best.where(~exact | F.col("nearest").isNull()).drop("nearest"), "nearest")
        if remaining.limit(1).count() == 0:
            break
        size *= 2.0
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
