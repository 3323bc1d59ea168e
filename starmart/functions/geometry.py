"""Planar geometry on map coordinates in feet."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distance(x1, y1, x2, y2) -> Column:
    """Euclidean distance between two points."""
    return F.hypot(_col(x1).cast("double") - _col(x2), _col(y1).cast("double") - _col(y2))


def grid_cell(c, size: float) -> Column:
    """Index of the grid cell of width ``size`` holding coordinate ``c``."""
    return F.floor(_col(c).cast("double") / F.lit(float(size))).cast("bigint")
