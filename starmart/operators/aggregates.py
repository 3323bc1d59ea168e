"""One row per key, and exact distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_on(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order_by`` values.

    Deterministic, unlike ``dropDuplicates``; the minimum of a struct is a
    partial aggregate, so a hot key is combined map-side before the shuffle.
    """
    rest = [c for c in df.columns if c not in keys]
    ordered = list(order_by) + [c for c in rest if c not in order_by]
    best = F.min(F.struct(*[F.col(c) for c in ordered])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*df.columns)


def count_distinct_by(df: DataFrame, by: str | Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Exact number of distinct non-NULL ``col`` values per group."""
    by = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*by).agg(F.count_distinct(col).alias(name or f"distinct_{col}"))
