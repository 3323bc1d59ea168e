"""Joins of the warehouse load: business-key attaches and key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side (estimated bytes) shipped whole to every executor.  Above it a
# lookup falls back to a shuffled sort-merge join.  The estimate of a stored
# table is the size of its compressed files, and the rows built from them in
# memory can take ten times as much.
BROADCAST_MAX_BYTES = 8 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (no job runs).

    For materialised dimensions (parquet files written by this package) it is
    bounded by the files' size; for generated ranges it is exact.
    """
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    size = stats.sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its size estimate is at most ``max_bytes``.

    Larger inputs are returned unmarked, so Spark plans a shuffled join, and
    adaptive execution may still switch to a broadcast if the runtime size of
    the shuffled side turns out small.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    key: str,
    broadcast: bool = True,
) -> DataFrame:
    """Resolve a composite natural key to a surrogate key (left join, ``=``).

    A row whose attributes have any NULL, or that matches no member, gets a
    NULL key: plain equality never matches NULL.
    """
    right = dim.select(*[F.col(c).alias(f"_dim_{c}") for c in on], F.col(key).alias(f"_dim_{key}"))
    if broadcast:
        right = broadcast_if_small(right)
    cond = [F.col(c) == F.col(f"_dim_{c}") for c in on]
    joined = df.join(right, on=cond, how="left")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns if c != key], F.col(f"_dim_{key}").alias(key))


def expand_dimension(fact: DataFrame, dim: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Fetch dimension attributes by surrogate key (left join)."""
    return fact.join(broadcast_if_small(dim.select(key, *attrs)), on=key, how="left")


def attach_group_measure(df: DataFrame, by: str | Sequence[str], agg: Column) -> DataFrame:
    """Join a group's aggregate back to each of its rows."""
    by = [by] if isinstance(by, str) else list(by)
    return df.join(df.groupBy(*by).agg(agg), on=by, how="left")
