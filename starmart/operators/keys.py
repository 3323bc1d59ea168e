"""Surrogate keys.

``dense_key`` numbers rows 0..n-1 in one global order without funnelling the
data through a single task: rows are range-partitioned on the order and
sorted within partitions; each row records its partition and its position
in it, and the rows are written once to the checkpoint folder.  A row's key
is then the number of rows in earlier partitions plus its position.  Keys
depend only on stored columns, so a recomputed task yields the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import estimated_bytes
from starmart.sources.storage import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits
_BYTES_PER_PARTITION = 128 * 1024 * 1024


def _ordering(order_by: Sequence) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def dense_key(df: DataFrame, name: str, order_by: Sequence, partitions: int | None = None) -> DataFrame:
    """Append ``name``: 0..n-1 in ascending ``order_by`` order, NULLs first.

    Equal sort values take consecutive keys in an arbitrary order.  Only the
    row count of each range partition (one number per partition) reaches the
    driver.
    """
    order = _ordering(order_by)
    if (partitions or 1 + estimated_bytes(df) // _BYTES_PER_PARTITION) > 1:
        # Range partitioning samples its input in a separate job first; store
        # the input once so the sample and the shuffle read files instead of
        # computing the upstream plan twice.  Its files also tell its true size.
        df = materialize(df, "keys", name, "input")
    if partitions is None:
        partitions = 1 + estimated_bytes(df) // _BYTES_PER_PARTITION
    mid = F.monotonically_increasing_id()
    ranged = (
        df.repartitionByRange(max(1, partitions), *order)
        .sortWithinPartitions(*order)
        .select(
            *[F.col(f"`{c}`") for c in df.columns],
            F.spark_partition_id().alias("_part"),
            mid.bitwiseAND((1 << _ROW_BITS) - 1).alias("_pos"),
        )
    )
    stored = materialize(ranged, "keys", name)
    sizes = dict(stored.groupBy("_part").count().collect())
    top = max(sizes) + 1 if sizes else 1
    offsets = [0] + list(accumulate(sizes.get(i, 0) for i in range(top)))[:-1]
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_part") + 1)
    return stored.select(
        *[F.col(f"`{c}`") for c in df.columns],
        (offset + F.col("_pos")).cast("bigint").alias(name),
    )


def unique_key(df: DataFrame, name: str) -> DataFrame:
    """Append a unique 64-bit id per row with no shuffle; ids have gaps."""
    return df.withColumn(name, F.monotonically_increasing_id())


def extend_dense_key(stored: DataFrame, candidates: DataFrame, name: str, order_by: Sequence[str]) -> DataFrame:
    """Members of ``candidates`` missing from ``stored``, keyed after its largest key.

    Membership compares every attribute with NULL-safe equality, so tuples
    with NULL attributes are recognised too.  New members are numbered
    max+1, max+2, ... in ``order_by`` order; existing keys never change.
    Returns only the new members (to append to the stored dimension).
    """
    attrs = [c for c in stored.columns if c != name]
    present = stored.select(*[F.col(c).alias(f"_s_{c}") for c in attrs])
    cond = None
    for c in attrs:
        e = F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        cond = e if cond is None else cond & e
    new = candidates.select(*attrs).distinct().join(present, cond, "left_anti")
    base = stored.agg(F.coalesce(F.max(name), F.lit(-1)).alias("_base"))
    offset = base.first()["_base"] + 1
    keyed = dense_key(new, "_rank", order_by)
    return keyed.select(*attrs, (F.lit(offset) + F.col("_rank")).cast("bigint").alias(name))
