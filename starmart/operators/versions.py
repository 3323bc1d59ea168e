"""Record versions: current state, history and upserts keyed by a record id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Column) -> DataFrame:
    """One row per key: the row with the greatest ``order``.

    ``max_by`` is a partial aggregate, so rows are combined map-side before the
    shuffle and a key with very many versions stays cheap.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(f"`{c}`") for c in rest]), order).alias("_row")
    return df.groupBy(*keys).agg(best).select(*keys, "_row.*").select(*df.columns)


def upsert_latest(current: DataFrame, batch: DataFrame, key: str, order_of, within: Sequence[str] = ()) -> DataFrame:
    """Merge a batch into a current-state table: later versions win per key.

    ``order_of(df)`` returns the version order column of a DataFrame.  Stored
    rows are replaced only by strictly later versions; new keys are inserted.
    Applying the same batch twice gives the same table.

    ``within`` names columns that are the same in all versions of a key.  Rows
    are then shuffled by these alone, and the result is sorted by them.
    """
    both = current.unionByName(batch)
    if within:
        both = both.repartition(*within)
    return latest_per_key(both, [*within, key], order_of(both))


def validity_intervals(versions: DataFrame, key: str, valid_from: str, tiebreak: str) -> DataFrame:
    """Add ``valid_to`` (next version's start) and ``is_current`` per key."""
    w = Window.partitionBy(key).orderBy(F.col(valid_from), F.col(tiebreak))
    return versions.withColumn("valid_to", F.lead(valid_from).over(w)).withColumn(
        "is_current", F.col("valid_to").isNull()
    )
