"""Products of several tables per group, spread over tasks by the size of their result.

A group with 1,000 rows in each of three tables gives a billion rows.  Joined on
the group's key alone, one task would make them all.  Here the rows of a
crowded group in its largest table are dealt to as many shares as its result
needs, and its rows in the other tables are copied to each share.  In a left
join only the first table is dealt out, as copies of its rows would stay
unmatched in some shares.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import broadcast_if_small
from starmart.sources.storage import materialize

#: Rows that one task should make of one group.
ROWS_PER_TASK = 2_000_000

_SHARE = "_share"


def _shares(tables: Sequence[DataFrame], key: str, crowded: DataFrame, how: str, rows_per_task: int) -> DataFrame:
    """(_group, _dealt, _shares) of the groups that need several shares: the number of the table to deal out, and into how many."""
    few = broadcast_if_small(crowded.select(key))
    sizes = [
        t.join(few, key, "left_semi").groupBy(key).agg(F.count("*").alias("_size")).withColumn("_table", F.lit(i))
        for i, t in enumerate(tables)
    ]
    result = F.exp(F.sum(F.log("_size")))
    size = F.when(F.lit(how == "inner") | (F.col("_table") == 0), F.col("_size"))
    needed = (
        reduce(DataFrame.unionByName, sizes)
        .groupBy(F.col(key).alias("_group"))
        .agg(F.max_by("_table", size).alias("_dealt"), F.least(F.ceil(result / rows_per_task), F.max(size)).cast("int").alias("_shares"))
    )
    return materialize(needed.where("_shares > 1"), "shares")


def join_groups(
    tables: Sequence[DataFrame], key: str, crowded: DataFrame | None = None, how: str = "inner", rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Every combination of the rows that a group has in all tables.

    ``crowded`` has the ``key`` of every group whose result may exceed
    ``rows_per_task`` rows; without it, the tables are joined as they are.  With
    ``how="left"``, rows of the first table stay when others lack their group.
    The tables share no other column.
    """
    on = [key]
    shares = None if crowded is None else _shares(tables, key, crowded, how, rows_per_task)
    if shares is not None and not shares.isEmpty():
        on = [key, _SHARE]
        shares = broadcast_if_small(shares)
        dealt = []
        for i, table in enumerate(tables):
            own = F.array(F.pmod(F.xxhash64(*table.columns), F.col("_shares")).cast("int"))
            share = F.when(F.col("_shares").isNull(), F.array(F.lit(0))).when(F.col("_dealt") == i, own)
            rows = table.join(shares, table[key] == shares["_group"], "left")
            every = F.sequence(F.lit(0), F.col("_shares") - 1)
            dealt.append(rows.withColumn(_SHARE, F.explode(share.otherwise(every))).select(*table.columns, _SHARE))
        tables = dealt
    return reduce(lambda left, right: left.join(right, on, how), tables).drop(_SHARE)
