"""Exact copies of texts, found by distributed radix partitioning.

All documents start as one group.  Each round splits every group by the next
bytes of its texts.  A document left alone in its group has no copy and drops
out; texts that end together within a group are equal.  Bytes are compared as
they are, so no digest stands in for a text, and each byte of a text takes
part in one round at most.  The blocks of bytes grow from round to round, so
the number of rounds grows with the logarithm of the longest copied text.

Only one row per group and task is shuffled to count the groups, however many
documents a group holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.documents import identified, read_table
from starmart.operators.joins import broadcast_if_small
from starmart.sources.storage import materialize, temporary_tables

FIRST_BLOCK_BYTES = 64
BLOCK_GROWTH = 4
LARGEST_BLOCK_BYTES = 1 << 24


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document that has exact copies, as (doc_id, keep_id, group_size).

    `keep_id` is the largest id of the group, the copy to keep.  Documents with
    a text of their own are not returned; empty and null texts are copies of
    each other.  Rows without an id are left out and repeated ids are one
    document (see `identified`); an empty table gives no rows.
    """
    texts = identified(docs, id_column, text_column).select("doc_id", F.col("text").cast("binary").alias("text"))
    groups_so_far, ended, begin, size = None, [], 1, FIRST_BLOCK_BYTES
    with temporary_tables(docs.sparkSession, "copies") as store:
        while groups_so_far is None or not groups_so_far.isEmpty():
            # Each round reads its block from the documents; only ids and groups are stored between rounds.
            blocks = texts.select(
                "doc_id", F.expr(f"substring(text, {begin}, {size})").alias("block"), (F.length("text") < begin + size).alias("ended")
            )
            if groups_so_far is None:
                blocks = blocks.withColumn("parent", F.lit(None).cast(texts.schema["doc_id"].dataType))
            else:
                blocks = blocks.join(broadcast_if_small(groups_so_far), "doc_id")
            groups = store(
                blocks.groupBy("parent", "block", "ended")
                .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                .where("group_size > 1")
            )
            same = F.expr("b.parent <=> g.parent AND b.block = g.block AND b.ended = g.ended")
            members = store(
                blocks.alias("b").join(broadcast_if_small(groups).alias("g"), same).select("doc_id", "g.keep_id", "group_size", "b.ended")
            )
            ended.append(members.where("ended").select("doc_id", "keep_id", "group_size"))
            groups_so_far = members.where("NOT ended").select("doc_id", F.col("keep_id").alias("parent"))
            begin, size = begin + size, min(size * BLOCK_GROWTH, LARGEST_BLOCK_BYTES)
        return materialize(reduce(DataFrame.unionByName, ended), "copies")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`docs` without the rows whose text a document of larger id repeats exactly.

    Where rows repeat an id, only its greatest text was compared, so only rows
    with that text go.
    """
    groups = copy_groups(docs, id_column, text_column)
    dropped = materialize(groups.where("doc_id <> keep_id").select(F.col("doc_id").alias(id_column)), "dropped")
    repeated = docs.groupBy(id_column).count().where("count > 1").select(id_column).join(dropped, id_column, "left_semi")
    repeated = materialize(repeated, "repeated")
    if repeated.isEmpty():
        return docs.join(broadcast_if_small(dropped), id_column, "left_anti")
    compared = identified(docs, id_column, text_column).join(repeated.withColumnRenamed(id_column, "doc_id"), "doc_id", "left_semi")
    compared = compared.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text"))
    same = (F.col(f"`{id_column}`") == F.col("_id")) & (F.coalesce(F.col(f"`{text_column}`"), F.lit("")) == F.col("_text"))
    return docs.join(dropped.join(repeated, id_column, "left_anti"), id_column, "left_anti").join(compared, same, "left_anti")


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each row of `documents`, the copy that stays, its group's size and its text's SHA-256."""
    docs = read_table(spark, source_dir, "documents")
    hashed = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return hashed.join(copy_groups(docs), "doc_id", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        "text_sha256",
    )
