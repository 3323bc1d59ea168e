"""Reading document tables and telling their documents apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan `<source_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def identified(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The columns (doc_id, text), with one row for each id and no nulls.

    Rows without an id are left out, since no result could name them.  A null
    text is empty.  Rows that repeat an id are one document, with the greatest
    of their texts.  Any other column is ignored, whatever its name.
    """
    rows = docs.select(
        F.col(f"`{id_column}`").alias("doc_id"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text")
    ).where(F.col("doc_id").isNotNull())
    repeated = rows.groupBy("doc_id").count().where("count > 1")
    return rows if repeated.isEmpty() else rows.groupBy("doc_id").agg(F.max("text").alias("text"))
