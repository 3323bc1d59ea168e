"""The crime feed as a stream, and the idempotent micro-batch sink."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.schemas import SOURCE_SCHEMAS
from starmart.sources.storage import path_exists


def crime_stream(spark: SparkSession, feed_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the parquet files arriving in ``feed_dir`` (declared crime schema)."""
    return (
        spark.readStream.schema(SOURCE_SCHEMAS["crimes"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed_dir)
    )


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``path/batch_id=<id>``, replacing a replay."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema=None, before: int | None = None) -> DataFrame | None:
    """Rows written by earlier batches (all, or those before ``before``)."""
    if not path_exists(spark, path):
        return None
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # the first batch was stopped before it wrote a row
            return None
        raise
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def run_to_end(writer, checkpoint_dir: str) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
