"""Reliable staging storage for checkpoints and persisted stages.

Everything that outlives a task is written under the shared folder the
cluster names in ``spark.checkpoint.dir``, or else beside the session's
warehouse folder, which all executors share as well.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Base folder for checkpoints and staged data of this session."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "-staging"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whichever store ``path`` names."""
    store, hadoop_path = file_system(spark, path)
    return bool(store.exists(hadoop_path))


def scratch_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A path under the checkpoint root; a fresh sub-folder when ``unique``."""
    tail = list(parts) + ([uuid.uuid4().hex] if unique else [])
    return os.path.join(checkpoint_root(spark), *tail)


def checkpoint_stage(df: DataFrame, path: str) -> DataFrame:
    """Persist a stage as parquet and read it back, cutting its lineage.

    The stage is complete once Spark's ``_SUCCESS`` marker exists; a folder
    without it is a stage that stopped midway and is rewritten.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_complete(spark: SparkSession, path: str) -> bool:
    """Whether a persisted stage finished writing (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def materialize(df: DataFrame, *parts: str) -> DataFrame:
    """Write ``df`` as parquet under the checkpoint root and read it back.

    One pass over the plan (an RDD checkpoint would compute it twice), and
    the result's lineage starts at the stored files, so a lost executor
    re-reads files instead of recomputing upstream stages.
    """
    path = scratch_path(df.sparkSession, "materialized", *parts)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that stores tables as ``materialize`` does, and removes them at the end.

    What is needed longer must be stored elsewhere before the block ends.
    """
    root = scratch_path(spark, "temporary", name)

    def store(df: DataFrame) -> DataFrame:
        path = os.path.join(root, uuid.uuid4().hex)
        df.write.parquet(path)
        return spark.read.parquet(path)

    try:
        yield store
    finally:
        files, path = file_system(spark, root)
        files.delete(path, True)
