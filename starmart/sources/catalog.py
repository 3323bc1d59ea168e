"""Catalog tables: the warehouse's persistent form."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.storage import file_system

DEFAULT_DATABASE = "crime_star"


def qualified(database: str | None, name: str) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the database when it does not exist yet."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


# Folders of table versions that this process has written, per application and table.
_VERSIONS: dict[tuple[str, str], list[str]] = {}


def write_table(df: DataFrame, name: str, database: str | None = DEFAULT_DATABASE) -> DataFrame:
    """Replace a table with ``df`` and return the stored table.

    Each version gets a folder of its own under the database's location, and
    the catalog entry is pointed at it once it is complete.  So ``df`` may read
    the table that it replaces, a failed write leaves the old version in place,
    and folders left by other sessions never stand in the way.  The version
    before stays until the next replacement, for DataFrames already handed out.
    """
    spark = df.sparkSession
    if database:
        ensure_database(spark, database)
    table = qualified(database, name)
    root = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    location = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(location)
    exists = spark.catalog.tableExists(table)
    if exists and spark.table(table).schema == spark.read.parquet(location).schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=location, source="parquet")
    versions = _VERSIONS.setdefault((spark.sparkContext.applicationId, table), [])
    versions.append(location)
    while len(versions) > 2:
        store, old = file_system(spark, versions.pop(0))
        store.delete(old, True)
    return spark.table(table)


def read_table(spark: SparkSession, name: str, database: str | None = DEFAULT_DATABASE) -> DataFrame:
    """Scan a catalog table."""
    return spark.table(qualified(database, name))
