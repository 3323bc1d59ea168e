"""Read the four feeds from a folder of parquet tables with declared types."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from starmart.sources.schemas import SOURCE_SCHEMAS


@dataclass(frozen=True)
class Sources:
    """The four raw feeds of one load."""

    crimes: DataFrame
    arrests: DataFrame
    victims: DataFrame
    stations: DataFrame


def read_source(spark: SparkSession, source_dir: str, name: str, wall_clock: bool = False) -> DataFrame:
    """Scan ``<source_dir>/<name>.parquet`` with the feed's declared schema.

    Parquet binds the declared columns by name, so extra columns are skipped
    and Catalyst prunes unused ones at the scan.  With ``wall_clock``,
    timestamps are read as the local times that the feed means, whatever the
    session's time zone, to be compared with times in text.
    """
    schema = SOURCE_SCHEMAS[name]
    if wall_clock:
        local = {TimestampType(): TimestampNTZType()}
        schema = StructType([StructField(f.name, local.get(f.dataType, f.dataType)) for f in schema.fields])
    return spark.read.schema(schema).parquet(os.path.join(source_dir, f"{name}.parquet"))


def load_sources(spark: SparkSession, source_dir: str) -> Sources:
    """All four feeds of a source folder."""
    return Sources(*(read_source(spark, source_dir, n) for n in ("crimes", "arrests", "victims", "stations")))
