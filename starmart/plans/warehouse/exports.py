"""CSV exchange: reading the city's CSV exports and exporting the warehouse."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.warehouse.dimensions import build_dimensions
from starmart.plans.warehouse.fact import fact_incident
from starmart.sources import CSV_HEADERS, SOURCE_SCHEMAS, load_sources, read_csv, scratch_path, write_csv
from starmart.sources.tables import Sources


def read_exports(spark: SparkSession, export_dir: str, keep: tuple[str, ...] = ()) -> Sources:
    """The four feeds from headered CSV folders ``<export_dir>/<feed>``.

    Columns bind by header name (any case, any order); unknown columns are
    ignored and every value is converted to its declared type, NULL when it
    does not fit.  Empty text is NULL.
    """
    tables = {
        name: read_csv(spark, os.path.join(export_dir, name), SOURCE_SCHEMAS[name], CSV_HEADERS[name], keep, True)
        for name in ("crimes", "arrests", "victims", "stations")
    }
    return Sources(**tables)


def compare_rows(a: DataFrame, b: DataFrame) -> tuple[int, bool]:
    """How many rows ``a`` has, and whether ``b`` holds the same multiset of rows (NULLs equal).

    Columns are matched by name.  Each side is read and shuffled once.
    """
    columns = [F.col(f"`{c}`") for c in a.columns]
    one, none = F.lit(1), F.lit(0)
    both = a.select(*columns, one.alias("_in_a"), none.alias("_in_b")).union(b.select(*columns, none, one))
    counts = both.groupBy(*columns).agg(F.sum("_in_a").alias("_in_a"), F.sum("_in_b").alias("_in_b"))
    rows, different = counts.agg(F.sum("_in_a"), F.count_if(F.col("_in_a") != F.col("_in_b"))).first()
    return rows or 0, different == 0


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two DataFrames hold the same multiset of rows; see ``compare_rows``."""
    return compare_rows(a, b)[1]


def export_tables(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table as headered CSV under ``root/<name>`` and verify the read-back.

    Returns (table_name, rows, round_trip): rows written, and whether reading
    the folder with the table's own types gives the same rows.
    """
    spark = next(iter(tables.values())).sparkSession
    results = []
    for name, df in tables.items():
        path = os.path.join(root, name)
        write_csv(df, path)
        back = read_csv(spark, path, df.schema)
        results.append((name, *compare_rows(df, back)))
    return spark.createDataFrame(results, "table_name string, rows bigint, round_trip boolean")


def export_star_csv(spark: SparkSession, source_dir: str, export_root: str | None = None) -> DataFrame:
    """Export the eight warehouse tables as CSV folders and check each round trip."""
    src = load_sources(spark, source_dir)
    dims = build_dimensions(spark, src)
    tables = dict(dims.as_tables())
    tables["fact_incident"] = fact_incident(src, dims)
    return export_tables(tables, export_root or scratch_path(spark, "export"))
