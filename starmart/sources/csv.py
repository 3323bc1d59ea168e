"""Headered CSV exports: typed reads bound by header name, lossless writes.

A field in quotes may hold line breaks, so a line of the file need not be a
record, and a task that starts reading in the middle of a file can't tell by
itself.  It can once the quotes before its range are counted: an even number
means that it starts outside a field.  So one pass counts quotes per range, and
then every range is read by a task of its own from its first true record on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.sources.storage import materialize

# Written NULLs are empty unquoted fields and empty strings are quoted ("").
# On read, a marker that never occurs in data stands for NULL, so the parser
# keeps the two apart: an unquoted empty field is NULL and "" stays ''.
_READ_NULL_MARKER = "\u0000"
_WHITESPACE_KEPT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_READ_OPTIONS = {"nullValue": _READ_NULL_MARKER, "quote": '"', "escape": '"', **_WHITESPACE_KEPT}


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the lines of each range into records, from rows (value, file, block, inside).

    A record that a range only has a part of comes out with `begins` or `ends`
    false, for the other parts to be joined to it.
    """

    def rows(texts, place, first: bool, begins: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        header = np.zeros(len(texts), bool)
        header[:1] = first and place[1] == 0
        columns = [texts, pa.array([place[0]] * len(texts), pa.string()), pa.array(np.full(len(texts), place[1]))]
        return pa.RecordBatch.from_arrays([*columns, pa.array(header), pa.array(begins), pa.array(ends)], names)

    names = ["value", "file", "block", "header", "begins", "ends"]
    place, kept, first, inside = None, None, True, False  # kept: the lines of the last record so far

    def flush() -> Iterator[pa.RecordBatch]:
        if kept is not None and len(kept):
            text = pc.binary_join(pa.ListArray.from_arrays([0, len(kept)], kept), "\n")
            quotes = pc.sum(pc.count_substring(kept, '"')).as_py() + inside
            yield rows(text, place, first, np.array([not inside]), np.array([quotes % 2 == 0]))

    for batch in batches:
        if not batch.num_rows:
            continue
        blocks, files = batch.column("block").to_numpy(), batch.column("file").dictionary_encode().indices.to_numpy()
        cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(files) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            here = (batch.column("file")[int(a)].as_py(), int(blocks[a]))
            lines = batch.column("value").slice(int(a), int(b - a)).cast(pa.string())
            if here == place:
                lines = pa.concat_arrays([kept, lines])
            else:
                yield from flush()
                place, first, inside = here, True, batch.column("inside")[int(a)].as_py()
            quotes = pc.count_substring(lines, '"').to_numpy()
            outside = (np.cumsum(quotes) - quotes + inside) % 2 == 0
            starts = np.union1d([0], np.flatnonzero(outside)).astype(np.int32)
            done = starts[-1]
            if len(starts) > 1:
                texts = pc.binary_join(pa.ListArray.from_arrays(starts, lines.slice(0, done)), "\n")
                begins = np.ones(len(texts), bool)
                begins[0] = not inside
                yield rows(texts, place, first, begins, np.ones(len(texts), bool))
                first, inside = False, False
            kept = lines.slice(done)
    yield from flush()


def _split_into_records(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records of all files but their headers, each as one text."""
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = ranges.withColumn("inside", F.sum("quotes").over(earlier) % 2 == 1).where("inside").select("file", "block", "inside")
    # At most one row for each range, so it is small beside any input; a shuffled join would lose the order of lines.
    numbered = lines.join(F.broadcast(inside), ["file", "block"], "left")
    numbered = numbered.select("value", "file", "block", F.coalesce("inside", F.lit(False)).alias("inside"))
    schema = "value string, file string, block bigint, header boolean, begins boolean, ends boolean"
    parts = numbered.mapInArrow(_records, schema).where("NOT header OR NOT ends")
    whole = parts.where("begins AND ends").select("value")
    # A record that lies in several ranges: its first part is followed by those that don't begin one.
    so_far = Window.partitionBy("file").orderBy("block", "begins")
    torn = parts.where("NOT (begins AND ends)").withColumn("record", F.count_if("begins").over(so_far))
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("block", "begins", "value"))), lambda part: part["value"])
    mended = torn.groupBy("file", "record").agg(F.array_join(in_order, "\n").alias("value"), F.max("header").alias("header"))
    return whole.unionByName(mended.where("NOT header").select("value"))


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    """All fields of the files as text, in columns named by the header."""
    reader = spark.read.options(header=True, inferSchema=False, **_READ_OPTIONS)
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    inner_return = F.locate("\r", F.col("value")).between(1, F.length("value") - 1)
    breaks = F.max((quotes % 2 == 1) | inner_return).alias("breaks")
    ranges = materialize(lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"), breaks), "csv")
    if ranges.where("breaks").isEmpty():
        return reader.csv(path)  # every line is a record, so Spark splits the files by itself
    names = reader.option("multiLine", True).csv(path).columns
    text = F.when(F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    fields = ", ".join(f"c{i} string" for i in range(len(names)))
    options = {k: str(v).lower() if isinstance(v, bool) else v for k, v in _READ_OPTIONS.items()}
    parsed = _split_into_records(lines, ranges).where(r"trim(BOTH ' \r' FROM value) <> ''").select(F.from_csv(text, fields, options).alias("row"))
    return parsed.select(*[F.col(f"row.c{i}").alias(name) for i, name in enumerate(names)])


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    headers: dict[str, str] | None = None,
    keep: tuple[str, ...] = (),
    empty_as_null: bool = False,
) -> DataFrame:
    """Read headered CSV into ``schema``, binding columns by header name.

    Every field is read as text (no inference), matched to a declared column by
    its header ignoring case and order, and converted with ``try_cast``, so text
    that does not fit the type becomes NULL instead of failing the load.
    ``headers`` maps declared column names to the export's headers (default:
    the column names).  Unknown columns are ignored; a declared column missing
    from the file reads as NULL.  ``keep`` names extra headers to pass through
    as text.  With ``empty_as_null`` a quoted empty field reads as NULL too.

    Fields in quotes may hold line breaks, and several tasks read one large file
    all the same.  Every quote in the file must open, close or stand inside a
    quoted field, as :func:`write_csv` and other writers see to.
    """
    raw = _read_text(spark, path)
    by_lower = {c.lower(): c for c in raw.columns}
    headers = headers or {}
    cols = []
    for field in schema.fields:
        header = headers.get(field.name, field.name).lower()
        if header in by_lower:
            src = F.col(f"`{by_lower[header]}`")
            src = F.nullif(src, F.lit("")) if empty_as_null else src
            cols.append(src.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    for extra in keep:
        cols.append(F.col(f"`{by_lower[extra.lower()]}`").alias(extra))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str, files: int | None = None, headers: dict[str, str] | None = None) -> None:
    """Replace ``path`` with headered CSV, one part file per task.

    Leading and trailing spaces, commas, quotes and line breaks survive a
    round trip through :func:`read_csv`.  ``files`` repartitions first, only
    when a fixed file count is wanted; ``headers`` renames columns on the way
    out.
    """
    if headers:
        df = df.select(*[F.col(c).alias(headers.get(c, c)) for c in df.columns])
    if files is not None:
        df = df.repartition(files)
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .options(**_WHITESPACE_KEPT)
        .csv(path)
    )
