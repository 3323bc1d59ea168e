"""Token ids of a corpus as ORC files.

ORC stores the ids of each stripe with integer run-length encoding.  Rows are
in ascending order of document id, and stripes carry row indexes and Bloom
filters on it, so a reader of some documents skips most stripes, and a reader
of all works on the stripes in parallel.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.documents import identified, read_table
from starmart.llm.tokens import encode_portions
from starmart.llm.words import texts_of
from starmart.sources.storage import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode all texts and write (doc_id, n_tokens, ids, part) as ORC files to `path`.

    `tokenizer` is a tokenizer file; `end_id` follows the ids of each document.
    `part` numbers the files in ascending order of document id.  Null and empty
    texts have the end id alone.  Rows without an id are left out and repeated
    ids are one document (see `identified`).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, ids, bounds in encode_portions(tokenizer, texts_of(batch.column(1)), end_id):
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
                columns = [batch.column(0)[first:end], pa.array(np.diff(bounds)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids"])

    texts = identified(docs, id_column, text_column)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    (
        texts.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encode, f"doc_id {id_type}, n_tokens bigint, ids array<int>")
        .withColumn("part", F.spark_partition_id())
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.create.index", "true")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows written by `write_token_files`; filters on doc_id skip stripes."""
    return spark.read.orc(path)


def document_starts(stored: DataFrame) -> DataFrame:
    """(doc_id, start): how many ids all documents before it have, in order of document id."""
    sizes = dict(stored.groupBy("part").agg(F.sum("n_tokens")).collect())  # one number for each file
    parts = sorted(sizes)
    before = list(zip(parts, accumulate([0, *(sizes[p] for p in parts)])))
    offsets = stored.sparkSession.createDataFrame(before, "part int, before bigint")
    earlier = Window.partitionBy("part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    in_part = F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))
    return (
        stored.select("part", "doc_id", "n_tokens")
        .join(F.broadcast(offsets), "part")
        .select("doc_id", (F.col("before") + in_part).alias("start"))
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(2)
        bounds = lists.offsets.to_numpy()
        ids = lists.values.to_numpy().astype("<u4")
        sums = [crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sums, pa.int64())], ["doc_id", "n_tokens", "ids_crc32"]
        )


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all `documents` as token files and describe each document from what they hold."""
    path = scratch_path(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(read_table(spark, source_dir, "documents"), path, tokenizer)
    stored = read_token_files(spark, path)
    sums = stored.select("doc_id", "n_tokens", "ids").mapInArrow(_checksums, "doc_id bigint, n_tokens bigint, ids_crc32 bigint")
    return sums.join(document_starts(stored), "doc_id").select("doc_id", "start", "n_tokens", "ids_crc32")
