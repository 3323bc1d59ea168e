"""Pack documents into as few training sequences of a fixed length as possible.

Documents become pieces of at most `capacity` tokens.  How to combine pieces
depends only on how many there are of each length, at most `capacity` numbers
however large the corpus, so the plan is made from those counts:

1. Exact complements: for a length, an index of single lengths, sums of two and
   sums of three finds pieces that fill the rest of its sequence exactly, as
   often as all of them are available.
2. Best fit: what is left goes, longest first, where it leaves the least room.

Each piece then finds its place from its length and its rank among the pieces
of that length.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.documents import read_table
from starmart.llm.tokens import encode_portions
from starmart.llm.words import texts_of
from starmart.operators.joins import broadcast_if_small
from starmart.sources.storage import materialize, scratch_path

CAPACITY = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0

#: A set of lengths packed together, longest first, and how many sequences hold such a set.
Pattern = tuple[tuple[int, ...], int]


class ComplementIndex:
    """Finds available lengths that sum to a gap exactly: one, two or three of them."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts

    def _two(self, gap: int, upto: int) -> tuple[int, int] | None:
        """Two available lengths with this sum, the longer as long as possible but at most `upto`."""
        longer = np.arange(min(gap - 1, upto), (gap - 1) // 2, -1)
        shorter = gap - longer
        fits = (self.counts[longer] > 0) & (self.counts[shorter] > (longer == shorter))
        at = int(fits.argmax()) if len(fits) else 0
        return (int(longer[at]), int(shorter[at])) if len(fits) and fits[at] else None

    def find(self, gap: int) -> tuple[int, ...] | None:
        """The complement of fewest pieces, or None."""
        if self.counts[gap] > 0:
            return (gap,)
        if two := self._two(gap, gap):
            return two
        for longest in np.flatnonzero(self.counts[: gap - 1])[::-1]:
            if 3 * longest < gap:
                break
            self.counts[longest] -= 1
            two = self._two(gap - int(longest), int(longest))
            self.counts[longest] += 1
            if two:
                return int(longest), *two
        return None


def _exact(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Combinations that fill sequences exactly; takes their pieces out of `counts`."""
    index, patterns = ComplementIndex(counts), []
    for length in range(capacity, 0, -1):
        while counts[length]:
            counts[length] -= 1
            rest = index.find(capacity - length) if length < capacity else ()
            counts[length] += 1
            if rest is None:
                break
            pattern = (length, *rest)
            times = min(int(counts[x]) // n for x, n in Counter(pattern).items())
            for x in pattern:
                counts[x] -= times
            patterns.append((pattern, times))
    return patterns


def _best_fit(counts: np.ndarray, capacity: int) -> list[Pattern]:
    """Each remaining length, longest first, goes into the fullest sequences with room for it."""
    by_room: dict[int, list[Pattern]] = {}

    def put(pattern: tuple[int, ...], times: int) -> None:
        if times:
            by_room.setdefault(capacity - sum(pattern), []).append((pattern, times))

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left and (room := min((r for r in by_room if r >= length), default=None)) is not None:
            pattern, times = by_room[room].pop()
            if not by_room[room]:
                del by_room[room]
            each = min(room // length, left)
            used = min(times, left // each)
            put(pattern, times - used)
            put(pattern + (length,) * each, used)
            left -= used * each
        each = capacity // length
        put((length,) * each, left // each)
        put((length,) * (left % each), 1 if left % each else 0)
    return [x for patterns in by_room.values() for x in patterns]


def plan(lengths: dict[int, int], capacity: int = CAPACITY) -> list[Pattern]:
    """How to pack pieces, given how many there are of each length from 1 to `capacity`."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in lengths.items():
        counts[length] = count
    return _exact(counts, capacity) + _best_fit(counts, capacity)


class Places(NamedTuple):
    """Where runs of equally long pieces go: sorted by length, then by the first rank of the run."""

    length: np.ndarray
    first_rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def places(patterns: list[Pattern]) -> Places:
    """The n-th piece of a run goes to the n-th sequence of its pattern."""
    ranks, rows, sequence = Counter(), [], 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return Places(*np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """Store and return the pieces of all documents with their ids as little-endian 32-bit numbers.

    `nth` counts the pieces of the same length in the same `part`, a stored
    task's output.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first, _, ids, bounds in encode_portions(tokenizer, texts_of(batch.column(1)), end_id):
                pieces = -(-np.diff(bounds) // capacity)
                document = np.repeat(np.arange(len(pieces)), pieces)
                number = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = number * capacity
                length = np.minimum(capacity, np.diff(bounds)[document] - start)
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                nth = np.empty_like(length)
                nth[order] = np.arange(len(order)) - np.searchsorted(ranked, ranked) + seen[ranked]
                seen += np.bincount(length, minlength=capacity + 1)
                edges = 4 * np.append(bounds[document] + start, bounds[-1]).astype(np.int32)
                blobs = pa.Array.from_buffers(
                    pa.binary(), len(length), [None, pa.py_buffer(edges), pa.py_buffer(ids.astype("<u4"))]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + document)), *map(pa.array, (number.astype(np.int32), start, length, nth)), blobs],
                    ["doc_id", "piece", "start", "length", "nth", "ids"],
                )

    spark = docs.sparkSession
    columns = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    id_type = columns.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, nth bigint, ids binary"
    path = scratch_path(spark, "pieces")
    columns.mapInArrow(cut, schema).withColumn("part", F.spark_partition_id()).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def pack(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pieces of all documents with their places: (doc_id, piece, start, length, ids, sequence_id, offset).

    `tokenizer` is a tokenizer file; `end_id` ends each document.  Only
    documents of more than `capacity` tokens are cut.  A sequence's pieces fill
    it from offset 0 without a gap.  Null and empty texts have the end id alone;
    each row is a document of its own, repeated or without an id; an empty
    table gives no rows.
    """
    pieces = cut_pieces(docs, tokenizer, capacity, end_id, id_column, text_column)
    counts = pieces.groupBy("part", "length").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    before = materialize(before, "ranks")  # stored, its size is known, and only a large one moves the ids
    lengths = dict(pieces.groupBy("length").count().collect())  # `capacity` numbers at most
    runs = places(plan(lengths, capacity))
    keys = (runs.length << 44) + runs.first_rank

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << 44) + rank.to_numpy(), "right") - 1
        return pd.DataFrame(
            {"sequence_id": runs.sequence[at] + rank.to_numpy() - runs.first_rank[at], "offset": runs.offset[at]}
        )

    return (
        pieces.join(broadcast_if_small(before), ["part", "length"])
        .withColumn("place", place("length", F.col("before") + F.col("nth")))
        .select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")
    )


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all `documents`: the place and a checksum of each piece."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack(read_table(spark, source_dir, "documents"), tokenizer).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
