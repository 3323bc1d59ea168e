"""Tables of counts of a fixed size, added up over all rows of a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Cells that travel together while the tables of all tasks are added up.
ROW_CELLS = 1 << 10


def count_cells(rows: DataFrame, cells: Callable[[pa.RecordBatch], Iterable[np.ndarray]], size: int) -> np.ndarray:
    """How often `cells` yields each number from 0 to `size` - 1 over all batches of rows.

    Each task counts in a table of its own.  The sums reach the driver, so
    `size` must not depend on the data.
    """

    def pack(numbered: Iterable[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        numbered = [(i, counts) for i, counts in numbered if counts.any()]
        blobs = pa.array([counts.tobytes() for _, counts in numbered], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([i for i, _ in numbered], pa.int32()), blobs], ["row", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(-(-size // ROW_CELLS) * ROW_CELLS, np.int64)
        for batch in batches:
            for found in cells(batch):
                if len(found) > len(table) // 8:
                    table += np.bincount(found, minlength=len(table))
                else:
                    np.add.at(table, found, 1)
        yield pack(enumerate(table.reshape(-1, ROW_CELLS)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[row] = totals.get(row, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pack(totals.items())

    schema = "row int, counts binary"
    table = np.zeros((-(-size // ROW_CELLS), ROW_CELLS), np.int64)
    for row in rows.mapInArrow(count, schema).repartition("row").mapInArrow(add, schema).collect():
        table[row["row"]] = np.frombuffer(row["counts"], np.int64)
    return table.reshape(-1)[:size]
