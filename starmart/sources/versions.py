"""Tables that readers see change together, part by part, and can go back.

A store holds a set of tables, such as the eight of a warehouse.  A small file
for each version of the set names the folders that its tables consist of.
Readers take the last such file, so they see all tables of one version and never
of two, also while the next one is being written or undone.

A table with a key is stored in parts by the key's hash.  A change of some keys
rewrites only their parts; the next version shares the folders of all others.
Folders are never written to again, so whatever stops a change leaves the last
version whole.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.joins import estimated_bytes
from starmart.sources.catalog import ensure_database, qualified
from starmart.sources.storage import file_system

# Folders and version files that this process has written, which it may remove.
_MADE: set[str] = set()

#: Stored bytes that a part of a new table is planned for, and the least number of parts.
PART_BYTES = 256 * 1024 * 1024
LEAST_PARTS = 16

#: Stored bytes of the pieces that a part is merged in, so that no task has to hold a whole part.
PIECE_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class StoredTable:
    """Where the rows of a table are: a folder for each part.

    A table without a key has the part -1, and -2, -3 and so on for rows added later.
    """

    schema: str
    folders: dict[int, str]
    key: str | None = None
    parts: int = 1


def part_of(key: str | Column, parts: int) -> Column:
    """The part that a key's rows are stored in; null keys have one too."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


class TableStore:
    """The versions of a set of tables under one folder, which all executors and readers share."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def _version_path(self, number: int) -> str:
        return os.path.join(self.root, "versions", f"{number:010d}.json")

    def versions(self) -> list[int]:
        """The numbers of all versions, oldest first."""
        files, path = file_system(self.spark, os.path.join(self.root, "versions"))
        if not files.exists(path):
            return []
        names = (status.getPath().getName() for status in files.listStatus(path))
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))

    def stored(self, number: int | None = None) -> dict[str, StoredTable]:
        """What a version consists of, by table; of the last version by default."""
        if number is None:
            number = next(reversed(self.versions()), None)
            if number is None:
                return {}
        text = self.spark.read.text(self._version_path(number), wholetext=True).first()[0]
        tables = {name: StoredTable(**table) for name, table in json.loads(text).items()}
        return {k: StoredTable(t.schema, {int(p): f for p, f in t.folders.items()}, t.key, t.parts) for k, t in tables.items()}

    def read(self, table: StoredTable, parts: Sequence[int] | None = None) -> DataFrame:
        """The rows of a table, or of some of its parts."""
        schema = StructType.fromJson(json.loads(table.schema))
        folders = [folder for part, folder in table.folders.items() if parts is None or part in parts]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(os.path.join(self.root, folder) for folder in folders))

    def tables(self, number: int | None = None) -> dict[str, DataFrame]:
        """All tables of one version, the last by default."""
        return {name: self.read(table) for name, table in self.stored(number).items()}

    def write(self, name: str, df: DataFrame, key: str | None = None, parts: int | None = None) -> StoredTable:
        """Store the rows of a table.  No reader sees them before a version names them."""
        folder = f"{name}/{uuid.uuid4().hex}"
        path = os.path.join(self.root, folder)
        _MADE.add(path)
        schema = df.schema.json()
        if key is None:
            df.write.parquet(path)
            return StoredTable(schema, {-1: folder})
        if parts is None:
            parts = max(LEAST_PARTS, estimated_bytes(df) // PART_BYTES)
        # Rebalancing splits a part that one key fills, so no task writes it alone.
        df.withColumn("part", part_of(key, parts)).hint("rebalance", "part").write.partitionBy("part").parquet(path)
        return StoredTable(schema, self._parts_in(folder), key, parts)

    def _parts_in(self, folder: str) -> dict[int, str]:
        """The parts that were written to a folder, each with its own folder there."""
        files, root = file_system(self.spark, os.path.join(self.root, folder))
        found = [status.getPath().getName() for status in files.listStatus(root) if status.isDirectory()]
        return {int(part.removeprefix("part=")): f"{folder}/{part}" for part in found if "=" in part}

    def append(self, name: str, table: StoredTable, rows: DataFrame) -> StoredTable:
        """Store more rows of a table without a key, beside those it has."""
        (folder,) = self.write(name, rows).folders.values()
        return StoredTable(table.schema, table.folders | {min(table.folders) - 1: folder})

    def parts_with(self, table: StoredTable, keys: DataFrame) -> list[int]:
        """The parts of a table that can hold any of `keys`, which has the table's key as a column."""
        return [r[0] for r in keys.select(part_of(table.key, table.parts)).distinct().collect()]  # at most one row for each part

    def rewrite(self, name: str, table: StoredTable, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> StoredTable:
        """Store what `change` makes of the parts that hold any of `keys`; all other parts stay as they are.

        `keys` has the table's key as a column.  `change` gets all rows of these
        parts and must return rows of the same parts.
        """
        touched = self.parts_with(table, keys)
        fresh = self.write(name, change(self.read(table, touched)), table.key, table.parts)
        kept = {part: folder for part, folder in table.folders.items() if part not in touched}
        return StoredTable(table.schema, kept | fresh.folders, table.key, table.parts)

    def merge(self, name: str, table: StoredTable, rows: DataFrame, change: Callable[[DataFrame, DataFrame], DataFrame]) -> StoredTable:
        """Store `rows` merged into the parts that can hold any of their keys; all other parts stay as they are.

        `change` gets the stored rows of these parts and `rows`, both with the
        columns `part` and `piece`, which follow from the key.  It must shuffle by
        these two and keep them, so that merging and storing share one shuffle.
        """
        touched = self.parts_with(table, rows)
        stored = self.read(table, touched)
        pieces = 1 + (estimated_bytes(stored) + estimated_bytes(rows)) // max(1, len(touched)) // PIECE_BYTES
        place = {"part": part_of(table.key, table.parts), "piece": F.pmod(F.hash(table.key), F.lit(pieces))}
        folder = f"{name}/{uuid.uuid4().hex}"
        _MADE.add(os.path.join(self.root, folder))
        merged = change(stored.withColumns(place), rows.withColumns(place)).drop("piece")
        merged.write.partitionBy("part").parquet(os.path.join(self.root, folder))
        kept = {part: old for part, old in table.folders.items() if part not in touched}
        return StoredTable(table.schema, kept | self._parts_in(folder), table.key, table.parts)

    def commit(self, tables: dict[str, StoredTable], after: int | None = None) -> int:
        """Make these tables the next version, for every reader at once, and return its number.

        Tables that aren't given stay as they are.  With `after`, this fails if
        another version has followed that one, so that no change is lost.
        """
        last = next(reversed(self.versions()), 0)
        if after is not None and last != after:
            raise RuntimeError(f"version {last} of {self.root} has followed version {after}")
        text = json.dumps({k: asdict(t) for k, t in ((self.stored(last) if last else {}) | tables).items()})
        files, draft = file_system(self.spark, os.path.join(self.root, "drafts", uuid.uuid4().hex))
        out = files.create(draft, False)
        out.write(bytearray(text.encode()))
        out.close()
        _, final = file_system(self.spark, self._version_path(last + 1))
        files.mkdirs(final.getParent())
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"another change of {self.root} came first")
        _MADE.add(self._version_path(last + 1))
        return last + 1

    def go_back(self, number: int | None = None) -> int:
        """Make an earlier version the next one; by default that before the last."""
        if number is None:
            *_, number, _ = [0, 0, *self.versions()]
        if number not in self.versions():
            raise LookupError(f"{self.root} has no earlier version")
        return self.commit(self.stored(number))

    def forget(self, keep: int = 2) -> list[str]:
        """Remove what the last `keep` versions don't need, as far as this process stored it.

        Returns what earlier processes have left there and no kept version needs.
        Removing that is up to whoever looks after the store.
        """
        numbers = self.versions()
        needed = {os.path.join(self.root, f) for n in numbers[-keep:] for t in self.stored(n).values() for f in t.folders.values()}
        files, root = file_system(self.spark, self.root)
        left = []
        for number in numbers[:-keep]:
            path = self._version_path(number)
            if path in _MADE:
                files.delete(file_system(self.spark, path)[1], False)
            else:
                left.append(path)
        tables = [x.getPath().getName() for x in files.listStatus(root)]
        for name in set(tables) - {"versions", "drafts"}:
            for stored in files.listStatus(file_system(self.spark, os.path.join(self.root, name))[1]):
                folder = os.path.join(self.root, name, stored.getPath().getName())
                parts = [os.path.join(folder, x.getPath().getName()) for x in files.listStatus(stored.getPath()) if x.isDirectory()]
                for path in parts or [folder]:
                    if path in needed:
                        continue
                    if folder in _MADE:
                        files.delete(file_system(self.spark, path)[1], True)
                    else:
                        left.append(path)
        return left

    def register(self, database: str) -> None:
        """Name the tables of the last version in the session's catalog, for SQL.

        The catalog changes table by table; who needs all of one version reads `tables`.
        A table in several folders has the part as another column.
        """
        ensure_database(self.spark, database)
        for name, table in self.stored().items():
            full, schema = qualified(database, name), StructType.fromJson(json.loads(table.schema))
            self.spark.sql(f"DROP TABLE IF EXISTS {full}")
            if table.folders.keys() == {-1}:
                self.spark.catalog.createTable(full, path=os.path.join(self.root, table.folders[-1]), source="parquet", schema=schema)
                continue
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(f"CREATE TABLE {full} ({columns}, part int) USING parquet PARTITIONED BY (part) LOCATION '{self.root}/{name}'")
            places = " ".join(f"PARTITION (part = {part}) LOCATION '{self.root}/{folder}'" for part, folder in table.folders.items())
            if places:
                self.spark.sql(f"ALTER TABLE {full} ADD {places}")
