"""Compare a Spark result with DuckDB running reference SQL on the same tables."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame

SOURCE_TABLES = ("crimes", "arrests", "victims", "stations", "arrest_arrivals", "victim_arrivals")


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def _sort_key(row):
    return tuple((x is None, str(round(x, 3)) if isinstance(x, float) else str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_matches(df: DataFrame, sql: str, source_dir: str, columns: list[str] | None = None) -> None:
    """Spark rows equal DuckDB rows as multisets (floats within 1e-9 relative)."""
    cols, expected = duckdb_rows(sql, source_dir)
    columns = columns or df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in columns], (cols, columns)
    got = normalized(tuple(r) for r in df.select(*columns).collect())
    want = normalized(expected)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), f"first difference: spark {g} duckdb {w}"
