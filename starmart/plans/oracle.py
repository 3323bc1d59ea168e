"""Reference SQL of the jobs, for checking them against DuckDB.

``star_schema.sql`` holds the dimensions and the fact as named CTEs; each
job's ``<job>.sql`` beside its code is a SELECT over those names (it may add CTEs of
its own with a leading WITH).  ``reference_sql`` glues the two into one
statement over the views crimes, arrests, victims and stations.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)


def _sql_files() -> dict[str, str]:
    found = {}
    for folder, _dirs, files in os.walk(_HERE):
        for f in files:
            if f.endswith(".sql"):
                found[f[:-4]] = os.path.join(folder, f)
    return found


def _read(name: str) -> str:
    with open(_sql_files()[name], encoding="utf-8") as fh:
        text = fh.read()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def has_reference_sql(name: str) -> bool:
    return name != "star_schema" and name in _sql_files()


def reference_sql(name: str) -> str:
    """One DuckDB statement computing job ``name``."""
    base = _read("star_schema")
    body = _read(name)
    m = re.match(r"(?is)^with\s+", body)
    if m:
        return f"WITH {base},\n{body[m.end():]}"
    return f"WITH {base}\n{body}"


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(n for n in _sql_files() if n != "star_schema")
