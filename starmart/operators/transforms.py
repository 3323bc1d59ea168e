"""Row filters and replacements."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_case(df: DataFrame, case_number: str | None, column: str = "case_number") -> DataFrame:
    """Rows of one case, matched exactly; a NULL case matches nothing."""
    if case_number is None:
        return df.where(F.lit(False))
    return df.where(F.col(column) == F.lit(case_number))


def recode(c, mapping: Mapping[object, object]) -> Column:
    """Replace listed values and pass the others through."""
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for old, new in mapping.items():
        out = (F.when(c == F.lit(old), F.lit(new))) if out is None else out.when(c == F.lit(old), F.lit(new))
    return c if out is None else out.otherwise(c)


def zero_if_unknown(measure, key) -> Column:
    """A measure that is 0 on rows whose key is the -1 placeholder."""
    measure = F.col(measure) if isinstance(measure, str) else measure
    key = F.col(key) if isinstance(key, str) else key
    return F.when(key == -1, F.lit(0).cast("bigint")).otherwise(measure)
