"""Text expressions for addresses, codes and category labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_block(c) -> tuple[Column, Column]:
    """Split a block address into (block, street).

    The block is characters 1-5 and the street up to 200 characters from
    position 6.  Nothing is trimmed, so the street keeps its leading space; an
    address of five characters or fewer has street ''.
    """
    c = _col(c)
    return F.substring(c, 1, 5), F.substring(c, 6, 200)


def zero_pad(c) -> Column:
    """Prefix '0' to a one-character value; longer values pass unchanged."""
    c = _col(c).cast("string")
    return F.when(F.length(c) == 1, F.concat(F.lit("0"), c)).otherwise(c)


def join_parts(sep: str, *cols) -> Column:
    """Concatenate with a separator, skipping NULLs."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def normalize_text(c) -> Column:
    """Trim, collapse inner white space runs to one space, upper-case."""
    c = _col(c)
    return F.upper(F.trim(F.regexp_replace(c, r"\s+", " ")))
