"""Made-up texts and plain Python versions of what the operators find."""

from __future__ import annotations

import random
import re

WHITE_SPACE_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def words(text: str | None, pattern: re.Pattern = WHITE_SPACE_WORDS) -> list[str]:
    return pattern.findall((text or "").translate(_LOWER))


def made_up(seed: int, size: int, vocabulary: int = 400) -> str:
    """Words such as `w17`, some capital, with punctuation and two-byte letters."""
    rng = random.Random(seed)
    return " ".join(rng.choice(["w", "W", "é"]) + str(rng.randrange(vocabulary)) + rng.choice(["", "", ","]) for _ in range(size))


#: Texts that operators trip over: none, empty, blank, one word, no letters, and other white space.
ODD_TEXTS = [None, "", " \t\n", "word", "...", "a b  c", "\n\nlead", "trail  ", "x" * 5000, "a b " * 3000]


def with_odd_columns(spark, rows: list[tuple]):
    """A table of (doc_id, text) with further columns named like those that operators add."""
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    return table.selectExpr("doc_id", "text", "'x' AS size", "1 AS keep_id", "2 AS words", "3 AS length", "'y' AS `part`")
