"""Words of whole Arrow text columns, found and hashed in numpy.

An Arrow string column is one run of UTF-8 bytes with an offset per text, so
boundaries and hashes of all its words are computed at once, without a Python
object per word.  All separators used here are ASCII bytes, which never occur
inside a multi-byte character.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time, so that the 64-bit values of a block stay in cache.
BLOCK_BYTES = 1 << 17

_MULTIPLIER = 0x9E3779B97F4A7C15
_U64 = np.uint64


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """256 flags, true for the bytes in the inclusive ranges."""
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low : high + 1] = True
    return flags


#: Blank, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = _byte_set((0x20, 0x20), (0x09, 0x0D))
#: Every ASCII byte but digits and letters.
NOT_ALPHANUMERIC = _byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

#: Maps each byte to itself, and A-Z to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (the splitmix64 finalizer)."""
    values = values ^ (values >> _U64(30))
    values *= _U64(0xBF58476D1CE4E5B9)
    values ^= values >> _U64(27)
    values *= _U64(0x94D049BB133111EB)
    values ^= values >> _U64(31)
    return values


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U64) * _U64(_MULTIPLIER)) | _U64(1)


class Texts(NamedTuple):
    """The bytes of a column of texts; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word j is data[starts[j]:ends[j]]; text i has the words bounds[i]:bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The bytes of an Arrow string column; a null text is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return Texts(data, offsets - offsets[0])


def find_words(texts: Texts, separators: np.ndarray) -> Words:
    """The maximal runs of non-separator bytes inside each text."""
    data, offsets = texts
    if not len(data):
        empty = np.zeros(0, np.int64)
        return Words(empty, empty, np.zeros(len(offsets), np.int64))
    inside = ~separators[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = inside[begins]
    last[begins[1:] - 1] = inside[begins[1:] - 1]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


class _Powers:
    """Powers of an odd multiplier modulo 2**64, and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, _U64)

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            self.up, self.down = (
                np.cumprod(np.r_[_U64(1), np.full(size - 1, factor, _U64)], dtype=_U64)
                for factor in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64))
            )
        return self.up, self.down


_powers = _Powers()


def hash_words(data: np.ndarray, words: Words, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word; with `lower`, A-Z count as a-z."""
    starts, ends = words.starts, words.ends
    values = _BYTE_VALUES[LOWER] if lower else _BYTE_VALUES
    hashes = np.empty(len(starts), _U64)
    i = 0
    while i < len(starts):
        begin = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, begin + BLOCK_BYTES, "right")))
        end = ends[j - 1]
        up, down = _powers.upto(max(BLOCK_BYTES, int(end - begin)))
        terms = values[data[begin:end]]
        terms *= up[: end - begin]
        at = starts[i:j] - begin

        totals = np.concatenate([np.zeros(1, _U64), np.cumsum(terms, dtype=_U64)])
        hashes[i:j] = (totals[ends[i:j] - begin] - totals[at]) * down[at]
        i = j
    return mix(hashes)


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of each pair, order included; longer sequences chain further."""
    return mix(first * _U64(_MULTIPLIER) + second)


def text_index(bounds: np.ndarray) -> np.ndarray:
    """For each item of ragged rows with these bounds, the number of its row."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def portions(offsets: np.ndarray, limit: int = 1 << 22) -> list[tuple[int, int]]:
    """Ranges (first, end) of texts with at most `limit` bytes together, or a single longer text."""
    found, first = [], 0
    while first < len(offsets) - 1:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        found.append((first, end))
        first = end
    return found
