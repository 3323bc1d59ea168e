"""Stretches of a text that repeat with a period, such as a looping line or a stuck generator.

A run is a stretch of words, at least twice as long as its smallest period, that
can't be made longer.  For each period q, two neighbours among the places 0, q,
2q, ... lie in every run of period q.  So only places of this grid are tried, about
n log n for n words, and each pair of equal words there is extended both ways.

How far two places agree is read from a run-length grammar of the text.  Its
levels take turns: one replaces each block of a repeated symbol by a single one,
the next joins pairs whose first symbol is of one random half of the alphabet and
whose second is of the other.  What is joined depends on neighbours alone, so
equal stretches get equal symbols on every level but for their edges, and a
comparison climbs while symbols agree and comes down to the first difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import WHITE_SPACE, Texts, Words, find_words, hash_words, mix, portions, text_index, texts_of

LEAST_WORDS = 12
#: Bytes of text whose grammar is built at once, and grid places tried at once.
PORTION_BYTES = 1 << 20
TRIED_PLACES = 1 << 20


class Level(NamedTuple):
    """One level of a grammar: its symbols, and how they make up those of the next level.

    Symbol j of the next level is made of symbols[first[j]:first[j + 1]], and
    symbol i belongs to number above[i] there.  Equal symbols of a level stand
    for equal stretches.  In a level of `pairs` each makes up one or two, in
    others a block of equal symbols.  The last level has no equal symbols.
    """

    symbols: np.ndarray
    above: np.ndarray
    first: np.ndarray
    pairs: bool


def grammar(symbols: np.ndarray) -> list[Level]:
    """The levels over a sequence of numbers whose last one occurs nowhere else."""
    levels, pairs, tries = [], False, 0
    values, symbols = np.unique(symbols, return_inverse=True)
    while len(values) < len(symbols):
        begins = np.ones(len(symbols), bool)
        if pairs:
            tries += 1
            half = (mix(np.arange(len(values), dtype=np.uint64) + np.uint64(tries << 40)) & np.uint64(1)).astype(bool)[symbols]
            begins[1:] = half[:-1] <= half[1:]
        else:
            begins[1:] = symbols[1:] != symbols[:-1]
        first = np.append(np.flatnonzero(begins), len(symbols))
        if len(first) <= len(symbols):
            sizes = np.diff(first)
            more = np.where(sizes > 1, symbols[first[1:] - 1] + 1, 0) if pairs else sizes
            keys = symbols[first[:-1]] * (int(more.max()) + 1) + more
            levels.append(Level(symbols.astype(np.int32), (np.cumsum(begins) - 1).astype(np.int32), first.astype(np.int32), pairs))
            values, symbols = np.unique(keys, return_inverse=True)
        pairs = not pairs
    none = np.zeros(0, np.int32)
    return [*levels, Level(symbols.astype(np.int32), none, none, False)]


def mirrored(levels: list[Level]) -> list[Level]:
    """The same grammar, read from the end of the sequence."""
    return [
        Level(x.symbols[::-1], (len(x.first) - 2 - x.above)[::-1], (len(x.symbols) - x.first)[::-1], x.pairs) for x in levels
    ]


def common_extension(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from each place a on are equal to those from b on; a and b differ."""
    x, y, top = a.astype(np.int64), b.astype(np.int64), np.zeros(len(a), np.int64)
    climbing = np.arange(len(a))
    for height, level in enumerate(levels[:-1]):
        i, j = x[climbing], y[climbing]
        while True:
            same = level.symbols[i] == level.symbols[j]
            above_i, above_j = level.above[i], level.above[j]
            inside = np.flatnonzero(same & ((level.first[above_i] < i) | (level.first[above_j] < j)))
            if not len(inside):
                break
            steps = np.minimum(level.first[above_i + 1] - i, level.first[above_j + 1] - j)[inside]
            i[inside] += steps
            j[inside] += steps
        x[climbing], y[climbing] = np.where(same, above_i, i), np.where(same, above_j, j)
        top[climbing] = height + same
        climbing = climbing[same]
        if not len(climbing):
            break
    for height in range(int(top.max(initial=0)) - 1, -1, -1):
        level, down = levels[height], np.flatnonzero(top > height)
        i, j = x[down], y[down]
        sizes = 1 if level.pairs else np.minimum(level.first[i + 1] - level.first[i], level.first[j + 1] - level.first[j])
        i, j = level.first[i], level.first[j]
        steps = np.where(level.symbols[i] == level.symbols[j], sizes, 0)
        x[down], y[down] = i + steps, j + steps
    return x - a


def _grid(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to try, for texts that start at these places and have so many words."""
    halves = sizes // 2
    text = np.repeat(np.arange(len(sizes)), halves)
    periods = np.arange(len(text)) - np.repeat(np.cumsum(halves) - halves, halves) + 1
    places = (sizes[text] - 1) // periods
    ends = np.cumsum(places)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - places[first] + TRIED_PLACES, "right")))
        some = places[first:last]
        number = np.arange(some.sum()) - np.repeat(np.cumsum(some) - some, some)
        period = np.repeat(periods[first:last], some)
        yield np.repeat(starts[text[first:last]], some) + number * period, period
        first = last


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) in order, with the smallest period of each stretch."""
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    return runs[new]


def runs_of(hashes: np.ndarray, bounds: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """All runs of texts whose words have these hashes, as rows (start, length, period) and the text of each.

    Text i has the words bounds[i]:bounds[i + 1].  Rows are in order of text,
    start and period; starts count from the beginning of the text.
    """
    sizes = np.diff(bounds)
    # A symbol of its own ends each text, so that nothing extends into the next.
    words = np.unique(hashes, return_inverse=True)[1]
    symbols = np.insert(words, bounds[1:], len(words) + np.arange(len(sizes)))
    starts = bounds[:-1] + np.arange(len(sizes))
    long = np.flatnonzero(sizes >= least)
    found, levels = np.zeros((0, 3), np.int64), None
    for at, period in _grid(starts[long], sizes[long]):
        equal = symbols[at] == symbols[at + period]
        at, period = at[equal], period[equal]
        if not len(at):
            continue
        if levels is None:
            # Read from the end, the sequence needs an ending symbol of its own as well.
            levels = grammar(np.concatenate([[-1], symbols]))
            back = mirrored(levels)
        after = common_extension(levels, at + 1, at + 1 + period)
        before = common_extension(back, len(symbols) - at, len(symbols) - at - period)
        length = before + after + period
        is_run = length >= np.maximum(least, 2 * period)
        runs = np.stack([at - before, length, period], 1)[is_run]
        found = _smallest_periods(np.concatenate([found, runs]))
    text = np.searchsorted(starts, found[:, 0], "right") - 1
    found[:, 0] -= starts[text]
    order = np.lexsort((found[:, 2], found[:, 0], text))
    return found[order], text[order]


def _collapsed(texts: Texts, words: Words, runs: np.ndarray, text: np.ndarray) -> pa.Array:
    """The texts with one period of each run, words joined by blanks."""
    begins = words.bounds[text] + runs[:, 0]
    dropped = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(dropped, begins + runs[:, 2], 1)
    np.add.at(dropped, begins + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
    owner = text_index(words.bounds)[kept]
    followed = np.append(owner[1:] == owner[:-1], False) if len(kept) else np.zeros(0, bool)
    # A word that others follow has a separator behind it, which becomes the blank.
    data = texts.data.copy()
    data[words.ends[kept[followed]]] = ord(" ")
    edges = np.zeros(len(data) + 1, np.int8)
    edges[words.starts[kept]] += 1
    edges[words.ends[kept] + followed] -= 1
    sizes = np.bincount(owner, words.ends[kept] - words.starts[kept] + followed, len(texts.offsets) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def find_runs(docs: DataFrame, least: int = LEAST_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for each row of `docs`.

    `runs` lists (start, length, period) in words, in order of start and period,
    for every stretch of at least `least` words and two of its smallest periods
    that no neighbouring word extends.  Words are what lies between ASCII white
    space, and equal if all their bytes are.  `collapsed` is the text with the
    first period of each run alone, its words joined by single blanks.

    Null and empty texts have no words and an empty list.  Repeated rows,
    repeated ids and null ids each give a row; other columns are ignored,
    whatever their names; an empty table gives no rows.
    """
    entry = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            for first, end in portions(texts.offsets, PORTION_BYTES):
                begin = texts.offsets[first]
                part = Texts(texts.data[begin : texts.offsets[end]], texts.offsets[first : end + 1] - begin)
                words = find_words(part, WHITE_SPACE)
                runs, text = runs_of(hash_words(part.data, words, lower=False), words.bounds, least)
                rows = pa.StructArray.from_arrays([pa.array(x) for x in runs.T], fields=list(entry))
                bounds = np.searchsorted(text, np.arange(end - first + 1))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rows)
                columns = [batch.column(0)[first:end], pa.array(np.diff(words.bounds)), lists, _collapsed(part, words, runs, text)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    fields = "start: bigint, length: bigint, period: bigint"
    return rows.mapInArrow(find, f"doc_id {id_type}, n_words bigint, runs array<struct<{fields}>>, collapsed string")
