"""Interpolated modified Kneser-Ney trigram model of a corpus.

Words get numbers, frequent ones the smallest.  Each task counts the word triples
of its documents and sends every different triple once, in order and compressed,
to one of many shards.  A shard holds all triples with the same word in the middle,
so it also knows how many words were seen before each pair.  Triples around a very
frequent word are spread over all shards, and only what is known of their pairs is
put together afterwards.  Each shard is stored as sorted arrays in a shared folder,
with as few bytes for each number as it needs.  Workers map these files into
memory to score texts, so the model may be larger than their memory, and only the
pages that a batch of texts needs are read.

The probability of word w after the words u v is

    (c(u v w) - D(c(u v w))) / c(u v) + gamma(u v) * p(w | v)

where p(w | v) follows in the same way from the number of different words seen
before v w, and p(w) from the number of different words seen before w.  The
latter shares what its discounts leave equally among all known words and one
unknown word.
"""

from __future__ import annotations

import functools
import io
import math
import mmap
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.documents import read_table
from starmart.llm.words import WHITE_SPACE, Texts, chain, find_words, hash_words, mix, portions, text_index, texts_of
from starmart.sources.storage import materialize, scratch_path

#: Stands for the end of a text, and for what comes before its first word.
END = np.uint64(0x5851F42D4C957F2D)
#: Bytes of text for each shard.
SHARD_TEXT_BYTES = 16 << 20
#: Triples or words that a task gathers before it sends them.
BUFFERED_ROWS = 2_000_000
#: What stands around words that occur so often is spread over all shards; rounded up to a power of two.
SPREAD_COUNT = 500_000
#: Sums over more followers than this are stored; others are taken when they are needed.
FEW_FOLLOWERS = 32
#: Places between the marks that shorten a search.
MARKED = 16

#: What rows for the shards tell.  Each has a key, a second number, and how often both came together:
#: words (0), triples (the first two words; the last), pairs of a spread word and one after it, sums of
#: what follows two spread words or one (which sum), different words before a word (0), and how many
#: triples, pairs or words have the number 1 to 4.
WORDS, TRIPLES, PAIRS, CONTEXTS, FIRSTS, SEEN_BEFORE, TRIPLE_NUMBERS, PAIR_NUMBERS, WORD_NUMBERS = range(9)
_ROWS = "shard int, kind int, keys binary, seconds binary, numbers binary"
_LEVELS = 64
_U64 = np.uint64

Rows = tuple[np.ndarray, np.ndarray, np.ndarray]


class Vocabulary(NamedTuple):
    """Where the words of a model are stored, and how they are numbered."""

    folder: str
    shards: int
    known: int  # different tokens; stands for all unknown ones
    spread: int  # words with smaller numbers are spread over all shards
    begins: np.ndarray  # for each shard and power of two, the first number of the words that occur so often

    @property
    def bits(self) -> np.uint64:
        return _U64(self.known.bit_length())


class Model(NamedTuple):
    """What all workers need to know of a stored model."""

    words: Vocabulary
    tokens: int
    pairs: int  # different pairs
    spread_sums: np.ndarray  # for each spread word, the sums of what follows it
    triple_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_rest: float  # what the discounts leave of p(w)


class Followers(NamedTuple):
    """Sorted keys for each of some words, with their numbers; `parts` hold the keys' bytes, lowest first."""

    words: np.ndarray
    bounds: np.ndarray
    small: np.ndarray  # numbers up to 255, or 0
    large_at: np.ndarray
    large: np.ndarray
    wide_at: np.ndarray  # where long groups begin
    wide_sums: np.ndarray
    marks: np.ndarray  # every so many places, the two words that the key begins with
    parts: list[np.ndarray]


def _tokens(column: pa.Array, limit: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, hashes of its words with END after each text, bounds) for portions of the texts."""
    texts = texts_of(column)
    for first, end in portions(texts.offsets, limit):
        begin = texts.offsets[first]
        part = Texts(texts.data[begin : texts.offsets[end]], texts.offsets[first : end + 1] - begin)
        words = find_words(part, WHITE_SPACE)
        bounds = words.bounds + np.arange(len(words.bounds))
        tokens = np.full(bounds[-1], END)
        tokens[np.arange(len(words.starts)) + text_index(words.bounds)] = hash_words(part.data, words)
        yield first, tokens, bounds


def _before(tokens: np.ndarray, end: int = END) -> np.ndarray:
    """The token before each; a text's first follows the end of another text or of none."""
    return np.concatenate([np.array([end], tokens.dtype), tokens[:-1]]) if len(tokens) else tokens


def _two_before(tokens: np.ndarray, bounds: np.ndarray, end: int = END) -> np.ndarray:
    """The token two places before each, `end` where the text has none."""
    found = _before(_before(tokens, end), end)
    found[bounds[:-1]] = end
    return found


def _shard(mixed: np.ndarray, shards: int) -> np.ndarray:
    """Shards are consecutive ranges of hashes."""
    return ((mixed >> _U64(32)) * _U64(shards) >> _U64(32)).astype(np.int64)


def _triple_shard(words: Vocabulary, before: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    context = chain(first, before)
    spread = np.where(before < words.spread, chain(context, second), context)
    return _shard(np.where(first < words.spread, spread, mix(first)), words.shards)


def _squeeze(numbers: np.ndarray) -> bytes:
    """Numbers compressed, with their first bytes side by side, then their second ones and so on."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _expand(blob: bytes) -> np.ndarray:
    size = int.from_bytes(blob[:8], "little")
    planes = np.frombuffer(pa.decompress(blob[8:], 8 * size, "zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view("<u8").reshape(size)


def _begins(*columns: np.ndarray) -> np.ndarray:
    """Where another value begins in any of the columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([x[1:] != x[:-1] for x in columns], axis=0)
    return np.flatnonzero(changed)


def _least(numbers: np.ndarray) -> np.ndarray:
    """The same numbers with as few bytes each as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def _asked(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with the places where it is named, in order."""
    order = np.argsort(_least(shard), kind="stable")  # short numbers are sorted much faster
    begins = _begins(shard[order])
    return zip(shard[order[begins]].tolist(), np.split(order, begins[1:]))


def _rows(kind: int, shard: np.ndarray, keys: np.ndarray, seconds: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
    """A row for each shard; the keys are in order, so that their differences are small."""
    found, parts = zip(*_asked(shard)) if len(shard) else ((), ())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(found, pa.int32()),
            pa.array([kind] * len(found), pa.int32()),
            pa.array([_squeeze(np.diff(keys[x], prepend=_U64(0))) for x in parts], pa.binary()),
            pa.array([_squeeze(seconds[x]) for x in parts], pa.binary()),
            pa.array([_squeeze(numbers[x]) for x in parts], pa.binary()),
        ],
        ["shard", "kind", "keys", "seconds", "numbers"],
    )


def _add_up(keys: np.ndarray, seconds: np.ndarray, numbers: np.ndarray) -> Rows:
    """Sorted distinct pairs of a key and a second number, with the sums of their numbers."""
    order = np.lexsort((seconds, keys))
    keys, seconds = keys[order], seconds[order]
    at = _begins(keys, seconds)
    return keys[at], seconds[at], np.add.reduceat(numbers[order], at) if len(at) else numbers


def _received(table: pa.Table, kind: int) -> Rows:
    """What all rows of a kind say together."""
    table = table.filter(pc.equal(table.column("kind"), kind))
    none = [np.zeros(0, _U64)]
    read = lambda name: [_expand(x) for x in table.column(name).to_pylist()]
    keys = [np.cumsum(x, dtype=_U64) for x in read("keys")]
    return _add_up(*(np.concatenate(none + x) for x in (keys, read("seconds"), read("numbers"))))


def _gathered(
    batches: Iterator[pa.RecordBatch], rows: Callable[[np.ndarray, np.ndarray], Rows]
) -> Iterator[Rows]:
    """Adds up what `rows` finds in the tokens of many texts."""
    found, size = [], 0
    for batch in batches:
        for _, tokens, bounds in _tokens(batch.column(0), 4 << 20):
            found.append(rows(tokens, bounds))
            size += len(found[-1][0])
            if size >= BUFFERED_ROWS:
                yield _add_up(*map(np.concatenate, zip(*found)))
                found, size = [], 0
    if size:
        yield _add_up(*map(np.concatenate, zip(*found)))


def _store(folder: str, name: str, arrays: list[np.ndarray]) -> None:
    """Write a file of arrays whole or not at all; a repeated task writes the same once more."""
    system, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    part = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        for array in map(np.ascontiguousarray, arrays):
            header = io.BytesIO()
            np.lib.format.write_array_header_1_0(header, np.lib.format.header_data_from_array_1_0(array))
            out.write(header.getvalue())
            out.write(array.tobytes())
            out.write(bytes(-array.nbytes % 64))
    system.move(part, path)


@functools.lru_cache(maxsize=4096)
def _mapped(folder: str, name: str) -> list[np.ndarray] | None:
    """The arrays of a file, mapped into memory; None if the shard is empty."""
    system, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    if system.get_file_info(path).type == fs.FileType.NotFound:
        return None
    if isinstance(system, fs.LocalFileSystem):
        with open(path, "rb") as file:
            data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    else:
        with tempfile.TemporaryFile() as copy:  # other stores can't be mapped; the file goes with its mapping
            with system.open_input_stream(path) as source:
                while block := source.read(1 << 24):
                    copy.write(block)
            copy.flush()
            data = mmap.mmap(copy.fileno(), 0, access=mmap.ACCESS_READ)
    arrays = []
    while data.tell() < len(data):
        np.lib.format.read_magic(data)
        shape, _, kind = np.lib.format.read_array_header_1_0(data)
        size = math.prod(shape)
        arrays.append(np.frombuffer(data, kind, size, data.tell()).reshape(shape))
        data.seek(size * kind.itemsize + -size * kind.itemsize % 64, 1)
    return arrays


def _by_number(numbers: np.ndarray) -> np.ndarray:
    """How many of the numbers are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(numbers, 5), minlength=6)[1:5]


def _discounts(by_number: np.ndarray) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and from 3 on; a half where the counts are too few to tell."""
    n = np.maximum(by_number.astype(float), 0)
    if not n[:3].all():
        return np.array([0, 0.5, 0.5, 0.5])
    y = n[0] / (n[0] + 2 * n[1])
    found = [i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3)]
    return np.array([0, *(min(max(x, 0.05), i - 0.05) for i, x in enumerate(found, 1))])


def _uri(spark: SparkSession, path: str) -> str:
    """The path with its store's name, as workers need it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return re.sub("^file:/+", "file:///", store.makeQualified(hadoop).toString())


def _sums(group: np.ndarray, numbers: np.ndarray, size: int) -> np.ndarray:
    """For each group, the sum of its numbers, and how many of these are 1, 2 and more."""
    level = np.minimum(numbers, 3)
    sums = [np.bincount(group, numbers, size), *(np.bincount(group[level == i], minlength=size) for i in (1, 2, 3))]
    return np.array(sums).astype(np.int64)


def _sum_rows(keys: np.ndarray, sums: np.ndarray) -> Rows:
    return np.repeat(keys, 4), np.tile(np.arange(4, dtype=_U64), len(keys)), sums.T.reshape(-1)


def _number_rows(kind: int, shard: int, numbers: np.ndarray) -> pa.RecordBatch:
    return _rows(kind, np.full(4, shard), np.zeros(4, _U64), np.arange(4), _by_number(numbers.astype(np.int64)))


def _followers(
    words: np.ndarray, keys: np.ndarray, bits: int, numbers: np.ndarray, groups: np.ndarray, pairs: np.ndarray
) -> list[np.ndarray]:
    """The arrays of `Followers`; `groups` are the places where those begin whose sums are needed."""
    begins, large = _begins(words), np.flatnonzero(numbers > 255)
    small = numbers.astype(np.uint8)
    small[large] = 0
    sizes = np.diff(groups, append=len(words))
    sums = _sums(np.repeat(np.arange(len(groups)), sizes), numbers, len(groups))
    wide = sizes > FEW_FOLLOWERS
    parts, shift = [], 0
    for size in (8, 4, 2, 1):
        if -(-bits // 8) & size:
            parts.append((keys >> _U64(shift)).astype(f"u{size}"))
            shift += 8 * size
    bounds = np.append(begins, len(words))
    return [*map(_least, (words[begins], bounds)), small, *map(_least, (large, numbers[large], groups[wide], sums[:, wide])), pairs[::MARKED], *parts]


def _store_words(texts: DataFrame, folder: str, shards: int) -> tuple[Vocabulary, int]:
    """Store how often each word occurs; return how words are numbered, and how many tokens there are.

    The more frequent a word, the smaller its number, by powers of two.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(tokens: np.ndarray, bounds: np.ndarray) -> Rows:
            words, numbers = np.unique(tokens, return_counts=True)
            return words, np.zeros(len(words), _U64), numbers

        for words, *others in _gathered(batches, rows):
            yield _rows(WORDS, _shard(words, shards), words, *others)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        words, _, numbers = _received(table, WORDS)
        level = _level(numbers)
        order, sizes = np.argsort(level, kind="stable"), np.bincount(level, minlength=_LEVELS)
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        _store(folder, f"words-{key[0].as_py()}", [words, _least(numbers), _least(rank)])
        columns = [pa.array([x], kind) for x, kind in zip((key[0].as_py(), int(numbers.sum()), sizes), (pa.int32(), pa.int64(), pa.list_(pa.int64())))]
        return pa.table(columns, ["shard", "tokens", "sizes"])

    sizes, tokens = np.zeros((_LEVELS, shards), np.int64), 0
    schema = "shard int, tokens bigint, sizes array<bigint>"
    for x in texts.mapInArrow(count, _ROWS).groupBy("shard").applyInArrow(merge, schema).collect():
        sizes[::-1, x.shard] = x.sizes
        tokens += x.tokens
    begins = (np.cumsum(sizes) - sizes.reshape(-1)).reshape(sizes.shape)[::-1].T
    often = (SPREAD_COUNT - 1).bit_length()
    return Vocabulary(folder, shards, int(sizes.sum()), int(sizes[: _LEVELS - often].sum()), begins), tokens


def _level(counts: np.ndarray) -> np.ndarray:
    """The power of two that each count reaches."""
    return np.maximum(np.frexp(counts.astype(float))[1] - 1, 0)


def _look_up_words(words: Vocabulary, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word, and how often the model has seen it."""
    numbers, counts = np.full(len(hashes), words.known, _U64), np.zeros(len(hashes), np.int64)
    for i, asked in _asked(_shard(hashes, words.shards)):
        if stored := _mapped(words.folder, f"words-{i}"):
            known, times, rank = stored
            at = np.minimum(np.searchsorted(known, hashes[asked]), len(known) - 1)
            hit = known[at] == hashes[asked]
            asked, at = asked[hit], at[hit]
            counts[asked] = times[at]
            numbers[asked] = words.begins[i, _level(counts[asked])] + rank[at]
    return numbers, counts


def _store_triples(texts: DataFrame, words: Vocabulary) -> DataFrame:
    """Store each shard's triples, and its pairs whose first word isn't spread; return what other shards need of them."""
    bits, spread = words.bits, words.spread
    low = (_U64(1) << bits) - _U64(1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(tokens: np.ndarray, bounds: np.ndarray) -> Rows:
            found, each = np.unique(tokens, return_inverse=True)
            numbers, _ = _look_up_words(words, found)
            second, end = numbers[each], numbers[np.searchsorted(found, END)]
            contexts = (_before(second, end) << bits) | _two_before(second, bounds, end)
            return contexts, second, np.ones(len(second), _U64)

        for contexts, seconds, numbers in _gathered(batches, rows):
            shard = _triple_shard(words, contexts & low, contexts >> bits, seconds)
            yield _rows(TRIPLES, shard, contexts, seconds, numbers)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        contexts, seconds, numbers = _received(table, TRIPLES)
        firsts, befores, groups = contexts >> bits, contexts & low, _begins(contexts)
        stored = _followers(firsts, (befores << bits) | seconds, 2 * int(bits), numbers, groups, contexts)
        _store(words.folder, f"triples-{shard}", stored)
        rows = [_number_rows(TRIPLE_NUMBERS, shard, numbers)]

        both = np.flatnonzero((firsts < spread) & (befores < spread))
        pairs, group = np.unique(contexts[both], return_inverse=True)
        rows.append(_rows(CONTEXTS, _shard(mix(np.repeat(pairs, 4)), words.shards), *_sum_rows(pairs, _sums(group, numbers[both], len(pairs)))))

        firsts, seconds, numbers = _add_up(firsts, seconds, np.ones(len(firsts), _U64))
        cut = np.searchsorted(firsts, _U64(spread))
        rows.append(_rows(PAIRS, _shard(chain(firsts[:cut], seconds[:cut]), words.shards), firsts[:cut], seconds[:cut], numbers[:cut]))
        firsts, seconds, numbers = firsts[cut:], seconds[cut:], numbers[cut:]
        _store(words.folder, f"pairs-{shard}", _followers(firsts, seconds, int(bits), numbers, _begins(firsts), (firsts << bits) | seconds))
        return pa.Table.from_batches([*rows, _number_rows(PAIR_NUMBERS, shard, numbers), _seen_before(words, seconds)])

    return materialize(texts.mapInArrow(count, _ROWS).groupBy("shard").applyInArrow(merge, _ROWS), "ngram-parts")


def _seen_before(words: Vocabulary, seconds: np.ndarray) -> pa.RecordBatch:
    found, numbers = np.unique(seconds, return_counts=True)
    return _rows(SEEN_BEFORE, (found % _U64(words.shards)).astype(np.int64), found, np.zeros(len(found), _U64), numbers)


def _store_spread(parts: DataFrame, words: Vocabulary) -> DataFrame:
    """Store what all shards together know of pairs whose first word is spread."""

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        contexts, _, sums = _received(table, CONTEXTS)
        _store(words.folder, f"contexts-{shard}", [contexts[::4], sums.reshape(-1, 4).T])
        firsts, seconds, numbers = _received(table, PAIRS)
        pairs = (firsts << words.bits) | seconds
        _store(words.folder, f"spread-{shard}", _followers(firsts, seconds, int(words.bits), numbers, _begins(firsts), pairs))
        found, group = np.unique(firsts, return_inverse=True)
        to = np.repeat(found % _U64(words.shards), 4).astype(np.int64)
        sums = _rows(FIRSTS, to, *_sum_rows(found, _sums(group, numbers, len(found))))
        return pa.Table.from_batches([sums, _number_rows(PAIR_NUMBERS, shard, numbers), _seen_before(words, seconds)])

    of_spread = parts.where(F.col("kind").isin(PAIRS, CONTEXTS))
    return materialize(of_spread.groupBy("shard").applyInArrow(merge, _ROWS), "ngram-spread")


def _store_seen(parts: DataFrame, words: Vocabulary) -> dict[int, Rows]:
    """Store after how many words each was seen; return the few numbers that concern the whole model."""

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        found, _, numbers = _received(table, SEEN_BEFORE)
        seen = np.zeros(-(-(words.known - shard) // words.shards), np.int64)
        seen[(found // _U64(words.shards)).astype(np.int64)] = numbers
        _store(words.folder, f"seen-{shard}", [_least(seen)])
        rows = [_number_rows(WORD_NUMBERS, shard, seen)]
        for kind in (FIRSTS, TRIPLE_NUMBERS, PAIR_NUMBERS):
            keys, *others = _received(table, kind)
            rows.append(_rows(kind, np.full(len(keys), shard), keys, *others))
        total = np.array([numbers.sum()], _U64)
        rows.append(_rows(SEEN_BEFORE, np.array([shard]), total * _U64(0), total * _U64(0), total))
        return pa.Table.from_batches(rows)

    found = parts.groupBy("shard").applyInArrow(merge, _ROWS).toArrow()
    return {x: _received(found, x) for x in (FIRSTS, SEEN_BEFORE, TRIPLE_NUMBERS, PAIR_NUMBERS, WORD_NUMBERS)}


def train(docs: DataFrame, text_column: str = "text") -> Model:
    """Count all texts and store the model in the session's shared folder.

    Words are set apart by ASCII white space, and A-Z count as a-z.  Each text
    ends with a token of its own, which is all that a null or empty text has.
    Repeated rows count repeatedly.  Without any rows every word is unknown.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{text_column}`").alias("text"))
    shards = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_TEXT_BYTES
    folder = _uri(spark, scratch_path(spark, "ngram-model"))
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)

    words, tokens = _store_words(texts, folder, shards)
    parts = _store_triples(texts, words)
    spread = _store_spread(parts, words)
    others = parts.where(~F.col("kind").isin(PAIRS, CONTEXTS))
    found = _store_seen(others.unionByName(spread), words)

    by_number = lambda kind: found[kind][2].astype(np.int64) if len(found[kind][2]) else np.zeros(4, np.int64)
    pairs = int(found[SEEN_BEFORE][2].sum())
    once, twice = by_number(WORD_NUMBERS)[:2]
    word_discounts = _discounts(by_number(WORD_NUMBERS))
    rest = word_discounts[1:] @ [once, twice, words.known - once - twice] / pairs if pairs else 1.0
    return Model(
        words,
        tokens,
        pairs,
        found[FIRSTS][2].reshape(-1, 4).T.astype(np.int64),
        _discounts(by_number(TRIPLE_NUMBERS)),
        _discounts(by_number(PAIR_NUMBERS)),
        word_discounts,
        rest,
    )


def _segments(stored: Followers, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the keys of each word begin and end."""
    if not len(stored.words):
        return np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(stored.words, words.astype(stored.words.dtype)), len(stored.words) - 1)
    hit = stored.words[at] == words
    return tuple(np.where(hit, stored.bounds[x], 0).astype(np.int64) for x in (at, at + 1))


def _keys(stored: Followers, at: np.ndarray) -> np.ndarray:
    found, shift = np.zeros(len(at), _U64), 0
    for part in stored.parts:
        found |= part[at].astype(_U64) << _U64(shift)
        shift += 8 * part.itemsize
    return found


def _numbers(stored: Followers, at: np.ndarray) -> np.ndarray:
    found = stored.small[at].astype(np.int64)
    large = np.flatnonzero(found == 0)
    found[large] = stored.large[np.searchsorted(stored.large_at, at[large].astype(stored.large_at.dtype))]
    return found


def _first_from(stored: Followers, keys: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The first place between each begin and end whose key isn't smaller, or the end."""
    found = begins.copy()
    for step in (1 << i for i in reversed(range(int((ends - begins).max(initial=0)).bit_length()))):
        left = np.flatnonzero(found + step <= ends)
        smaller = left[_keys(stored, found[left] + (step - 1)) < keys[left]]
        found[smaller] += step
    return found


def _near(stored: Followers, pairs: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends between the marks around the first place that has these two words or later ones."""
    mark = np.searchsorted(stored.marks, pairs) * MARKED
    return np.minimum(np.maximum(begins, mark - MARKED + 1), ends), np.minimum(ends, mark)


def _times(stored: Followers, keys: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number of each key that is stored between begin and end, else 0."""
    at = _first_from(stored, keys, begins, ends)
    hit = np.flatnonzero(at < ends)
    hit = hit[_keys(stored, at[hit]) == keys[hit]]
    found = np.zeros(len(keys), np.int64)
    found[hit] = _numbers(stored, at[hit])
    return found


def _word_times(stored: Followers, words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return _times(stored, keys, *_segments(stored, words))


def _pair_times(stored: Followers, pairs: np.ndarray, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
    begins, ends = _segments(stored, firsts)
    at, _ = _near(stored, pairs, begins, ends)
    return _times(stored, seconds, at, np.minimum(at + MARKED, ends))


def _group_sums(stored: Followers, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sums (see `_sums`) of the numbers in whole groups."""
    sizes = ends - begins
    wide = sizes > FEW_FOLLOWERS
    sizes[wide] = 0
    group = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(group)) + (begins - np.cumsum(sizes) + sizes)[group]
    sums = _sums(group, _numbers(stored, at), len(sizes))
    sums[:, wide] = stored.wide_sums[:, np.searchsorted(stored.wide_at, begins[wide].astype(stored.wide_at.dtype))]
    return sums


def _word_sums(stored: Followers, words: np.ndarray) -> np.ndarray:
    return _group_sums(stored, *_segments(stored, words))


def _ask(words: Vocabulary, name: str, shard: np.ndarray, into: np.ndarray, ask: Callable, *columns: np.ndarray) -> None:
    """Add to `into` what the shards answer."""
    for i, asked in _asked(shard):
        if stored := _mapped(words.folder, f"{name}-{i}"):
            into[..., asked] += ask(Followers(*stored[:8], stored[8:]), *(x[asked] for x in columns))


def _context_sums(words: Vocabulary, befores: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The sums of what follows each two words, and where their triples begin and end unless both are spread."""
    sums, bits = np.zeros((6, len(firsts)), np.int64), words.bits

    def whole(stored: Followers, befores: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        begins, ends = _segments(stored, firsts)
        pairs = (firsts << bits) | befores
        begins = _first_from(stored, befores << bits, *_near(stored, pairs, begins, ends))
        last = (befores << bits) | _U64(words.known)  # no stored word has this number
        near = np.minimum(begins + 3, ends)  # most have few followers
        found = _first_from(stored, last, begins, near)
        more = np.flatnonzero((found == near) & (near < ends))
        found[more] = _first_from(stored, last[more], *_near(stored, pairs[more] + _U64(1), near[more], ends[more]))
        return np.vstack([_group_sums(stored, begins, found), begins, found])

    both = (befores < words.spread) & (firsts < words.spread)
    one = np.flatnonzero(~both)
    found = np.zeros((6, len(one)), np.int64)
    _ask(words, "triples", _triple_shard(words, befores[one], firsts[one], firsts[one]), found, whole, befores[one], firsts[one])
    sums[:, one] = found
    both, contexts = np.flatnonzero(both), (firsts << bits) | befores
    for i, asked in _asked(_shard(mix(contexts[both]), words.shards)):
        stored = _mapped(words.folder, f"contexts-{i}")
        if stored and len(stored[0]):
            asked = both[asked]
            at = np.minimum(np.searchsorted(stored[0], contexts[asked]), len(stored[0]) - 1)
            hit = stored[0][at] == contexts[asked]
            sums[:4, asked[hit]] = stored[1][:, at[hit]]
    return sums


def _probabilities(model: Model, tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token, how often the model has seen it, and its probability after the two before."""
    words, bits = model.words, model.words.bits
    found, each = np.unique(tokens, return_inverse=True)
    number, counts = _look_up_words(words, found)
    seen = np.zeros(len(found), np.int64)
    known = np.flatnonzero(number < words.known)
    for i, asked in _asked((number[known] % _U64(words.shards)).astype(np.int64)):
        asked = known[asked]
        seen[asked] = _mapped(words.folder, f"seen-{i}")[0][(number[asked] // _U64(words.shards)).astype(np.int64)]
    alone = np.full(len(found), model.word_rest / (words.known + 1))
    if model.pairs:
        alone += (seen - model.word_discounts[np.minimum(seen, 3)]) / model.pairs

    def kept(times: np.ndarray, discounts: np.ndarray) -> np.ndarray:
        return times - discounts[np.minimum(times, 3)]

    def rest(sums: np.ndarray, discounts: np.ndarray) -> np.ndarray:
        return np.where(sums[0] > 0, sum(d * n for d, n in zip(discounts[1:], sums[1:])) / np.maximum(sums[0], 1), 1.0)

    end = np.searchsorted(found, END)  # END is among the words, as each text has it
    before = _before(each, end)
    sums = np.zeros((4, len(found)), np.int64)
    spread = number < words.spread
    _ask(words, "pairs", _shard(mix(number), words.shards), sums, _word_sums, number)
    sums[:, spread] = model.spread_sums[:, number[spread].astype(np.int64)]
    pairs, pair_of = np.unique((number[before] << bits) | number[each], return_inverse=True)
    firsts, seconds = pairs >> bits, pairs & ((_U64(1) << bits) - _U64(1))
    times = np.zeros(len(pairs), np.int64)
    cut = np.searchsorted(firsts, _U64(words.spread))
    _ask(words, "spread", _shard(chain(firsts[:cut], seconds[:cut]), words.shards), times[:cut], _pair_times, pairs[:cut], firsts[:cut], seconds[:cut])
    _ask(words, "pairs", _shard(mix(firsts[cut:]), words.shards), times[cut:], _pair_times, pairs[cut:], firsts[cut:], seconds[cut:])
    after_one = kept(times, model.pair_discounts)[pair_of] / np.maximum(sums[0], 1)[before]
    after_one += rest(sums, model.pair_discounts)[before] * alone[each]

    # The two words before a token are the pair that ends before it; last come those before each text.
    context = _before(pair_of, len(pairs))
    context[bounds[:-1]] = len(pairs)
    firsts, seconds = np.append(firsts, number[end]), np.append(seconds, number[end])
    *sums, begins, ends = _context_sums(words, firsts, seconds)
    sums = np.array(sums)
    befores, firsts, seconds = firsts[context], seconds[context], number[each]
    shard, keys = _triple_shard(words, befores, firsts, seconds), (befores << bits) | seconds
    times = np.zeros(len(each), np.int64)
    both = (befores < words.spread) & (firsts < words.spread)
    for some, ask, columns in ((both, _word_times, (firsts, keys)), (~both, _times, (keys, begins[context], ends[context]))):
        answers = np.zeros(int(some.sum()), np.int64)
        _ask(words, "triples", shard[some], answers, ask, *(x[some] for x in columns))
        times[some] = answers
    after_two = kept(times, model.triple_discounts) / np.maximum(sums[0], 1)[context]
    return counts[each], after_two + rest(sums, model.triple_discounts)[context] * after_one


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of each text under the model, and under its smoothed word frequencies alone.

    Returns (doc_id, n_tokens, n_known, base_score, score, perplexity), a row
    for each row of `docs`, repeated or without an id.  Null and empty texts
    have their end alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, tokens, bounds in _tokens(batch.column(1), 4 << 20):
                counts, chances = _probabilities(model, tokens, bounds)
                base = np.log10((counts + 0.1) / (model.tokens + 0.1 * (model.words.known + 1)))
                add = lambda x: np.add.reduceat(x, bounds[:-1])
                total, size = add(np.log10(chances)), np.diff(bounds)
                columns = [size, add((counts > 0).astype(np.int64)), add(base), total, 10 ** (-total / size)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first : first + len(size)], *map(pa.array, columns)],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score", "perplexity"],
                )

    columns = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    id_type = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(
        run, f"doc_id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double, perplexity double"
    )


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all `documents` with a model of nine tenths of them; the others are held out."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = train(docs.where(~held_out))
    return score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
