"""Numbers of tokens of whole texts, without encoding every text.

Byte-level BPE first splits a text into pre-tokens (a word with the blank
before it, a run of digits, of signs, or of white space) and encodes each for
itself.  So a text's number of tokens is the sum over its pre-tokens, and few
different pre-tokens make up most of a corpus.  Their numbers of tokens travel
to every worker in one table of fixed size.  A worker looks up what the table
lacks among those it has encoded before, and encodes the rest.  Texts stay
where they are, and no pre-token is shuffled.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.documents import read_table
from starmart.llm.words import Texts, Words, hash_words, portions, texts_of

TOKENIZER_FILE = "byte_bpe_50k.json"
LIMIT_TOKENS = 1024

#: Slots of the table that all workers get; 10 bytes each.
TABLE_SLOTS = 1 << 17
#: Rows in which the table is put together, and the frequent pre-tokens that a task proposes for each.
TABLE_ROWS = 256
PROPOSED = 256
#: Pre-tokens remembered by a worker at most; it starts anew beyond them.
REMEMBERED = 1 << 20
#: Longer pre-tokens are rare, and encoded each time.
LONGEST_REMEMBERED = 256
#: Bytes of text worked on at once.
PORTION_BYTES = 1 << 20

LETTER, NUMBER, SIGN, SPACE, UNKNOWN = range(5)
#: A pre-token's hash, how often it occurs, and its number of tokens.
ENTRY = np.dtype([("hash", "<u8"), ("count", "<i8"), ("size", "<u2")])
_U64 = np.uint64


class Table(NamedTuple):
    """Numbers of tokens by hash: slot `hash % slots` holds one pre-token, or a hash that belongs elsewhere."""

    hashes: np.ndarray
    sizes: np.ndarray


def _safe_cuts(data: np.ndarray, size: int) -> list[int]:
    """Places about `size` bytes apart where white space follows a printed ASCII character.

    A pre-token always begins there, so a long text can be counted in pieces.
    """
    cuts, at = [], size
    while at < len(data):
        near = data[at - 1 : at + size]
        white = (near[1:] == 0x20) | ((near[1:] >= 0x09) & (near[1:] <= 0x0D))
        found = np.flatnonzero(white & (near[:-1] > 0x20) & (near[:-1] < 0x7F))
        if len(found):
            cuts.append(at + int(found[0]))
            at = cuts[-1]
        at += size
    return cuts


class PreTokenCounter:
    """Counts the tokens of texts for one tokenizer file."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.split = self.tokenizer.pre_tokenizer
        if "ByteLevel" not in type(self.split).__name__ or self.tokenizer.normalizer is not None:
            raise ValueError(f"{path} is no byte-level tokenizer without normalizer")
        special = (re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.special = re.compile(b"|".join(special) or b"(?!)")
        self.newline = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.sizes = np.zeros(0, _U64), np.zeros(0, np.uint16)

    def _kinds_of(self, points: np.ndarray) -> np.ndarray:
        """Whether the tokenizer takes each character for a letter, number, sign or white space."""
        kinds = self.kinds[points]
        if (kinds == UNKNOWN).any():
            for point in np.unique(points[kinds == UNKNOWN]):
                joined = (len(self.split.pre_tokenize_str(x + chr(point))) == 1 for x in "a1!")
                self.kinds[point] = next((i for i, same in enumerate(joined) if same), SPACE)
            kinds = self.kinds[points]
        return kinds

    def pre_tokens(self, texts: Texts) -> Words:
        """The pre-tokens of each text, special tokens aside."""
        data = texts.data
        if not len(data):
            empty = np.zeros(0, np.int64)
            return Words(empty, empty, np.zeros(len(texts.offsets), np.int64))
        at = np.flatnonzero((data & 0xC0) != 0x80)  # the first byte of each character
        points = data if len(at) == len(data) else np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        kinds = self._kinds_of(points)
        text_begins = np.zeros(len(points) + 1, bool)
        text_begins[np.searchsorted(at, texts.offsets)] = True
        text_begins[-1] = True

        white = kinds == SPACE
        begins = np.ones(len(points) + 1, bool)
        begins[1:-1] = kinds[1:] != kinds[:-1]
        begins |= text_begins
        # The last of several white characters stands apart from the others, and a blank joins what follows it.
        begins[:-2] |= white[:-1] & ~white[1:] & ~text_begins[1:-1]
        begins[1:-1] &= text_begins[1:-1] | white[1:] | (points[:-1] != 0x20)
        # Endings such as 's and 're are pre-tokens where an apostrophe begins one.
        quotes = np.flatnonzero((points == ord("'")) & begins[:-1])
        follow = [np.where(quotes + i < len(points), points[np.minimum(quotes + i, len(points) - 1)], 0) for i in (1, 2)]
        inside = [~text_begins[np.minimum(quotes + i, len(points))] for i in (1, 2)]
        one = np.isin(follow[0], [ord(c) for c in "stmd"]) & inside[0]
        two = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            two |= (follow[0] == ord(a)) & (follow[1] == ord(b)) & inside[0] & inside[1]
        begins[quotes[one | two] + 1] = False
        begins[quotes[one] + 2] = True
        begins[quotes[two] + 3] = True

        starts = np.flatnonzero(begins)
        spans = np.append(at, len(data))[starts]
        return Words(spans[:-1], spans[1:], np.searchsorted(spans[:-1], texts.offsets))

    def encode(self, pieces: list[bytes]) -> np.ndarray:
        """The number of tokens of each pre-token."""
        sizes = np.zeros(len(pieces), np.int64)
        texts = [piece.decode() for piece in pieces]
        white = [i for i, text in enumerate(texts) if text.isspace()]
        others = np.setdiff1d(np.arange(len(texts)), white, assume_unique=True)
        if len(others):
            # A line break before a pre-token without any is a pre-token of its own, and one token.
            joined = "\n".join(texts[i] for i in others)
            ids = np.array(self.tokenizer.encode(joined, add_special_tokens=False).ids + [self.newline])
            sizes[others] = np.diff(np.flatnonzero(ids == self.newline), prepend=-1) - 1
        for i in white:
            sizes[i] = len(self.tokenizer.encode(texts[i], add_special_tokens=False).ids)
        return sizes

    def lengths(self, data: np.ndarray, words: Words, hashes: np.ndarray) -> np.ndarray:
        """The number of tokens of each of these different pre-tokens, from memory where known."""
        if len(self.hashes) > REMEMBERED:
            self._forget()
        order = np.argsort(hashes)
        sizes, sorted_hashes = np.zeros(len(hashes), np.int64), hashes[order]
        at = np.searchsorted(self.hashes, sorted_hashes)
        known = np.zeros(len(hashes), bool)
        within = at < len(self.hashes)
        known[within] = self.hashes[at[within]] == sorted_hashes[within]
        sizes[order[known]] = self.sizes[at[known]]
        new = order[~known]
        if len(new):
            sizes[new] = self.encode([data[a:b].tobytes() for a, b in zip(words.starts[new], words.ends[new])])
            self.hashes = np.insert(self.hashes, at[~known], hashes[new])
            self.sizes = np.insert(self.sizes, at[~known], sizes[new].astype(np.uint16))
        return sizes

    def without_special(self, texts: Texts) -> tuple[Texts, np.ndarray]:
        """What lies between the special tokens of each text, and the text that each piece is from."""
        owners = np.arange(len(texts.offsets) - 1)
        if not self.special.search(texts.data):
            return texts, owners
        pieces = [self.special.split(texts.data[a:b].tobytes()) for a, b in pairwise(texts.offsets)]
        blobs = [x for text in pieces for x in text]
        offsets = np.cumsum([0, *map(len, blobs)])
        return Texts(np.frombuffer(b"".join(blobs), np.uint8), offsets), np.repeat(owners, [len(x) for x in pieces])

    def parts(self, texts: Texts, owners: np.ndarray) -> Iterator[tuple[Texts, np.ndarray]]:
        """Portions of the texts with their owners; a very long text is cut."""
        for first, end in portions(texts.offsets, PORTION_BYTES):
            begin, stop = texts.offsets[first], texts.offsets[end]
            data = texts.data[begin:stop]
            if len(data) <= PORTION_BYTES:
                yield Texts(data, texts.offsets[first : end + 1] - begin), owners[first:end]
            else:
                for a, b in pairwise([0, *_safe_cuts(data, PORTION_BYTES), len(data)]):
                    yield Texts(data[a:b], np.array([0, b - a])), owners[first:end]

    def hashed(self, texts: Texts) -> tuple[Words, np.ndarray, np.ndarray]:
        """The pre-tokens of the texts, the numbers of those short enough to remember, and their hashes."""
        words = self.pre_tokens(texts)
        short = np.flatnonzero(words.ends - words.starts <= LONGEST_REMEMBERED)
        return words, short, hash_words(texts.data, Words(words.starts[short], words.ends[short], words.bounds), lower=False)

    def frequent(self, texts: Texts) -> Iterator[np.ndarray]:
        """Rows of (hash, count, size) of the pre-tokens that repeat within a portion."""
        for part, _ in self.parts(*self.without_special(texts)):
            words, short, hashes = self.hashed(part)
            hashes, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            often = counts > 1
            at = short[first[often]]
            found = np.zeros(len(at), ENTRY)
            found["hash"], found["count"] = hashes[often], counts[often]
            found["size"] = self.lengths(part.data, Words(words.starts[at], words.ends[at], words.bounds), hashes[often])
            yield found

    def count(self, texts: Texts, table: Table) -> np.ndarray:
        """The number of tokens of each text."""
        pieces, owners = self.without_special(texts)
        totals = np.bincount(owners, minlength=len(texts.offsets) - 1) - 1  # one special token between two pieces
        for part, owners in self.parts(pieces, owners):
            words, short, hashes = self.hashed(part)
            slots = hashes & _U64(len(table.hashes) - 1)
            sizes = np.zeros(len(words.starts), np.int64)
            sizes[short] = table.sizes[slots]
            missed = np.flatnonzero(table.hashes[slots] != hashes)
            if len(missed):
                different, first, each = np.unique(hashes[missed], return_index=True, return_inverse=True)
                at = short[missed[first]]
                spans = Words(words.starts[at], words.ends[at], words.bounds)
                sizes[short[missed]] = self.lengths(part.data, spans, different)[each]
            long = np.setdiff1d(np.arange(len(sizes)), short, assume_unique=True)
            if len(long):
                sizes[long] = self.encode([part.data[words.starts[i] : words.ends[i]].tobytes() for i in long])
            sums = np.concatenate([[0], np.cumsum(sizes)])
            np.add.at(totals, owners, np.diff(sums[words.bounds]))
        return totals


@functools.lru_cache(maxsize=2)
def counter(path: str) -> PreTokenCounter:
    """This process's counter for a tokenizer file, kept from task to task."""
    return PreTokenCounter(path)


def _add(entries: list[np.ndarray], most: int) -> np.ndarray:
    """The entries with the counts of equal hashes added up, at most `most` of the most frequent."""
    every = np.concatenate([np.zeros(0, ENTRY), *entries])
    _, first, each = np.unique(every["hash"], return_index=True, return_inverse=True)
    added = every[first]
    added["count"] = np.bincount(each, every["count"], len(first)).astype(np.int64)
    return added if len(added) <= most else added[np.argsort(-added["count"], kind="stable")[:most]]


def frequent_table(texts: DataFrame, tokenizer: str) -> Table:
    """Numbers of tokens of the most frequent pre-tokens of a text column, in a table of fixed size.

    Each task proposes its most frequent ones.  Only these proposals are
    shuffled and added up, in rows by hash, and only the table reaches the driver.
    """

    def pack(row: int, entries: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row], pa.int32()), pa.array([entries.tobytes()], pa.binary())], ["row", "entries"])

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(0, ENTRY)
        for batch in batches:
            found = _add([found, *counter(tokenizer).frequent(texts_of(batch.column(0)))], REMEMBERED)
        rows = found["hash"] >> _U64(64 - TABLE_ROWS.bit_length() + 1)
        for row in np.unique(rows):
            yield pack(int(row), _add([found[rows == row]], PROPOSED))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, entries in zip(batch.column(0).to_pylist(), batch.column(1)):
                entries = np.frombuffer(entries.as_buffer(), ENTRY)
                rows[row] = _add([rows.get(row, entries[:0]), entries], 16 * PROPOSED)
        for row, entries in rows.items():
            yield pack(row, _add([entries], TABLE_SLOTS // TABLE_ROWS))

    schema = "row int, entries binary"
    rows = texts.mapInArrow(propose, schema).repartition("row").mapInArrow(add, schema).collect()
    entries = np.concatenate([np.zeros(0, ENTRY), *(np.frombuffer(r["entries"], ENTRY) for r in rows)])
    entries = entries[np.argsort(entries["count"], kind="stable")]  # the most frequent keeps its slot
    table = Table(np.arange(1, TABLE_SLOTS + 1, dtype=_U64), np.zeros(TABLE_SLOTS, np.uint16))
    slots = entries["hash"] & _U64(TABLE_SLOTS - 1)
    table.hashes[slots], table.sizes[slots] = entries["hash"], entries["size"]
    return table


def count_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for each row of `docs`, whatever its id.

    `tokenizer` is the file of a byte-level tokenizer.  Strings of its special
    tokens inside a text count as one token, as its library has it by default.
    A null or empty text has no bytes and no tokens.  Repeated rows, repeated
    ids and null ids each give a row; other columns are ignored, whatever their
    names; an empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    table = spark.sparkContext.broadcast(frequent_table(rows.select("text"), tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            columns = [batch.column(0), pa.array(np.diff(texts.offsets)), pa.array(counter(tokenizer).count(texts, table.value))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each of the `documents`, and whether it has more tokens than a training context."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(read_table(spark, source_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT_TOKENS)
