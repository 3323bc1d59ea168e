"""Documents linked by the Jaccard similarity of their word n-grams.

Two sets can only be similar if they share one of their rarest members, so
documents are joined on a prefix of each set in rare-first order.  Length,
positional and suffix filters remove most of the joined pairs; what is left is
verified once per pair, on the sets themselves.

Nearly all n-grams are in one document only.  One grouped pass over the prefixes
finds the others, with the two documents of those that have just two.  Groups of
near copies may be large, and all their pairs are not needed to know what hangs
together.  Where an n-gram has more documents, each is compared with the one of
smallest id first.  Then only the documents outside the n-gram's largest
component so far are compared with the rest.  Every pair that could still join
two components is looked at, so the components are exact.

How rare an n-gram is comes from a table of counts of fixed size over all
documents.  Cells hold many n-grams each, so the counts themselves are compared,
not their magnitudes: a passage that many documents share still stands out.  Any
order gives the same links; this one gives few candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.documents import identified, read_table
from starmart.llm.tables import count_cells
from starmart.llm.words import WHITE_SPACE, Texts, chain, find_words, hash_words, mix, portions, texts_of
from starmart.operators.graph import connected_components
from starmart.operators.joins import broadcast_if_small
from starmart.sources.storage import materialize, temporary_tables

#: Stores a table for as long as a search lasts.
Store = Callable[[DataFrame], DataFrame]

GRAM_WORDS = 5
#: Links have at least this many hundredths of their n-grams in common.
SIMILAR_PERCENT = 80

#: Bytes of text whose n-grams are hashed at once, and texts whose sets a worker holds at once.
PORTION_BYTES = 1 << 19
HELD_TEXTS = 1000

_CELL_BITS = 20  # size of the table of counts
_RANGE_MEMBERS = 8  # the suffix filter counts the members of a set in ranges of about so many


def _sets(column: pa.Array, gram: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct n-grams; a text with fewer words has one."""
    texts = texts_of(column)
    for first, end in portions(texts.offsets, PORTION_BYTES):
        begin = texts.offsets[first]
        part = Texts(texts.data[begin : texts.offsets[end]], texts.offsets[first : end + 1] - begin)
        words = find_words(part, WHITE_SPACE)
        hashes = hash_words(part.data, words)
        grams = hashes
        for i in range(1, gram):
            grams = chain(grams[:-1], hashes[i:])
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            if b - a >= gram:
                yield np.unique(grams[a : b - gram + 1])
            else:
                whole = hashes[a : min(a + 1, b)]
                for i in range(a + 1, b):
                    whole = chain(whole, hashes[i : i + 1])
                yield whole


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of `HELD_TEXTS` at most."""
    for batch in batches:
        for first in range(0, len(batch), HELD_TEXTS):
            yield batch.slice(first, HELD_TEXTS)


def _cells(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def gram_rarity(texts: DataFrame, gram: int) -> np.ndarray:
    """For each cell of the table, how many n-grams of documents fall into it."""
    counts = count_cells(texts, lambda batch: map(_cells, _sets(batch.column(1), gram)), 1 << _CELL_BITS)
    return np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)


def _range_counts(grams: np.ndarray) -> np.ndarray:
    """Members in each range of a set; the number of ranges is a power of two that grows with the set."""
    ranges = 1 << (len(grams) // _RANGE_MEMBERS).bit_length()
    return np.bincount((grams & np.uint64(ranges - 1)).astype(np.int64), minlength=ranges)


def gram_sets(texts: DataFrame, gram: int, percent: int) -> DataFrame:
    """Per document the size of its set, a signature, its members by range, and its rarest members."""
    rarity = texts.sparkSession.sparkContext.broadcast(gram_rarity(texts, gram))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_parts(batches):
            sizes, signatures, ranges, prefixes = [], [], [], []
            for grams in _sets(batch.column(1), gram):
                n = len(grams)
                sizes.append(n)
                signatures.append((int(mix(grams).sum()), int(np.bitwise_xor.reduce(grams))))
                ranges.append(_range_counts(grams))
                rare_first = np.argsort(rarity.value[_cells(grams)], kind="stable")
                prefixes.append(grams[rare_first[: n - -(-percent * n // 100) + 1]])
            lists = lambda parts: np.cumsum([0, *map(len, parts)]).astype(np.int32)
            signatures = np.array(signatures, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int32()),
                    pa.array(signatures[:, 0]),
                    pa.array(signatures[:, 1]),
                    pa.ListArray.from_arrays(lists(ranges), np.concatenate([np.zeros(0, np.int32), *ranges]).astype(np.int32)),
                    pa.ListArray.from_arrays(lists(prefixes), np.concatenate([np.zeros(0, np.uint64), *prefixes]).view(np.int64)),
                ],
                ["doc_id", "size", "sum", "xor", "ranges", "prefix"],
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, size int, sum bigint, xor bigint, ranges array<int>, prefix array<bigint>"
    return texts.mapInArrow(describe, schema)


def _least_shared(a: Column, b: Column, percent: int) -> Column:
    """The fewest common members that make sets of these sizes similar."""
    return F.ceil((a + b) * percent / (100 + percent) - 1e-9)


def _could_match(size_a: Column, size_b: Column, rest: Column, percent: int) -> Column:
    """Length and positional filters; `rest` is the fewest members that a side has from a shared n-gram on."""
    return (F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent) & (
        rest >= _least_shared(size_a, size_b, percent)
    )


def _most_shared(a: Column, b: Column) -> Column:
    """The most members that two sets can share, given their counts by range."""

    def folded(x: Column, y: Column) -> Column:
        """`x` with as many ranges as `y`, where it has twice as many."""
        halves = F.slice(x, F.lit(1), F.size(y)), F.slice(x, F.size(y) + 1, F.size(y))
        return F.when(F.size(x) > F.size(y), F.zip_with(*halves, lambda u, v: u + v)).otherwise(x)

    return F.aggregate(F.zip_with(folded(a, b), folded(b, a), lambda u, v: F.least(u, v)), F.lit(0), lambda total, u: total + u)


def verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, gram: int, percent: int, store: Store) -> DataFrame:
    """Those of the distinct pairs (src, dst) whose sets are similar enough; stored."""
    sides = {x: sets.select(F.col("doc_id").alias(x), F.col("size").alias(f"{x}_size"), F.col("ranges").alias(f"{x}_ranges")) for x in ("src", "dst")}
    sizes = F.col("src_size"), F.col("dst_size")
    # Sets of similar sizes have equally many ranges, or one has twice as many.
    pairs = pairs.join(sides["src"], "src").join(sides["dst"], "dst").where(_could_match(*sizes, F.least(*sizes), percent))
    common = _most_shared(F.col("src_ranges"), F.col("dst_ranges"))
    pairs = store(pairs.where(common >= _least_shared(*sizes, percent)).select("src", "dst"))
    needed = store(pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct())

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_parts(batches):
            blobs = pa.array([x.tobytes() for x in _sets(batch.column(1), gram)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), blobs], ["doc_id", "grams"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                similar.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    id_type = texts.schema["doc_id"].dataType.simpleString()
    needed_texts = texts.join(broadcast_if_small(needed), "doc_id", "left_semi")
    grams = store(needed_texts.mapInArrow(members, f"doc_id {id_type}, grams binary"))
    both = pairs.join(grams.withColumnsRenamed({"doc_id": "src", "grams": "src_grams"}), "src").join(
        grams.withColumnsRenamed({"doc_id": "dst", "grams": "dst_grams"}), "dst"
    )
    both = both.select("src", "dst", "src_grams", "dst_grams")
    return store(both.mapInArrow(compare, f"src {id_type}, dst {id_type}"))


def _pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")]


def near_copy_groups(
    docs: DataFrame,
    gram: int = GRAM_WORDS,
    percent: int = SIMILAR_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """For each document, the size of its n-gram set and the smallest id linked to it, directly or not.

    Words are set apart by ASCII white space; A-Z count as a-z.  A text with
    fewer than `gram` words has its whole sequence as one n-gram.  Null, empty
    and blank texts have none and are linked with nothing.  Rows without an id
    are left out and repeated ids are one document (see `identified`); an empty
    table gives no rows.  Returns (doc_id, n_shingles, component_id).
    """
    texts = identified(docs, id_column, text_column)
    with temporary_tables(docs.sparkSession, "near-copies") as store:
        sets = store(gram_sets(texts, gram, percent))
        # Equal sets form one class, for which its smallest id stands.
        alike = ["size", "sum", "xor"]
        classes = sets.where("size > 0").groupBy(*alike).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
        classes = store(classes.where("n > 1").drop("n"))
        members = sets.select("doc_id", *alike).join(broadcast_if_small(classes), alike, "left")
        members = materialize(members.select("doc_id", "size", F.coalesce("first_id", "doc_id").alias("first_id")), "members")
        links = _links(texts, sets, members.where("first_id <> doc_id").select("doc_id"), gram, percent, store)
        linked = links.select(F.explode(F.array("src", "dst")).alias("id"))
        groups = materialize(connected_components(linked, links), "groups")
    return members.join(broadcast_if_small(groups), F.col("first_id") == F.col("id"), "left").select(
        "doc_id", F.col("size").cast("bigint").alias("n_shingles"), F.coalesce("component", "first_id").alias("component_id")
    )


def _links(texts: DataFrame, sets: DataFrame, repeats: DataFrame, gram: int, percent: int, store: Store) -> DataFrame:
    """Links (src, dst) between different sets, enough to connect all that hang together."""
    entries = sets.join(broadcast_if_small(repeats), "doc_id", "left_anti").select(
        "doc_id", "size", F.posexplode("prefix").alias("position", "gram")
    )
    left = F.col("size") - F.col("position")
    shared = entries.groupBy("gram").agg(
        F.count("*").alias("n"),
        F.min("doc_id").alias("lead"),
        F.max("doc_id").alias("other"),
        F.min("size").alias("least"),
        F.max("size").alias("greatest"),
        F.min(left).alias("rest"),
    )
    shared = store(shared.where("n > 1"))
    of_two = shared.where("n = 2").where(_could_match(F.col("least"), F.col("greatest"), F.col("rest"), percent))
    many = store(entries.join(broadcast_if_small(store(shared.where("n > 2").select("gram", "lead"))), "gram"))
    first = of_two.select(*_pair("lead", "other")).unionByName(many.where("doc_id <> lead").select(*_pair("doc_id", "lead")))
    first = store(first.distinct())
    links = verified(first, sets, texts, gram, percent, store)
    if many.isEmpty():
        return links

    found = store(connected_components(many.select(F.col("doc_id").alias("id")), links))
    placed = store(many.join(broadcast_if_small(found), F.col("doc_id") == F.col("id")).drop("id", "lead"))
    sizes = placed.groupBy("gram", "component").agg(F.count("*").alias("n"))
    largest = F.max_by("component", F.struct("n", "component")).alias("largest")
    apart = store(sizes.groupBy("gram").agg(largest, F.count("*").alias("components")).where("components > 1"))
    placed = store(placed.join(broadcast_if_small(apart), "gram"))
    rest = F.least(*(F.col(f"{x}.size") - F.col(f"{x}.position") for x in "ab"))
    pairs = placed.alias("a").join(
        placed.where("component <> largest").alias("b"),
        (F.col("a.gram") == F.col("b.gram"))
        & (F.col("a.component") != F.col("b.component"))
        & _could_match(F.col("a.size"), F.col("b.size"), rest, percent),
    )
    pairs = store(pairs.select(*_pair("a.doc_id", "b.doc_id")).distinct().join(first, ["src", "dst"], "left_anti"))
    return links.unionByName(verified(pairs, sets, texts, gram, percent, store))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each group of linked ones: the one of smallest id."""
    dropped = materialize(near_copy_groups(docs).where("doc_id <> component_id").select("doc_id"), "near-copies")
    return docs.join(broadcast_if_small(dropped), "doc_id", "left_anti")


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near copies among all `documents`."""
    return near_copy_groups(read_table(spark, source_dir, "documents"))
