"""Benchmark passages inside documents, found by winnowing.

Of every run of `WINDOW` consecutive `GRAM`-word hashes only the smallest is
kept as a fingerprint.  Any span of GRAM + WINDOW - 1 words that a document
shares with a benchmark item holds one whole run, and both sides keep the same
hash of it, so a join on fingerprints misses no such span.  Each match is then
extended along the item, word by word, which also removes chance matches.

Everything is DataFrame functions.  Only fingerprints, never texts, are
compared between documents and items, and a passage that many documents share
costs rows in proportion to those documents.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.documents import identified, read_table
from starmart.operators.joins import broadcast_if_small
from starmart.sources.storage import materialize

GRAM = 5
WINDOW = 6
#: Shortest shared span that counts; items with fewer words count when found whole.
SPAN_WORDS = GRAM + WINDOW - 1

_LETTERS_OR_DIGITS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_BETWEEN_WORDS = _LETTERS_OR_DIGITS.replace("^", "") + "+"


def split_words(text: Column) -> Column:
    """The words of a text, A-Z in lower case: runs of anything but ASCII punctuation and blanks."""
    return F.array_remove(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), _BETWEEN_WORDS), "")


def _fingerprints(rows: DataFrame, key: str, gram: int, window: int) -> DataFrame:
    """(key, hash, position) of the hashes that winnowing keeps, for rows with `words`.

    Each value holds a hash in its upper half and the position in its lower, so
    the smallest of a window is the leftmost of the smallest hashes.
    """
    upper = F.lit(-(1 << 32))
    grams = F.transform(
        F.sequence(F.lit(0), F.size("words") - gram),
        lambda i: F.xxhash64(F.slice("words", i + 1, gram)).bitwiseAND(upper).bitwiseOR(i.cast("bigint")),
    )
    # A condition on the rows would be moved to the scan and split every text once more.
    hashed = rows.select(key, F.when(F.size("words") >= gram + window - 1, grams).alias("grams"))
    smallest = F.transform(
        F.sequence(F.lit(1), F.size("grams") - (window - 1)), lambda i: F.array_min(F.slice("grams", i, window))
    )
    kept = hashed.select(key, F.explode(F.array_distinct(smallest)).alias("kept"))
    return kept.select(
        key, F.shiftright("kept", 32).alias("hash"), F.col("kept").bitwiseAND(0xFFFFFFFF).cast("int").alias("position")
    )


def _matches(docs: DataFrame, items: DataFrame, gram: int, window: int) -> DataFrame:
    """(doc_id, item, shift, item_words): word 0 of the item would stand at `shift`."""
    sizes = items.select("item", F.size("words").alias("item_words"))
    marks = materialize(_fingerprints(items, "item", gram, window).join(sizes, "item"), "fingerprints")
    marks = marks.withColumnRenamed("position", "item_position")
    return _fingerprints(docs, "doc_id", gram, window).join(broadcast_if_small(marks), "hash").select(
        "doc_id", "item", (F.col("position") - F.col("item_position")).alias("shift"), "item_words"
    )


def shared_spans(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Word spans that documents share with items, as (doc_id, item_id, first_word, end_word).

    `benchmark` has the columns item_id and text.  A span is as long as the two
    texts agree, `SPAN_WORDS` at least, or a whole item with fewer words.  An
    item that occurs several times gives several spans, which may overlap; rows
    that repeat an item count once.  Null or empty texts share nothing, and an
    empty table on either side gives no rows.
    """
    docs = identified(docs, id_column, text_column)
    items = benchmark.select("item_id", split_words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    items = materialize(items.select(F.monotonically_increasing_id().alias("item"), "item_id", "words"), "items")
    texts = docs.select("doc_id", split_words(F.col("text")).alias("words"))
    found = _matches(texts, items.where(F.size("words") >= SPAN_WORDS), GRAM, WINDOW)
    short = items.where(F.size("words") < SPAN_WORDS)
    for row in short.select(F.size("words").alias("n")).distinct().collect():  # nine lengths at most
        found = found.unionByName(_matches(texts, short.where(F.size("words") == row.n), row.n, 1))
    found = materialize(found.distinct(), "matches")

    with_matches = docs.join(broadcast_if_small(found.select("doc_id").distinct()), "doc_id", "left_semi")
    before = F.least("shift", F.lit(0))
    aligned = (
        with_matches.select("doc_id", split_words(F.col("text")).alias("words"))
        .join(broadcast_if_small(found), "doc_id")
        .select(
            "doc_id", "item", "shift", F.slice("words", F.greatest("shift", F.lit(0)) + 1, F.col("item_words") + before).alias("near")
        )
        .join(broadcast_if_small(items), "item")
    )
    size = F.size("words")
    # The places where the two differ, with one before and one after the item, bound the runs that agree.
    differing = aligned.select(
        "doc_id",
        "item_id",
        "shift",
        size.alias("size"),
        F.concat(
            F.array(F.lit(-1)),
            F.filter(
                F.sequence(F.lit(0), size - 1), lambda j: ~F.get("words", j).eqNullSafe(F.get("near", j + before))
            ),
            F.array(size),
        ).alias("bounds"),
    )
    runs = differing.select(
        "doc_id", "item_id", "shift", "size", F.posexplode("bounds").alias("at", "end"), "bounds"
    ).select("doc_id", "item_id", "shift", "size", (F.get("bounds", F.col("at") - 1) + 1).alias("begin"), "end")
    return runs.where(F.col("end") - F.col("begin") >= F.least("size", F.lit(SPAN_WORDS))).select(
        "doc_id",
        "item_id",
        (F.col("shift") + F.col("begin")).alias("first_word"),
        (F.col("shift") + F.col("end")).alias("end_word"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the documents that share a span with a benchmark item."""
    found = materialize(shared_spans(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(broadcast_if_small(found), "doc_id", "left_anti")


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per row of `documents`: its words, those inside benchmark passages, and the items found."""
    docs = read_table(spark, source_dir, "documents")
    spans = materialize(shared_spans(docs, read_table(spark, source_dir, "benchmark")), "spans")
    earlier = Window.partitionBy("doc_id").orderBy("first_word", "end_word").rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.greatest("first_word", F.coalesce(F.max("end_word").over(earlier), F.lit(0)))
    hits = (
        spans.select("doc_id", "item_id", F.greatest(F.col("end_word") - covered_to, F.lit(0)).alias("new_words"))
        .groupBy("doc_id")
        .agg(F.sum("new_words").alias("n_hit"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )
    counted = docs.select(
        "doc_id", F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), _BETWEEN_WORDS), "")).alias("n_words")
    )
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(hits, "doc_id", "left").select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items), ","), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )
