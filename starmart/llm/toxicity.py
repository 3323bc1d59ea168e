"""Toxicity of whole texts by a factorization machine over hashed terms.

A linear model adds up the weights of the terms in a text.  A factorization
machine also gives each term a small vector, and the products of these vectors
weigh every pair of terms that occur together, so an insult can count for more
next to the name of a group.

Terms are words and the beginnings of words, which catch inflected and compound
forms.  Counts over all labelled texts tell which hashed terms say anything
about the label; the others are left out, so a long text isn't judged by the
number of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.documents import read_table
from starmart.llm.learning import Adam, labelled_texts, sampled, sigmoid
from starmart.llm.tables import count_cells
from starmart.llm.words import NOT_ALPHANUMERIC, Texts, Words, find_words, hash_words, portions, text_index, texts_of

TERM_BITS = 19
#: Lengths in bytes of the beginnings of words that count as terms.
BEGINNINGS = (4, 5, 6)
#: Terms kept at most, and the likelihood ratio (G) that a term needs.
KEPT_TERMS = 4096
LEAST_RATIO = 25.0
#: Labelled texts that the machine is fitted to at most, drawn evenly.
SAMPLE_TEXTS = 30_000
FACTORS = 4
#: Scores from here on mean toxic.
TOXIC_FROM = 0.7


class Machine(NamedTuple):
    """A fitted factorization machine; `number` maps each hashed term to its row, or to -1."""

    number: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        """Probability for each text, given distinct (term, text) pairs."""
        v = self.factors[terms]
        sums = np.stack([np.bincount(text, x, texts) for x in v.T], axis=1)
        squares = np.bincount(text, (v**2).sum(axis=1), texts)
        logits = self.bias + np.bincount(text, self.weights[terms], texts) + 0.5 * ((sums**2).sum(axis=1) - squares)
        return sigmoid(logits)


def text_terms(column: pa.Array, number: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, number of texts, terms, text of each term), distinct, for portions of the texts."""
    texts = texts_of(column)
    for first, end in portions(texts.offsets):
        begin = texts.offsets[first]
        part = Texts(texts.data[begin : texts.offsets[end]], texts.offsets[first : end + 1] - begin)
        words = find_words(part, NOT_ALPHANUMERIC)
        of_word = text_index(words.bounds)
        found = []
        for length in (None, *BEGINNINGS):
            longer = slice(None) if length is None else np.flatnonzero(words.ends - words.starts > length)
            starts = words.starts[longer]
            ends = words.ends[longer] if length is None else starts + length
            terms = (hash_words(part.data, Words(starts, ends, words.bounds)) >> np.uint64(64 - TERM_BITS)).astype(np.int64)
            terms = (terms + (length or 0) * 0x9E37) & ((1 << TERM_BITS) - 1)
            of_term = of_word[longer]
            if number is not None:
                terms = number[terms]
                terms, of_term = terms[terms >= 0], of_term[terms >= 0]
            found.append((of_term << TERM_BITS) + terms)
        distinct = np.unique(np.concatenate(found))
        yield first, end - first, distinct & ((1 << TERM_BITS) - 1), distinct >> TERM_BITS


def telling_terms(labelled: DataFrame) -> np.ndarray:
    """For each hashed term its number among those that tell the label, or -1."""
    size = 1 << TERM_BITS

    def cells(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        labels = batch.column(2).to_numpy()
        for first, _, terms, text in text_terms(batch.column(1)):
            yield 2 * terms + labels[first + text]
        yield 2 * size + labels

    counts = count_cells(labelled, cells, 2 * size + 2).reshape(-1, 2).astype(float)
    with_term, texts = counts[:-1], np.maximum(counts[-1], 1)
    expected = with_term.sum(axis=1, keepdims=True) * texts / texts.sum()
    without, not_expected = texts - with_term, texts - expected
    part = lambda seen, due: (seen * np.log(np.maximum(seen, 1e-9) / np.maximum(due, 1e-9))).sum(axis=1)
    ratio = 2 * (part(with_term, expected) + part(without, not_expected))
    best = np.argsort(-ratio, kind="stable")[:KEPT_TERMS]
    number = np.full(size, -1, np.int32)
    best = best[ratio[best] >= LEAST_RATIO]
    number[best] = np.arange(len(best))
    return number


def fit(
    terms: list[np.ndarray], labels: np.ndarray, size: int, epochs: int = 12, rate: float = 0.05, decay: float = 1e-4
) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and factors that make the labels likely, by Adam on small batches."""
    random = np.random.default_rng(0)
    values = [np.zeros(1), np.zeros(size), random.normal(0, 0.05, (size, FACTORS))]
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    values[0][:] = np.log(share / (1 - share))
    adam = Adam(values, rate)
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for at in range(0, len(order), 256):
            batch = order[at : at + 256]
            x = np.zeros((len(batch), size))
            for i, row in enumerate(batch):
                x[i, terms[row]] = 1
            bias, weights, factors = values
            sums = x @ factors
            logits = bias + x @ weights + 0.5 * ((sums**2).sum(axis=1) - x @ (factors**2).sum(axis=1))
            error = (sigmoid(logits) - labels[batch]) / len(batch)
            adam.step(
                [
                    error.sum(keepdims=True),
                    x.T @ error + decay * weights,
                    x.T @ (error[:, None] * sums) - factors * (x.T @ error)[:, None] + decay * factors,
                ]
            )
    return float(values[0][0]), values[1], values[2]


def train(labelled: DataFrame) -> Machine:
    """Learn from (doc_id, text, label) rows; labels are 0 or 1.

    Which terms count is decided over all rows.  The machine itself is fitted
    to `SAMPLE_TEXTS` of them at most, drawn by a hash of their ids.
    """
    number = telling_terms(labelled)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, size, terms, text in text_terms(batch.column(1), number):
                bounds = np.searchsorted(text, np.arange(size + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(bounds, terms.astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(2)[first : first + size], lists], ["label", "terms"])

    rows = sampled(labelled, SAMPLE_TEXTS).select("doc_id", "text", "label")
    table = rows.mapInArrow(select, "label int, terms array<int>").toPandas()
    labels = table["label"].to_numpy(float)
    return Machine(number, *fit([np.asarray(x, int) for x in table["terms"]], labels, max(1, int(number.max()) + 1)))


def score(docs: DataFrame, machine: Machine, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score) for each row: how likely its whole text is toxic.

    Null and empty texts have no terms and get the score of such texts; rows
    that repeat or lack an id are scored like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, size, terms, text in text_terms(batch.column(1), shared.value.number):
                scores = pa.array(shared.value.score(terms, text, size))
                yield pa.RecordBatch.from_arrays([batch.column(0)[first : first + size], scores], ["doc_id", "score"])

    columns = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    return columns.mapInArrow(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all `documents` after learning from two thirds of the labelled ones."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    machine = train(labelled_texts(docs, read_table(spark, source_dir, "labels"), "toxic", ~held_out))
    return score(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )
