"""Text quality by a small convolutional network over bytes.

Filters look at a few bytes at a time along the whole text.  The text is cut
into overlapping chunks; each keeps the strongest answer of every filter.  The
strongest and the mean answer over all chunks make one probability.  Bytes need
no tokenizer, so markup, broken encodings and repeated characters stay visible.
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
from starmart.llm.words import Texts, portions, text_index, texts_of

BYTE_VALUES = 6
FILTER_BYTES = 12
FILTERS = 24
#: Bytes between two places where the filters look.
STRIDE = 3
#: A chunk has this many such places, and the next begins after two thirds of them.
CHUNK_PLACES = 120
CHUNK_STEP = 80
#: Labelled texts that the network is fitted to at most, drawn evenly.
SAMPLE_TEXTS = 4000
#: Scores from here on mean good text.
GOOD_FROM = 0.7


class Network(NamedTuple):
    """Learned numbers: values of each byte, filters and their offsets, weights of the answers, and a bias."""

    values: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


class Answers(NamedTuple):
    """What the filters say of some texts, with what learning needs."""

    windows: np.ndarray  # bytes seen at each place
    strongest: np.ndarray  # per chunk and filter, its place
    chunks: np.ndarray  # per chunk and filter, the answer there
    text: np.ndarray  # the text of each chunk
    features: np.ndarray  # per text, the greatest and the mean answers


def answers(network: Network, texts: Texts) -> Answers:
    """Run the filters over all bytes of the texts; what lies beyond a text's end counts as 0 bytes."""
    sizes = np.diff(texts.offsets)
    padded = np.zeros(len(texts.data) + FILTER_BYTES * len(sizes), np.uint8)
    padded[np.arange(len(texts.data)) + FILTER_BYTES * text_index(texts.offsets)] = texts.data
    begins = texts.offsets[:-1] + FILTER_BYTES * np.arange(len(sizes))

    def spaced(first: np.ndarray, counts: np.ndarray, step: int) -> np.ndarray:
        """`counts[i]` numbers from `first[i]` on, `step` apart, one after the other."""
        before = np.cumsum(counts) - counts
        return np.repeat(first - step * before, counts) + step * np.arange(counts.sum())

    places = np.maximum(1, -(-sizes // STRIDE))
    windows = np.lib.stride_tricks.sliding_window_view(padded, FILTER_BYTES)[spaced(begins, places, STRIDE)]
    said = network.values[windows].reshape(len(windows), -1) @ network.filters + network.offsets

    chunk_counts = np.maximum(1, -(-(places - CHUNK_PLACES) // CHUNK_STEP) + 1)
    text = np.repeat(np.arange(len(sizes)), chunk_counts)
    first = spaced(np.cumsum(places) - places, chunk_counts, CHUNK_STEP)
    # A last, shorter chunk repeats its text's last place.
    in_chunk = np.minimum(first[:, None] + np.arange(CHUNK_PLACES), (np.cumsum(places) - 1)[text][:, None])
    of_chunk = said[in_chunk]
    at = of_chunk.argmax(axis=1)
    chunks = np.maximum(np.take_along_axis(of_chunk, at[:, None], axis=1)[:, 0], 0)
    edges = np.cumsum(chunk_counts) - chunk_counts
    features = [np.maximum.reduceat(chunks, edges), np.add.reduceat(chunks, edges) / chunk_counts[:, None]]
    return Answers(windows, np.take_along_axis(in_chunk, at, axis=1), chunks, text, np.hstack(features))


def fit(texts: list[bytes], labels: np.ndarray, epochs: int = 5, rate: float = 0.01) -> Network:
    """Learn a network that makes the labels, 0 or 1, likely."""
    random = np.random.default_rng(0)
    normal = lambda scale, *shape: random.normal(0, scale, shape).astype(np.float32)
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    network = Network(
        normal(0.5, 256, BYTE_VALUES),
        normal((BYTE_VALUES * FILTER_BYTES) ** -0.5, BYTE_VALUES * FILTER_BYTES, FILTERS),
        np.zeros(FILTERS, np.float32),
        normal(0.1, 2 * FILTERS),
        np.full(1, np.log(share / (1 - share)), np.float32),
    )
    adam = Adam(list(network), rate)
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for start in range(0, len(order), 16):
            batch = order[start : start + 16]
            flat = np.frombuffer(b"".join(texts[i] for i in batch), np.uint8)
            seen = answers(network, Texts(flat, np.cumsum([0, *(len(texts[i]) for i in batch)])))
            error = (sigmoid(seen.features @ network.weights + network.bias) - labels[batch]) / len(batch)
            # The mean answer spreads a text's error over its chunks; the greatest sends it to one of them.
            by_text = (error[:, None] * network.weights).reshape(len(batch), 2, FILTERS)
            greatest = seen.chunks == seen.features[seen.text, :FILTERS]
            slope = by_text[seen.text, 0] * greatest + by_text[seen.text, 1] / np.bincount(seen.text)[seen.text][:, None]
            slope = (slope * (seen.chunks > 0)).astype(np.float32)
            filters, values = np.zeros_like(network.filters), np.zeros_like(network.values)
            for f in range(FILTERS):
                windows = seen.windows[seen.strongest[:, f]]
                filters[:, f] = slope[:, f] @ network.values[windows].reshape(len(windows), -1)
                to_bytes = slope[:, f, None, None] * network.filters[:, f].reshape(FILTER_BYTES, BYTE_VALUES)
                for v in range(BYTE_VALUES):
                    values[:, v] += np.bincount(windows.ravel(), to_bytes[:, :, v].ravel(), 256)
            adam.step([values, filters, slope.sum(axis=0), seen.features.T @ error, error.sum(keepdims=True)])
    return network


def train(labelled: DataFrame) -> Network:
    """Learn from (doc_id, text, label) rows, `SAMPLE_TEXTS` of them at most, drawn by a hash of their ids."""
    rows = sampled(labelled, SAMPLE_TEXTS).select(F.col("text").cast("binary").alias("text"), "label").toPandas()
    return fit([bytes(x) for x in rows["text"]], rows["label"].to_numpy(np.float32))


def score(docs: DataFrame, network: Network, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score) for each row: how likely its whole text is good.

    Null and empty texts are scored as such; rows that repeat or lack an id are
    scored like any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column(1))
            for first, end in portions(texts.offsets, 1 << 18):
                begin = texts.offsets[first]
                part = Texts(texts.data[begin : texts.offsets[end]], texts.offsets[first : end + 1] - begin)
                scores = sigmoid(answers(network, part).features @ network.weights + network.bias)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(scores.astype(float))], ["doc_id", "score"]
                )

    columns = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    return columns.mapInArrow(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all `documents` after learning from three quarters of the labelled ones."""
    docs = read_table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = train(labelled_texts(docs, read_table(spark, source_dir, "labels"), "quality", ~held_out))
    return score(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
