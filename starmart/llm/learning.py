"""What the classifiers share: labelled texts, and gradient steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import broadcast_if_small
from starmart.sources.storage import materialize


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learn: Column) -> DataFrame:
    """(doc_id, text, label) of the documents that have this label and for which `learn` holds.

    Of equal texts one is enough to learn from, the one of smallest id; it has
    the greatest label where several rows label it.
    """
    # The small tables are stored, so that their sizes are known and the texts need not move.
    chosen = labels.where(learn & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = materialize(chosen, "labels")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(broadcast_if_small(chosen), "doc_id")
    first = texts.groupBy(F.xxhash64("text").alias("hash"), F.length("text")).agg(F.min("doc_id").alias("doc_id"))
    return texts.join(broadcast_if_small(materialize(first.select("doc_id"), "first-texts")), "doc_id", "left_semi")


def sampled(rows: DataFrame, size: int) -> DataFrame:
    """At most `size` of the rows, drawn evenly by a hash of their ids."""
    chosen = rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return rows.join(F.broadcast(chosen), "doc_id", "left_semi")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


class Adam:
    """Moves arrays in place against their gradients, with a step fitted to each number (Kingma and Ba, 2015)."""

    def __init__(self, values: list[np.ndarray], rate: float) -> None:
        self.values, self.rate, self.steps = values, rate, 0
        self.means, self.squares = ([np.zeros_like(v) for v in values] for _ in range(2))

    def step(self, slopes: list[np.ndarray]) -> None:
        self.steps += 1
        for value, slope, mean, square in zip(self.values, slopes, self.means, self.squares):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            value -= self.rate * (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.999**self.steps)) + 1e-8)
