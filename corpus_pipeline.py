"""From a crawl of documents to packed training sequences, in five stages.

Each stage takes (spark, docs, source_dir) and returns what it keeps of `docs`;
the last returns the pieces of the documents with their places in sequences.
Stages hand over Parquet files, so a later one never repeats an earlier one's
work, and a run can be looked at stage by stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import copies, decontaminate, language, near_copies, packing
from starmart.llm.documents import read_table
from starmart.sources.storage import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters, and noise that fits no language of the corpus."""
    return language.keep_known_languages(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one of each group of texts linked by their five-word sequences."""
    return near_copies.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all documents, cut and packed into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, source_dir), "pipeline", name.replace(" ", "-"))
    return docs
