import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmart.llm import token_counts
from starmart.llm.words import texts_of
from tests.llm.texts import ODD_TEXTS, made_up, with_odd_columns

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
#: Apostrophes, runs of white space of every kind, digits, signs, marks and special tokens, all made up.
PARTS = ["'s", "'re", "'ve", "'ll", "'S", "''d", "don't", " 'tis", "x", "é", "日本", "ñandú", "12", "٣", "½", "!", "...", "—", "'", "́"]
PARTS += [" ", "  ", "\n", " \n", "\t", " ", " ", "　 ", "\x1c", "\x85", "<|endoftext|>", "<|endof", "text|>", "🙂", "A", "the", " and"]


def _expected(texts):
    tokenizer = Tokenizer.from_file(PATH)
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def _mixed(seed, size):
    rng = random.Random(seed)
    return "".join(rng.choice(PARTS) for _ in range(size))


@pytest.mark.parametrize("portion", [64, 1 << 20])
def test_counts_are_those_of_the_tokenizer(monkeypatch, portion):
    monkeypatch.setattr(token_counts, "PORTION_BYTES", portion)
    texts = ODD_TEXTS + [_mixed(i, 1 + i % 60) for i in range(1500)] + [made_up(3, 500), "ab" * 300 + " c", " " * 700]
    empty = token_counts.Table(np.arange(1, 9, dtype=np.uint64), np.zeros(8, np.uint16))
    found = token_counts.PreTokenCounter(PATH).count(texts_of(pa.array(texts)), empty)
    assert found.tolist() == _expected(texts)


def test_each_row_of_a_table_is_counted(spark):
    texts = ODD_TEXTS + [_mixed(i, 40) for i in range(50)] + [made_up(i, 300) for i in range(20)]
    rows = list(enumerate(texts)) + [(0, "again"), (None, "no id"), (None, None)]
    found = token_counts.count_tokens(with_odd_columns(spark, rows).repartition(5), PATH).collect()
    sizes = [len((t or "").encode()) for _, t in rows]
    expected = zip([i for i, _ in rows], sizes, _expected([t for _, t in rows]))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_frequent_pre_tokens_enter_the_table(spark):
    docs = spark.range(40).selectExpr("concat(repeat('the table ', 30), 'rare', id) AS text")
    table = token_counts.frequent_table(docs, PATH)
    filled = np.flatnonzero(table.hashes & np.uint64(token_counts.TABLE_SLOTS - 1) == np.arange(token_counts.TABLE_SLOTS))
    assert table.sizes[filled].tolist() == [1] * 4  # `the`, ` the`, ` table` and ` rare`


def test_empty_table(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id bigint, text string"), PATH).count() == 0


def test_documents_over_the_limit(spark, scratch_dir):
    rows = [(1, "word " * 1023 + "word"), (2, "word " * 1024 + "word"), (3, None)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    found = token_counts.document_token_counts(spark, scratch_dir).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(1, 5119, 1024, False), (2, 5124, 1025, True), (3, 0, 0, False)]
