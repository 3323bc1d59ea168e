import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from starmart.llm import ngram_model
from tests.llm.texts import ODD_TEXTS, made_up, with_odd_columns, words

END = "</s>"


class PlainModel:
    """The same formulas over dictionaries."""

    def __init__(self, texts):
        tokens = [[*words(t), END] for t in texts]
        self.counts = Counter(w for ws in tokens for w in ws)
        self.triples = Counter(t for ws in tokens for t in zip([END, END, *ws], [END, *ws], ws))
        self.pairs = Counter((v, w) for _, v, w in self.triples)
        self.seen = Counter(second for _, second in self.pairs)
        self.after = {}
        for (first, _), n in self.pairs.items():
            self.after.setdefault(first, []).append(n)
        self.after_two = {}
        for (*context, _), n in self.triples.items():
            self.after_two.setdefault(tuple(context), []).append(n)
        by_number = lambda numbers: np.array([sum(n == i for n in numbers) for i in (1, 2, 3, 4)])
        self.triple_discounts = ngram_model._discounts(by_number(self.triples.values()))
        self.pair_discounts = ngram_model._discounts(by_number(self.pairs.values()))
        self.word_discounts = ngram_model._discounts(by_number(self.seen.values()))

    def after_one(self, first, second):
        total, seen = len(self.pairs), self.seen[second]
        rest = sum(self.word_discounts[min(n, 3)] for n in self.seen.values()) / total
        alone = (seen - self.word_discounts[min(seen, 3)]) / total + rest / (len(self.counts) + 1)
        if not self.counts[first]:
            return alone
        times = self.pairs[first, second]
        left = sum(self.pair_discounts[min(n, 3)] for n in self.after[first])
        return (times - self.pair_discounts[min(times, 3)] + left * alone) / sum(self.after[first])

    def chance(self, before, first, second):
        numbers = self.after_two.get((before, first))
        if not numbers:
            return self.after_one(first, second)
        times = self.triples[before, first, second]
        left = sum(self.triple_discounts[min(n, 3)] for n in numbers)
        return (times - self.triple_discounts[min(times, 3)] + left * self.after_one(first, second)) / sum(numbers)


@pytest.mark.parametrize("spread", [5, 750_000])
def test_scores_match_the_formulas(spark, monkeypatch, spread):
    monkeypatch.setattr(ngram_model, "SHARD_TEXT_BYTES", 2000)
    monkeypatch.setattr(ngram_model, "SPREAD_COUNT", spread)
    known = ODD_TEXTS + [made_up(i, 80, 60) for i in range(20)]
    other = ODD_TEXTS + [made_up(100 + i, 50, 90) for i in range(5)]
    model = ngram_model.train(with_odd_columns(spark, list(enumerate(known))))
    plain = PlainModel(known)
    assert math.isclose(sum(plain.chance(END, "w1", w) for w in [*plain.counts, "never"]), 1)
    rows = ngram_model.score(with_odd_columns(spark, list(enumerate(other))), model).collect()
    assert len(rows) == len(other)
    for r in rows:
        tokens = [*words(other[r.doc_id]), END]
        expected = sum(math.log10(plain.chance(*x)) for x in zip([END, END, *tokens], [END, *tokens], tokens))
        assert math.isclose(r.score, expected, rel_tol=1e-9)
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(plain.counts[w] > 0 for w in tokens))
        assert math.isclose(r.perplexity, 10 ** (-expected / len(tokens)), rel_tol=1e-9)


def test_nothing_to_learn_from(spark):
    model = ngram_model.train(spark.createDataFrame([], "doc_id bigint, text string"))
    (row,) = ngram_model.score(spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), model).collect()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0.0)


def test_files_take_few_bytes_for_each_triple(spark):
    texts = [made_up(i, 300) for i in range(200)]
    model = ngram_model.train(with_odd_columns(spark, list(enumerate(texts))))
    folder = Path(model.words.folder.removeprefix("file://"))
    assert sum(x.stat().st_size for x in folder.iterdir()) < 12 * len(PlainModel(texts).triples)
