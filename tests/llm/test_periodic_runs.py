import random

import numpy as np
import pytest

from starmart.llm import periodic_runs
from tests.llm.texts import ODD_TEXTS, WHITE_SPACE_WORDS, made_up, with_odd_columns


def _expected(words, least=periodic_runs.LEAST_WORDS):
    """All runs by sliding each period over the words; the smallest period of a stretch counts."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j
    return sorted((start, q, length) for (start, length), q in found.items())


def _collapse(words, runs):
    dropped = {i for start, q, length in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def _periodic(seed):
    """Made-up words of a small alphabet with repeated stretches, some inside others."""
    rng = random.Random(seed)
    words = [rng.choice("abc") for _ in range(rng.randrange(30))]
    for _ in range(rng.randrange(5)):
        some = [rng.choice("abcdefgh") for _ in range(rng.randrange(1, 9))]
        words += (some * rng.randrange(1, 6))[: rng.randrange(1, 40)]
        if rng.random() < 0.3:
            words = words * 2 + words[: rng.randrange(5)]
    return rng.choice([" ", "\n", " \t"]).join(words)


@pytest.mark.parametrize("least", [2, 12])
def test_runs_are_those_of_sliding_periods(least):
    texts = [_periodic(i).split() for i in range(400)]
    bounds = np.cumsum([0, *map(len, texts)])
    words = np.array([hash(w) for text in texts for w in text])
    runs, owner = periodic_runs.runs_of(words, bounds, least)
    for i, text in enumerate(texts):
        assert [(a, q, n) for a, n, q in runs[owner == i].tolist()] == _expected(text, least)


def test_extensions_in_both_directions():
    rng = np.random.default_rng(1)
    some = [rng.integers(0, k, 60) for k in (1, 2, 3, 2)]
    symbols = np.concatenate([[-1], *some, some[1], some[3], [99]])
    levels = periodic_runs.grammar(symbols)
    assert len(np.unique(levels[-1].symbols)) == len(levels[-1].symbols)
    a, b = np.triu_indices(len(symbols), 1)
    for view, line in ((levels, symbols.tolist()), (periodic_runs.mirrored(levels), symbols[::-1].tolist())):
        found = periodic_runs.common_extension(view, a, b)
        for i, j, size in zip(a[::7].tolist(), b[::7].tolist(), found[::7].tolist()):
            assert line[i : i + size] == line[j : j + size] and line[i + size] != line[j + size]


def test_each_row_has_its_runs_and_its_collapsed_text(spark):
    texts = ODD_TEXTS + [_periodic(i) for i in range(60)] + [made_up(1, 400), "é ñ " * 40 + "end"]
    rows = list(enumerate(texts)) + [(0, "la " * 20), (None, "la la")]
    found = periodic_runs.find_runs(with_odd_columns(spark, rows).coalesce(1)).collect()
    for (doc_id, text), r in zip(rows, found):
        words = WHITE_SPACE_WORDS.findall(text or "")
        runs = _expected(words)
        assert (r.doc_id, r.n_words) == (doc_id, len(words))
        assert [(x.start, x.period, x.length) for x in r.runs] == runs
        assert r.collapsed == _collapse(words, runs)


def test_a_long_text_of_one_word_and_a_long_loop(spark):
    rows = [(1, "na " * 200_000), (2, " ".join(f"w{i % 4999}" for i in range(100_000)))]
    found = periodic_runs.find_runs(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [[tuple(x) for x in r.runs] for r in found] == [[(0, 200_000, 1)], [(0, 100_000, 4999)]]
    assert found[0].collapsed == "na" and len(found[1].collapsed.split()) == 4999


def test_empty_table(spark):
    assert periodic_runs.find_runs(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
