import random

import numpy as np

from starmart.llm import quality, toxicity
from starmart.llm.learning import labelled_texts
from tests.llm.texts import ODD_TEXTS, made_up, with_odd_columns


def _labelled(spark, texts, labels):
    return spark.createDataFrame(list(zip(range(len(texts)), texts, labels)), "doc_id bigint, text string, label int")


def test_toxicity_of_held_out_texts(spark):
    # Made-up words stand for insults; one stem has many endings.
    rng = random.Random(3)
    insults = ["blorg", "snarfle"] + [f"grumpf{x}" for x in ("en", "ish", "o", "ling", "er", "ata")]
    labels = [int(i % 5 == 0) for i in range(600)]
    texts = [made_up(i, rng.choice([20, 300])) + (f" {rng.choice(insults)} {made_up(-i, 9)}" if y else "") for i, y in enumerate(labels)]
    machine = toxicity.train(_labelled(spark, texts[:400], labels[:400]))
    rows = list(enumerate(texts[400:] + ODD_TEXTS))
    scores = {r.doc_id: r.score for r in toxicity.score(with_odd_columns(spark, rows), machine).collect()}
    assert len(scores) == len(rows) and all(0 <= x <= 1 for x in scores.values())
    right = sum((scores[i] >= toxicity.TOXIC_FROM) == bool(y) for i, y in enumerate(labels[400:]))
    assert right >= 190
    assert max(scores[i] for i in range(200, len(rows))) < toxicity.TOXIC_FROM


def test_a_pair_of_terms_can_say_what_neither_says_alone():
    # Term 0 and term 1 are each harmless; together they mark the label.
    terms = [np.array(x, int) for x in ([0], [1], [0, 1], [])] * 100
    bias, weights, factors = toxicity.fit(terms, np.array([0, 0, 1, 0] * 100, float), 2, epochs=60)
    machine = toxicity.Machine(np.arange(2), bias, weights, factors)
    scores = machine.score(np.array([0, 1, 0, 1]), np.array([0, 1, 2, 2]), 4)
    assert scores[2] > 0.9 and max(scores[[0, 1, 3]]) < 0.1


def test_quality_of_held_out_texts(spark):
    labels = [int(i % 4 > 0) for i in range(400)]
    texts = [made_up(i, 60) if y else made_up(i, 60).replace(" ", " | ") for i, y in enumerate(labels)]
    network = quality.train(_labelled(spark, texts[:300], labels[:300]))
    rows = list(enumerate(texts[300:] + ODD_TEXTS))
    scores = {r.doc_id: r.score for r in quality.score(with_odd_columns(spark, rows), network).collect()}
    assert len(scores) == len(rows) and all(0 <= x <= 1 for x in scores.values())
    assert sum((scores[i] >= quality.GOOD_FROM) == bool(y) for i, y in enumerate(labels[300:])) >= 95


def test_classifiers_without_labels(spark):
    docs = with_odd_columns(spark, [(1, "a b"), (2, None)])
    labels = spark.createDataFrame([(1, None), (3, 1)], "doc_id bigint, toxic int")
    none = labelled_texts(docs, labels, "toxic", labels.doc_id > 0)
    assert none.count() == 0
    for module in (toxicity, quality):
        assert module.score(docs, module.train(none)).count() == 2


def test_equal_texts_are_learned_once(spark):
    docs = with_odd_columns(spark, [(1, "a"), (2, "a"), (3, "b")])
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 1), (3, 0)], "doc_id bigint, toxic int")
    found = labelled_texts(docs, labels, "toxic", labels.doc_id > 0).collect()
    assert sorted((r.doc_id, r.label) for r in found) == [(1, 1), (3, 0)]
