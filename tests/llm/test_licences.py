import random

import pytest

from starmart.llm.licences import MORE_NOTICES, NOTICES, UNKNOWN_OPENNESS, document_licences, evaluate, find_licences
from tests.llm.texts import ALPHANUMERIC_WORDS, ODD_TEXTS, with_odd_columns, words


@pytest.mark.parametrize(
    ("expression", "labels", "openness"),
    [
        ("MIT", ["mit"], 0.9),
        ("MIT OR GPL-2.0-only", ["mit", "gpl-2.0-only"], 0.9),
        ("MIT AND GPL-2.0-only", ["mit", "gpl-2.0-only"], 0.4),
        ("MIT OR GPL-2.0-only AND CC-BY-NC-4.0", ["mit", "gpl-2.0-only", "cc-by-nc-4.0"], 0.9),
        ("(MIT OR GPL-2.0-only) AND CC-BY-NC-4.0", ["mit", "gpl-2.0-only", "cc-by-nc-4.0"], 0.2),
        ("GPL-2.0-only WITH Classpath-exception-2.0", ["gpl-2.0-only"], 0.7),
        (": Apache-2.0 */ int main", ["apache-2.0"], 0.9),
        ("((MIT", ["mit"], 0.9),
        ("MIT AND", ["mit"], 0.9),
        ("OR MIT", [], UNKNOWN_OPENNESS),
        ("", [], UNKNOWN_OPENNESS),
        ("NONE", [], UNKNOWN_OPENNESS),
        ("see LICENSE file", [], UNKNOWN_OPENNESS),
        ("Own-Terms OR LGPL-2.1+", ["lgpl-2.1+"], 0.6),
        ("MIT\nOR ISC", ["mit"], 0.9),
    ],
)
def test_expressions(expression, labels, openness):
    assert evaluate(expression) == (labels, pytest.approx(openness))


def test_notices_and_tags_in_texts(spark):
    texts = ODD_TEXTS + [
        "Licensed under the Apache License, Version 2.0. Under\nthe MIT-license!",
        "é under the mit licenses; sunder the mit license",
        "// SPDX-License-Identifier: (MIT OR GPL-2.0-only)\nint main",
        "cc by nc cc-by-nc",
    ]
    found = {r.doc_id: r for r in find_licences(with_odd_columns(spark, list(enumerate(texts)))).collect()}
    n = len(ODD_TEXTS)
    named = lambda i: [(x.label, x.first_word, x.listed) for x in found[n + i].findings]
    assert all(not found[i].findings for i in range(n))
    assert named(0) == [("apache-2", 3, True), ("mit", 8, True)]
    assert named(1) == []
    assert named(2) == [("mit", 0, False), ("gpl-2.0-only", 0, False)]
    assert named(3) == [("cc-by-nc", 0, True), ("cc-by-nc", 3, True)]
    assert all(r.n_words == len(words(texts[i], ALPHANUMERIC_WORDS)) for i, r in found.items())


def test_notices_match_a_plain_search(spark, scratch_dir):
    # Made-up texts: notices, whole or cut short, between the words that they are made of.
    rng = random.Random(5)
    phrases = NOTICES | MORE_NOTICES
    pieces = [p.split() for p in phrases] + [p.split()[:-1] for p in phrases] + [["the"], ["license"], ["é"]]
    texts = [rng.choice([" ", ", ", "\n"]).join(w for _ in range(30) for w in rng.choice(pieces)).title() for _ in range(80)]
    texts += ODD_TEXTS
    with_odd_columns(spark, list(enumerate(texts))).write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in document_licences(spark, scratch_dir).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        w = words(text, ALPHANUMERIC_WORDS)
        at = lambda group: [(k, len(p), x) for p, x in group.items() for k in range(len(w)) if w[k : k + len(p.split())] == p.split()]
        base = at(NOTICES)
        longest = {k: x for k, _, x in sorted(at(MORE_NOTICES))}
        places = [k for k, _, _ in base]
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(w), len(base), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({x for _, _, x in base}))
        assert r.labels == ",".join(sorted({x for _, _, x in base} | set(longest.values())))
        assert 0 <= r.score <= 1


def test_a_text_with_very_many_tags(spark):
    text = "SPDX-License-Identifier: MIT OR " * 100_000
    found = find_licences(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).selectExpr("size(findings) AS n").first()
    assert found.n == 100_000
