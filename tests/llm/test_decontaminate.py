from starmart.llm.decontaminate import drop_contaminated, shared_spans
from tests.llm.texts import ALPHANUMERIC_WORDS, ODD_TEXTS, made_up, with_odd_columns, words

ITEMS = [
    (1, made_up(1, 30)),
    (2, made_up(2, 12)),
    (3, "only Three words"),
    (4, made_up(1, 30)),
    (5, None),
    (6, "..."),
    (7, "one one one one one one one one one one one one"),
]


def _docs():
    one, two = ITEMS[0][1].split(), ITEMS[1][1].split()
    texts = ODD_TEXTS + [
        " ".join(["x", *one[5:15], "y"]),
        " ".join(["x", *one[5:14], "y"]),
        " ".join([*one[20:], *one[:9], "z", *two]),
        made_up(9, 200) + " ONLY three\nwords, only three",
        ITEMS[0][1].upper().replace("É", "é"),
        " ".join([*one[:12], "changed", *one[13:]]),
        "one " * 30,
    ]
    return list(enumerate(texts))


def test_hit_words_and_items_match_brute_force(spark):
    windows = {}
    for item, text in ITEMS:
        w = words(text, ALPHANUMERIC_WORDS)
        n = min(10, len(w))
        for j in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[j : j + n]), set()).add(item)
    expected = {}
    for doc, text in _docs():
        w, hit, items = words(text, ALPHANUMERIC_WORDS), set(), set()
        for n in {len(x) for x in windows}:
            for j in range(len(w) - n + 1):
                if found := windows.get(tuple(w[j : j + n])):
                    hit.update(range(j, j + n))
                    items |= found
        if hit:
            expected[doc] = (hit, items)
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    found = {}
    for r in shared_spans(with_odd_columns(spark, _docs()), benchmark).collect():
        hit, items = found.setdefault(r.doc_id, (set(), set()))
        hit.update(range(r.first_word, r.end_word))
        items.add(r.item_id)
    assert found == expected
    kept = drop_contaminated(with_odd_columns(spark, _docs()), benchmark)
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in _docs()} - set(expected)


def test_empty_tables(spark):
    docs, items = with_odd_columns(spark, _docs()), spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert shared_spans(docs.limit(0), items).count() == 0
    assert shared_spans(docs, items.limit(0)).count() == 0
