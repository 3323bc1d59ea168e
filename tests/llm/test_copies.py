from starmart.llm.copies import copy_groups, drop_copies
from tests.llm.texts import ODD_TEXTS, with_odd_columns


def _rows():
    long = "same beginning " * 40
    texts = ODD_TEXTS * 2 + [long, long + "a", long + "b", long + "a", "word ", "Word", "x" * 5000 + "y", "x" * 64, "x" * 64]
    return list(enumerate(texts))


def test_groups_are_those_of_equal_texts(spark):
    rows = _rows()
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    expected = {i: (max(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}
    found = {r.doc_id: (r.keep_id, r.group_size) for r in copy_groups(with_odd_columns(spark, rows)).collect()}
    assert found == expected


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "A"), (2, "a"), (None, "a"), (3, "b")], "doc_id bigint, text string")
    assert sorted(map(tuple, copy_groups(docs).collect())) == [(1, 2, 2), (2, 2, 2)]


def test_other_texts_of_a_repeated_id_stay(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "B"), (2, "a"), (3, None), (4, "")], "doc_id bigint, text string")
    assert sorted(map(tuple, drop_copies(docs).collect())) == [(1, "B"), (2, "a"), (4, "")]


def test_one_of_each_group_stays_with_all_its_columns(spark):
    docs = with_odd_columns(spark, _rows())
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({t or "" for _, t in _rows()})


def test_empty_table(spark):
    assert copy_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_many_copies_of_one_text(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, repeat('copy ', 50), concat(repeat('copy ', 40), id)) AS text")
    found = copy_groups(docs).collect()
    assert len(found) == 1000 and {(r.keep_id, r.group_size) for r in found} == {(2997, 1000)}
