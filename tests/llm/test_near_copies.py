import random

import pyarrow as pa

from starmart.llm.near_copies import HELD_TEXTS, _in_parts, near_copy_groups
from tests.llm.texts import ODD_TEXTS, with_odd_columns, words


def _brute_force(rows):
    sets = {}
    for doc, text in rows:
        w = words(text)
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    component = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and component[a] != component[b]:
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    return {d: (len(sets[d]), component[d]) for d in sets}


def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    base = [str(rng.random()) for _ in range(80)]
    texts = list(ODD_TEXTS) + ["a b", "A  b", "a b c d e", "a b c d e f"]
    for _ in range(60):  # a large group, of which many pairs are not similar enough on their own
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(80)] = str(rng.random())
        texts.append(" ".join(copy))
    texts += [" ".join(base[:50]), " ".join(base[:64]), " ".join(base[40:])]
    rows = list(enumerate(texts))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(with_odd_columns(spark, rows)).collect()}
    assert found == _brute_force(rows)


def test_empty_table(spark):
    assert near_copy_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_workers_hold_few_texts_at_once():
    batch = pa.RecordBatch.from_pydict({"doc_id": range(2 * HELD_TEXTS + 1)})
    parts = list(_in_parts(iter([batch, batch.slice(0, 0)])))
    assert [len(x) for x in parts] == [HELD_TEXTS, HELD_TEXTS, 1]
    assert pa.Table.from_batches(parts) == pa.Table.from_batches([batch])
