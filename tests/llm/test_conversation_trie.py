"""All turns here are made up for the tests."""

import hashlib
import random

import pytest

from starmart.llm import conversation_trie
from tests.llm.texts import words

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def _rebuilt(rows, plans):
    turns = {}
    for conv, turn, role, text in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: [t[2:] for t in sorted(of)] for conv, of in turns.items()}
    return {conv: turns.get(base, [])[:head] + turns.get(conv, [])[head:] for conv, base, head in plans}


def _expected(rebuilt):
    """Every node by comparing whole prefixes: (conv_id, depth) -> the other columns and the ids that end there."""
    members = {}
    for conv, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    found = {}
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(words(p[-1][1])) for p in below if p)
        parent = min(members[prefix[:-1]]) if prefix else None
        children = sum(len(p) == len(prefix) + 1 for p in below)
        ends = sorted(c for c in convs if len(rebuilt[c]) == len(prefix))
        found[min(convs), len(prefix)] = (parent, len(convs), children, len(leaves), saved, ends)
    return found


def _check(spark, rows, plans):
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    turns = turns.selectExpr("*", "'x' AS node", "1 AS depth", "2 AS row", "3 AS words", "4 AS part").repartition(3)
    nodes, ends = conversation_trie.prefix_nodes(turns, spark.createDataFrame(plans, "conv_id bigint, base_id bigint, head int"))
    expected = _expected(_rebuilt(rows, plans))
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in nodes.select(*COLUMNS).collect()}
    assert found == {k: v[:-1] for k, v in expected.items()}
    ended = {}
    for r in ends.collect():
        ended.setdefault((r.node, r.depth), []).append(r.conv_id)
    assert {k: sorted(v) for k, v in ended.items()} == {k: v[-1] for k, v in expected.items() if v[-1]}
    digests = {(r.node, r.depth): r.ends_sha256 for r in conversation_trie.ends_digests(ends).collect()}
    assert digests == {k: hashlib.sha256(",".join(map(str, v[-1])).encode()).hexdigest() for k, v in expected.items() if v[-1]}


def _random(seed, convs=120, longest=9):
    rng = random.Random(seed)
    texts = ["yes", "no  way", "", None, "tell me more\nplease", "Yes"]
    rows = [
        (conv, rng.choice([None, *range(12)]), rng.choice(["user", "assistant", None]), rng.choice(texts))
        for conv in range(convs)
        for _ in range(rng.randrange(longest))
    ]
    rows += rows[:40] + [(None, 1, "user", "without a conversation")]
    plans = [(conv, rng.choice([conv, conv - conv % 10, 10_000]), rng.randrange(5)) for conv in range(convs) if conv % 7]
    return rows, plans


@pytest.mark.parametrize("seed", [1, 2])
def test_nodes_are_those_of_whole_prefixes(spark, seed):
    _check(spark, *_random(seed))


def test_a_long_conversation_and_many_copies(spark):
    rows = [(0, i, "user", f"turn {i % 50}") for i in range(150)]
    rows += [(c, i, "user", f"turn {i % 50}") for c in range(1, 300) for i in range(2)]
    _check(spark, rows, [(c, c, 0) for c in range(300)])


def test_equal_fingerprints_of_different_prefixes_are_noticed(spark, monkeypatch):
    chosen, tried = conversation_trie._bases, []

    def bases(attempt):
        tried.append(attempt)
        return chosen(attempt) if attempt else [1] * len(conversation_trie.LANES)  # with 1, order makes no difference

    monkeypatch.setattr(conversation_trie, "_bases", bases)
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (2, 0, "user", "b"), (2, 1, "user", "a")]
    _check(spark, rows, [(1, 1, 0), (2, 2, 0)])
    assert tried == [0, 1]


def test_without_turns_or_conversations(spark):
    _check(spark, [], [(4, 0, 3), (3, 3, 0)])
    _check(spark, [(1, 0, "user", "a")], [])
