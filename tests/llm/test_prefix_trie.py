"""Conversations here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidewater.llm import prefix_trie as module
from tidewater.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int, a string"


def trie_of(told, branches):
    """The nodes, from the rebuilt conversations themselves."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, base, head in sorted(branches):
        whole = told.get(base, [])[:head] + told.get(c, [])[head:]
        ends[tuple(whole)].append(c)
        for d in range(len(whole) + 1):
            members[tuple(whole[:d])].append(c)
    under = lambda node: [other for other in members if other[: len(node)] == node]
    parents = {node[:-1] for node in members if node}
    return {(found[0], len(node), members[node[:-1]][0] if node else None, len(found), sum(n[:-1] == node for n in members if n),
             sum(n not in parents for n in under(node)), sum((len(members[n]) - 1) * len(n[-1][1]) for n in under(node) if n),
             hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, found in members.items()}


def made_up(seed):
    pick = random.Random(seed)
    turns = {c: [(pick.choice(["user", ""]), pick.choice(["hi", "", "é😀", "a b"])) for _ in range(pick.randint(0, 6))] for c in range(60)}
    rows = [(c, t if t else None, role or None, text or None, 1, "x") for c, told in turns.items() for t, (role, text) in enumerate(told)]
    return turns, rows + [(None, 1, "user", "of no conversation", None, None)]


def found(trie):
    rows = [tuple(r) for r in trie.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_branched_conversations_equal_rebuilt_ones(spark, monkeypatch):
    told, rows = made_up(3)
    pick = random.Random(4)
    branches = [(c, pick.choice([0, 1, 2, 77]), pick.randint(0, 8)) for c in range(60)]
    monkeypatch.setattr(module, "_LISTED", 4)  # Several ranges of ids end at one node.
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame(branches, "conv_id long, base_id long, head int"))
    assert trie.columns == ["conv_id", "depth", "parent", "members", "children", "leaves", "saved", "ends"]
    assert found(trie) == trie_of(told, branches)


def test_conversations_as_they_are(spark, monkeypatch):
    told, rows = made_up(5)
    monkeypatch.setattr(module, "_PARENTS", 8)  # Some parents are common, and some aren't.
    want = trie_of(told, [(c, c, 0) for c, turns in told.items() if turns])
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == want


def test_a_long_conversation_and_none(spark):
    rows = [(c, t, "user", f"turn {t}", None, None) for c in (7, 8) for t in range(1500)]
    trie = prefix_trie(spark.createDataFrame(rows, SCHEMA)).cache()
    assert trie.count() == 1501 and trie.where("depth = 1500 AND members = 2 AND leaves = 1").count() == 1
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_colliding_fingerprints_are_noticed(spark, monkeypatch):
    monkeypatch.setattr(module, "_hashes", lambda seed: [module.F.lit(5).cast("bigint")] * 4)
    rows = [(1, 0, "user", "a", None, None), (2, 0, "user", "b", None, None)]
    with pytest.raises(RuntimeError, match="seed"):
        prefix_trie(spark.createDataFrame(rows, SCHEMA))
