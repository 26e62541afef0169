"""Chains and components on small generated graphs, checked against brute-force walks."""

import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators import graph
from tidewater.operators.graph import connected_components, reach_counts, resolve_chains


def brute_chains(parent):
    out = {}
    for start in parent:
        seen, cur, path = [start], start, [start]
        while True:
            p = parent[cur]
            if p is None or p not in parent:
                out[start] = (cur, len(path) - 1, p is not None, "/".join(str(x) for x in reversed(path)))
                break
            if p in seen:
                out[start] = (None, None, False, None)
                break
            seen.append(p)
            path.append(p)
            cur = p
    return out


def brute_reach(parent):
    """For each node, how many other nodes reach it by following parents one or more times."""
    counts = {k: 0 for k in parent}
    for x in parent:
        up, cur = set(), x
        while True:
            p = parent[cur]
            if p is None or p not in parent or p in up:
                break
            up.add(p)
            cur = p
        up.discard(x)
        for a in up:
            counts[a] += 1
    return counts


def graphs():
    rng = random.Random(7)
    cases = [
        {1: None, 2: 1, 3: 2, 4: 3},                    # a single chain
        {1: None, 2: 1, 3: 99, 4: 3},                   # a broken chain
        {1: 2, 2: 3, 3: 1, 4: 1, 5: 4, 6: None},        # a cycle with a tail
        {1: 1, 2: 1, 3: None},                          # a self-loop
    ]
    for _ in range(4):
        n = rng.randint(5, 40)
        cases.append({k: rng.choice([None, None, rng.randint(1, n + 3)]) if rng.random() < 0.3
                      else rng.randint(1, n) for k in range(1, n + 1)})
    return cases


@pytest.mark.parametrize("parent", graphs())
def test_chains_match_brute_force(spark, parent):
    nodes = spark.createDataFrame(list(parent.items()), "k bigint, p bigint")
    chains = resolve_chains(nodes, "k", "p")
    ok = F.col("kind") == "acyclic"
    got = {r.id: (r.top, r.depth, r.broken, r.path) for r in chains.select(
        "id", F.when(ok, F.col("top")).alias("top"), F.when(ok, F.col("depth")).alias("depth"),
        F.when(ok, F.col("broken")).otherwise(False).alias("broken"),
        F.when(ok, F.array_join("path", "/")).alias("path")).collect()}
    assert got == brute_chains(parent)
    reach = {r.id: r.reach for r in reach_counts(chains).collect()}
    assert reach == brute_reach(parent)


def test_no_paths_are_built_along_a_cycle(spark, monkeypatch):
    held, cut = [], graph._cut

    def counted(df):
        kept = cut(df)
        if "seg" in kept.columns:
            held.append(kept.agg(F.sum(F.size("seg"))).first()[0])
        return kept

    monkeypatch.setattr(graph, "_cut", counted)
    nodes = spark.range(1, 1001).select(F.col("id").alias("k"), F.greatest(F.lit(1), F.col("id") - 500).alias("p"))
    chains = graph.resolve_chains(nodes, "k", "p")
    needed = chains.agg(F.sum(F.size("path"))).first()[0]
    assert chains.where("kind = 'tail'").count() == 999
    assert held and max(held) <= needed


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randint(1, 60), rng.randint(1, 60)) for _ in range(45)] + [(100 + i, 101 + i)
                                                                            for i in range(30)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for v in {x for e in edges for x in e if e[0] != e[1]}:
        members = [u for u in parent if find(u) == find(v)]
        want[v] = min(members)
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == want
