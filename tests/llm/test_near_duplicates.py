import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.samples import SCHEMA, no_documents, odd_documents, words
from tidewater.llm import near_duplicates
from tidewater.llm.near_duplicates import components, confirmed_links, in_blocks, near_duplicate_groups, with_strays
from tidewater.llm.workspace import Workspace


def shingle_set(text, size):
    found = [w for w in (text or "").encode().lower().split()]
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def brute_force(rows, size, percent):
    """Sizes of sets and smallest reachable ids, by comparing all pairs."""
    sets = {doc_id: shingle_set(text, size) for doc_id, text in rows}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    ids = sorted(sets)
    for i, x in enumerate(ids):
        for y in ids[:i]:
            if sets[x] and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y]) > 0:
                a, b = sorted((find(x), find(y)))
                root[b] = a
    return {d: (len(sets[d]), find(d)) for d in ids}


def edited(text, n, pick):
    parts = text.split(" ")
    for _ in range(n):
        parts[pick.randrange(len(parts))] = pick.choice(["new", "other", "word"])
    return " ".join(parts)


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 16)  # so that small groups are split, too
    monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", 24)
    pick = random.Random(2)
    base = [words(k, 80) for k in range(12)]
    texts = [edited(base[k % 12], pick.choice([0, 1, 2, 3, 4, 8]), pick) for k in range(360)]
    texts += ["one two", "ONE  two", "one", "", None, " ", words(5, 30_000)]
    order = list(range(len(texts)))
    pick.shuffle(order)
    rows = list(zip(order, texts))
    for size, percent in ((3, 85), (5, 80)):
        found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4), size, percent)
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == brute_force(rows, size, percent)


def test_odd_documents(spark):
    documents = odd_documents(spark)
    found = near_duplicate_groups(documents)
    rows = found.collect()
    assert len(rows) == documents.count()
    assert {r["component_id"] for r in rows if r["doc_id"] == 45} == {3}
    assert {r["component_id"] for r in rows if r["doc_id"] in (40, 41, 42)} == {40, 41, 42}
    assert near_duplicate_groups(no_documents(spark)).count() == 0


def test_long_chains_are_one_component(spark):
    order = list(range(300))
    random.Random(4).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (501, 500), (502, 500), (7, 7)], "u bigint, v bigint")
    roots = {r["node"]: r["root"] for r in components(links, Workspace(spark, "test")).collect()}
    assert roots == {n: 0 for n in range(1, 300)} | {501: 500, 502: 500}


def test_equal_texts_without_ids(spark):
    rows = [(None, "a b c d e f", *[None] * 6), (4, "a b c d e f", *[None] * 6), (None, "x", *[None] * 6)]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).orderBy(F.desc("n_shingles"), "doc_id").collect()
    assert [tuple(r)[:3] for r in found] == [(None, 2, 4), (4, 2, 4), (None, 1, None)]


def test_links_do_not_depend_on_the_order_of_rows(spark):
    rows = [(1, 0, 0, d, np.arange(100 + d % 3, dtype=np.uint64).tobytes()) for d in range(12)]
    schema = "key bigint, i bigint, j bigint, doc_id bigint, shingles binary"
    found = [{tuple(r) for r in confirmed_links(spark.createDataFrame(order, schema).coalesce(1), 80).collect()}
             for order in (rows, rows[::-1], rows[5:] + rows[:5])]
    assert len(found[0]) == 11 and found[0] == found[1] == found[2]


def test_large_buckets_cause_rows_in_proportion(spark):
    members = spark.range(40_960).select(F.lit(5).cast("bigint").alias("key"), F.col("id").alias("doc_id"))
    dealt = in_blocks(members, 256)
    assert dealt.count() < 2.5 * 40_960
    assert dealt.groupBy("key", "i", "j").count().agg(F.max("count")).first()[0] < 800
    family = spark.range(1, 40_950).select(F.col("id").alias("node"), F.lit(0).cast("bigint").alias("root"))
    apart = with_strays(members, family)
    assert sorted(r["doc_id"] for r in apart.where("stray").collect()) == list(range(40_950, 40_960))
    assert in_blocks(apart, 256, F.col("stray")).count() < 1.1 * 40_960


def test_leading_members_meet_all_others(spark):
    members = spark.range(300).select((F.col("id") % 2).alias("key"), F.col("id").alias("doc_id"), (F.col("id") % 5 == 0).alias("ahead"))
    tasks = {}
    for r in in_blocks(members, 16, F.col("ahead")).collect():
        tasks.setdefault((r["key"], r["i"], r["j"]), set()).add(r["doc_id"])
    met = {(x, y) for ids in tasks.values() for x in ids if x % 5 == 0 for y in ids}
    assert met == {(x, y) for x in range(0, 300, 5) for y in range(x % 2, 300, 2)}


def test_strays_join_two_parts_of_a_large_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", 8)
    pick = random.Random(6)
    text, rows = words(3, 120), []
    for doc_id in range(200):  # each text is an edited form of the one before, so that the ends of the chain aren't linked
        rows.append((doc_id, text))
        text = edited(text, pick.choice([0, 1, 1, 2]), pick) if doc_id % 50 else edited(text, 6, pick)
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 85)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == brute_force(rows, 3, 85)
