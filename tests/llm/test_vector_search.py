import numpy as np
import pytest

from tidewater.llm import vector_search
from tidewater.llm.vector_search import _blocks, largest_inner_products

SCHEMA = "vec_id bigint, embedding array<float>, score int, rank int"


def brute_force(rows, every, k):
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(np.int64) for i, v in rows}
    for q in whole:
        if q % every == 0:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:k]
            yield from ((q, place + 1, i, -score) for place, (score, i) in enumerate(best))


@pytest.mark.parametrize("slab, block", [(512, 8192), (16, 100)])
def test_equals_brute_force(spark, monkeypatch, slab, block):
    monkeypatch.setattr(vector_search, "SLAB", slab)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", block // 4)
    random = np.random.default_rng(6)
    vectors = (random.normal(size=(900, 12)) * random.exponential(size=(900, 1))).round(1)
    vectors[100:140] = vectors[100]  # ties
    vectors[200:210] = 0
    rows = [(int(i), v.tolist()) for i, v in zip(random.permutation(900) - 100, vectors)]
    table = spark.createDataFrame([(i, v, 1, 1) for i, v in rows], SCHEMA).repartition(5)
    found = largest_inner_products(table, every=10, k=7).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force(rows, 10, 7))


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0], 1, 1), (1, [3.0, 1.0], 1, 1), (1, [3.0, 1.0], 1, 1), (2, None, 1, 1), (3, [1.0, None], 1, 1),
            (4, [float("nan"), 9.0], 1, 1), (5, [float("inf"), 9.0], 1, 1), (None, [9.0, 9.0], 1, 1), (50, [0.001, -0.001], 1, 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = largest_inner_products(table).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 256 * 256 * 5), (0, 2, 50, -512), (50, 1, 1, -256), (50, 2, 0, -512)]
    assert largest_inner_products(table.limit(0)).count() == 0
    assert largest_inner_products(table.where("vec_id = 0")).count() == 0


def test_blocks_do_not_depend_on_the_order_of_rows(spark):
    rows = [(k // 2, [k, k + 1]) for k in range(50)]
    found = [{(bytes(r["ids"]), bytes(r["v"])) for r in _blocks(spark.createDataFrame(order, "vec_id bigint, v array<bigint>").coalesce(1), 7, 2).collect()}
             for order in (rows, rows[::-1])]
    assert len(found[0]) == 8 and found[0] == found[1]
