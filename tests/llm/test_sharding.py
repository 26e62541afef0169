import random
import zlib
from collections import defaultdict
from itertools import product

import pytest

from tests.llm.samples import no_documents, odd_documents, words
from tidewater.llm.sharding import deal, numbered, sharded_documents, with_shards, write_shards


def spread(sizes, dealt, shards):
    loads = [0] * shards
    for size, shard in zip(sizes, dealt):
        loads[shard] += size
    return max(loads) - min(loads)


def test_differencing_is_near_the_best_deal():
    pick = random.Random(1)
    for _ in range(30):
        sizes = [pick.randint(1, 100) for _ in range(9)]
        best = min(spread(sizes, choice, 2) for choice in product(range(2), repeat=9))
        assert spread(sizes, deal(sizes, 2), 2) <= best + 25
    sizes = [pick.randint(500, 20_000) for _ in range(5000)]
    dealt = deal(sizes)
    assert sorted(set(dealt)) == list(range(8)) and spread(sizes, dealt, 8) < 20
    assert deal([]) == [] and spread([7], deal([7], 3), 3) == 7


def test_equal_texts_share_a_shard_and_columns_stay(spark, tmp_path):
    documents = odd_documents(spark)
    rows = with_shards(documents, 4, bundles=64)
    assert rows.columns == [*documents.columns, "shard"] and rows.count() == documents.count()
    shards = defaultdict(set)
    for r in rows.collect():
        shards[r["text"] or ""].add(r["shard"])
    assert all(len(found) == 1 for found in shards.values())
    assert with_shards(no_documents(spark)).count() == 0
    with pytest.raises(ValueError, match="shard"):
        with_shards(rows)
    write_shards(documents, f"{tmp_path}/shards", 4)
    assert spark.read.parquet(f"{tmp_path}/shards").count() == documents.count()


def test_a_text_with_half_of_all_bytes_stands_alone(spark):
    rows = [(k, words(k, 40)) for k in range(800)] + [(1000 + k, "copy " * 100) for k in range(400)]
    loads, copies = defaultdict(int), set()
    for r in with_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), bundles=256).collect():
        loads[r["shard"]] += len(r["text"]) + 1
        copies |= {r["shard"]} if r["doc_id"] >= 1000 else set()
    others = [load for shard, load in loads.items() if shard not in copies]
    assert len(copies) == 1 and len(others) == 7 and max(others) < 1.02 * min(others)


def test_every_document_has_a_place_in_a_shard_of_equal_size(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = sharded_documents(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    loads, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        text = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(text) + 1, zlib.crc32(text), "bytes", None)
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sorted(loads) == list(range(8)) and max(loads.values()) < 1.005 * min(loads.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_places_are_the_same_for_any_layout(spark):
    rows = spark.range(5000).selectExpr("id AS doc_id", "CAST(id % 3 AS int) AS shard")
    places = lambda df: sorted((r["shard"], r["slot"], r["doc_id"]) for r in numbered(df, ["doc_id"]).collect())
    assert places(rows.repartition(7)) == places(rows.repartition(2, "shard"))
