import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import no_documents, odd_documents, words
from tidewater.llm.mixing import mix_documents, mixed_copies, source_targets


def targets(sizes, most=3):
    """Share out the total by weight, again and again, until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    left, capped = float(sum(sizes.values())), {}
    while True:
        open_sources = [s for s in order if s not in capped]
        unit = left / max(1, sum(weight[s] for s in open_sources))
        above = [s for s in open_sources if unit * weight[s] > most * sizes[s]]
        if not above:
            return capped | {s: unit * weight[s] for s in open_sources}
        for s in above:
            capped[s] = most * sizes[s]
            left -= capped[s]


@pytest.mark.parametrize("seed", range(3))
def test_targets_are_reshared(spark, seed):
    pick = random.Random(seed)
    sizes = {s: int(10 ** pick.uniform(0, 5)) for s in [None, "é", "z", *"abcdef"[: seed + 2]]}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size bigint")).collect()
    wanted = targets(sizes)
    assert {r["source"]: r["target"] for r in found} == pytest.approx(wanted)


def test_taken_words_come_near_targets(spark):
    pick = random.Random(1)
    rows = [(k, "w " * int(10 ** pick.uniform(0, 3)), pick.choice(["a", "a", "a", "b", None])) for k in range(6000)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    copies = mixed_copies(documents).cache()
    for r in copies.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"),
                                          F.max("copies").alias("most")).collect():
        assert r["taken"] == pytest.approx(r["target"], rel=0.01) and r["most"] <= 3
    again = {(r["doc_id"], r["copies"]) for r in mixed_copies(documents.repartition(7)).collect()}
    assert again == {(r["doc_id"], r["copies"]) for r in copies.collect()}


def test_small_sources_come_near_their_targets_too(spark):
    # Twenty sources of fifty documents, from a few words to thousands.
    pick = random.Random(8)
    rows = [(k, "w " * int(10 ** pick.gauss(2.2, 0.5)), f"s{k % 20}") for k in range(1000)]
    copies = mixed_copies(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    found = copies.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target")).collect()
    assert len(found) == 20 and all(r["taken"] == pytest.approx(r["target"], rel=0.02) for r in found)


def test_every_document_keeps_its_chance(spark):
    documents = spark.createDataFrame([(k, "w " * (k % 7 + 1), "ab"[k % 2]) for k in range(60)], "doc_id bigint, text string, source string")
    taken = Counter()
    for seed in range(10):
        taken.update({r["doc_id"]: r["copies"] for r in mixed_copies(documents, seed=seed).collect()})
    rates = {r["source"]: r["target"] / r["source_size"] for r in mixed_copies(documents).collect()}
    for source, rate in rates.items():
        own = [taken[k] / 10 for k in range(60) if "ab"[k % 2] == source]
        assert sum(own) / 30 == pytest.approx(rate, abs=0.1)
        assert len(set(own)) > 1


def test_odd_documents(spark):
    documents = odd_documents(spark).dropDuplicates(["doc_id"])
    copies = mixed_copies(documents).collect()
    assert Counter(r["doc_id"] for r in copies) == Counter(r["doc_id"] for r in documents.collect())
    mix = mix_documents(documents)
    assert mix.columns == documents.columns
    assert Counter(r["doc_id"] for r in mix.collect()) == Counter({r["doc_id"]: r["copies"] for r in copies if r["copies"]})
    assert mixed_copies(no_documents(spark)).count() == mix_documents(no_documents(spark)).count() == 0
    assert words(1, 3).count(" ") == 2
