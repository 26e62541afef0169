import random

import numpy as np

from tests.llm.samples import no_documents, odd_documents, words
from tidewater.llm.quality import FactorisationMachine, keep_good_documents, quality_scores, train_quality_model


def test_margins_are_sums_over_all_pairs():
    random_ = np.random.default_rng(2)
    model = FactorisationMachine(0.3, random_.normal(size=9), random_.normal(size=(9, 4)))
    texts = [([0, 3, 8], [1.0, 0.5, 2.0]), ([4], [1.5]), ([1, 2, 5, 7], [1.0, 1.0, 0.2, 0.1])]
    found, _ = model.margins(np.concatenate([f for f, _ in texts]), np.concatenate([v for _, v in texts]), np.array([3, 1, 4]))
    for (f, v), margin in zip(texts, found):
        pairs = sum(v[i] * v[j] * model.vectors[f[i]] @ model.vectors[f[j]] for i in range(len(f)) for j in range(i))
        assert np.isclose(margin, 0.3 + np.dot(model.weights[f], v) + pairs)


def labelled_documents(spark):
    """Made-up prose and, as bad texts, the same words with symbols and repeats."""
    pick = random.Random(3)
    rows = []
    for k in range(900):
        text, good = words(k, pick.randint(20, 200)), k % 3 > 0
        if not good:
            text = pick.choice([text.replace(" ", "$$ ##"), " ".join(text.split()[:3] * 40), text.upper()])
        rows.append((k, text, int(good)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    return table.drop("quality"), table.select("doc_id", "quality")


def test_held_out_labels_are_predicted(spark):
    documents, labels = labelled_documents(spark)
    scored = quality_scores(documents, train_quality_model(documents, labels)).join(labels, "doc_id").where("pmod(crc32(CAST(doc_id AS STRING)), 3) = 1").collect()
    right = [(r["score"] >= 0.5) == (r["quality"] == 1) for r in scored]
    assert len(right) > 200 and np.mean(right) > 0.95


def test_held_out_labels_are_not_learned_from(spark):
    documents, labels = labelled_documents(spark)
    other = labels.selectExpr("doc_id", "if(pmod(crc32(CAST(doc_id AS STRING)), 3) = 1, 1 - quality, quality) AS quality")
    a, b = (train_quality_model(documents, x) for x in (labels, other))
    assert a.bias == b.bias and (a.weights == b.weights).all()


def test_odd_documents(spark):
    documents, labels = labelled_documents(spark)
    odd = odd_documents(spark)
    scores = quality_scores(odd, train_quality_model(documents, labels)).collect()
    assert len(scores) == odd.count() and all(0 <= r["score"] <= 1 for r in scores)
    no_labels = labels.limit(0)
    assert {r["score"] for r in quality_scores(odd, train_quality_model(odd, no_labels)).collect()} == {0.5}
    twice = odd.selectExpr("doc_id", "1 AS quality").union(odd.selectExpr("doc_id", "CAST(NULL AS INT)"))
    kept = keep_good_documents(odd, twice)
    assert kept.columns == odd.columns and kept.count() == odd.count()
    assert keep_good_documents(no_documents(spark), labels).count() == 0
