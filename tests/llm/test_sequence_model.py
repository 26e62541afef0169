import itertools
import math
import time
import zlib
from collections import Counter

import numpy as np

from tests.llm.samples import no_documents, odd_documents
from tidewater.llm import sequence_model
from tidewater.llm.sequence_model import HiddenMarkovModel, language_model_scores
from tidewater.llm.workspace import Workspace


def small_model(seed=3, states=3, symbols=5):
    random = np.random.default_rng(seed)
    share = lambda *shape: random.dirichlet(np.ones(shape[-1]), shape[:-1] or None)
    return HiddenMarkovModel(share(states), share(states, states), share(states, symbols).T)


def path_probabilities(model, text):
    """The probability of a text together with each way through the states."""
    for path in itertools.product(range(len(model.first)), repeat=len(text)):
        p = model.first[path[0]] * model.emit[text[0], path[0]]
        for before, now, symbol in zip(path, path[1:], text[1:]):
            p *= model.step[before, now] * model.emit[symbol, now]
        yield path, p


def test_likelihood_is_the_sum_over_all_paths():
    model, texts = small_model(), [[0, 1, 2, 4], [3], [1, 1, 0, 2, 3, 4]]
    found = model.log_likelihood(np.concatenate(texts), np.array([len(t) for t in texts]))
    assert np.allclose(found, [math.log10(sum(p for _, p in path_probabilities(model, t))) for t in texts], atol=1e-5)


def test_expected_counts_are_those_over_all_paths():
    model, texts = small_model(), [[0, 1, 2, 4], [3], [1, 1, 0]]
    first, follows, emitted = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for text in texts:
        paths = list(path_probabilities(model, text))
        total = sum(p for _, p in paths)
        for path, p in paths:
            first[path[0]] += p / total
            for a, b in zip(path, path[1:]):
                follows[a, b] += p / total
            for symbol, state in zip(text, path):
                emitted[symbol, state] += p / total
    found = model.expected_counts(np.concatenate(texts), np.array([len(t) for t in texts]))
    for got, wanted in zip(found, (first, follows, emitted)):
        assert np.allclose(got, wanted, atol=1e-4)


def test_expected_counts_add_up_over_sequences_read_apart(monkeypatch):
    model, random = small_model(), np.random.default_rng(5)
    counts = random.integers(1, 40, 50)
    text, begins = random.integers(0, 5, counts.sum()), random.random(50) < 0.7
    together = model.expected_counts(text, counts, begins)
    monkeypatch.setattr(sequence_model, "TOGETHER", 60)
    for got, wanted in zip(model.expected_counts(text, counts, begins), together):
        assert np.allclose(got, wanted, atol=1e-3)
    assert np.isclose(together[0].sum(), begins.sum()) and np.isclose(together[2].sum(), len(text), atol=0.1)


def test_scoring_takes_less_than_twice_the_time_of_sorting():
    """With a large vocabulary, and a number to sort for each symbol and state."""
    model, random = small_model(states=8, symbols=200_000), np.random.default_rng(5)
    counts = random.integers(1, 900, 600)
    text = random.integers(0, 200_000, counts.sum())
    rows = random.random((8, len(text)))

    def seconds(work):
        began = time.process_time()
        work()
        return time.process_time() - began

    scoring, sorting = (min(seconds(work) for _ in range(7)) for work in (lambda: model.log_likelihood(text, counts), lambda: np.sort(rows)))
    assert scoring < 2 * sorting


def test_base_scores_follow_from_counts_and_training_helps(spark):
    documents = odd_documents(spark)
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    held_out = lambda d: zlib.crc32(("" if d is None else str(d)).encode()) % 10 == 0
    counts = Counter(w for d, t in rows if not held_out(d) for w in tokens(t))
    total = sum(counts.values())
    base = lambda t: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens(t))
    wanted = sorted((str(d), held_out(d), len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), total, round(base(t), 3)) for d, t in rows)
    found = language_model_scores(documents).collect()
    assert sorted((str(r["doc_id"]), *r[1:5], round(r["base_score"], 3)) for r in found) == wanted
    assert all(r["score"] < 0 for r in found)
    assert sum(r["score"] for r in found if not r["held_out"]) > sum(r["base_score"] for r in found if not r["held_out"])


def test_without_documents(spark):
    assert language_model_scores(no_documents(spark)).count() == 0


def test_states_learn_topics(spark):
    """Texts made up of one of two vocabularies each are far likelier when states tell these apart."""
    random = np.random.default_rng(1)
    topic = [[f"{letter}{k}" for k in range(50)] for letter in "ab"]
    texts = [(k, " ".join(random.choice(topic[k % 2], 60))) for k in range(400)]
    found = language_model_scores(spark.createDataFrame(texts, "doc_id bigint, text string")).where("held_out").collect()
    gain = sum(r["score"] - r["base_score"] for r in found) / sum(r["n_tokens"] for r in found)
    assert gain > 0.2  # half of the words can be ruled out: log10(2) is 0.3


def test_states_learn_words_beyond_the_listed_ones(spark, monkeypatch):
    """Few words are listed; all others occur often enough to have probabilities of their own."""
    monkeypatch.setattr(sequence_model, "LISTED_WORDS", 20)
    monkeypatch.setattr(sequence_model, "BLOCK_BYTES", 4000)
    random = np.random.default_rng(1)
    topic = [[f"{letter}{k}" for k in range(300)] for letter in "ab"]
    share = np.array([20.0] * 10 + [1.0] * 290) / 490
    texts = [(k, " ".join(random.choice(topic[k % 2], 60, p=share))) for k in range(600)]
    found = language_model_scores(spark.createDataFrame(texts, "doc_id bigint, text string")).where("held_out").collect()
    gain = sum(r["score"] - r["base_score"] for r in found) / sum(r["n_tokens"] for r in found)
    assert gain > 0.2  # it is about 0.11 when only the listed words tell the states apart


def test_probabilities_of_all_words_add_up_to_one(spark, monkeypatch):
    monkeypatch.setattr(sequence_model, "LISTED_WORDS", 8)
    texts = [(k, " ".join(f"w{j}" for j in range(40) if k % (j + 1) == 0)) for k in range(1, 60)]
    documents = spark.createDataFrame(texts, "doc_id bigint, text string")
    training = documents.select("text")
    space = Workspace(spark, "test")
    counts = space.keep(sequence_model.word_counts(training))
    vocabulary = sequence_model.read_vocabulary(counts, training.count())
    blocks = space.keep(sequence_model.encoded_blocks(documents.selectExpr("doc_id", "text", "true as trained"), vocabulary))
    blocks, parts = sequence_model.with_own_words(blocks, counts, vocabulary, space)
    model, weights = sequence_model.train(blocks, parts, vocabulary, space)
    own = np.concatenate([np.frombuffer(r["weights"], "<f4") for r in weights.where("block < 0").collect()]).reshape(-1, sequence_model.STATES)
    assert len(own) == counts.where(f"n >= {sequence_model.LEAST_COUNT}").count() - 8 > 0
    assert np.allclose(model.emit.sum(axis=0) + own.sum(axis=0), 1)


def test_many_blocks_and_parts_give_the_model_of_one(spark, monkeypatch):
    random = np.random.default_rng(3)
    texts = [(k, " ".join(f"{'ab'[k % 2]}{j}" for j in random.integers(0, 200, 80))) for k in range(300)]
    documents = spark.createDataFrame(texts, "doc_id bigint, text string").repartition(3)
    monkeypatch.setattr(sequence_model, "LISTED_WORDS", 20)
    scores = []
    for part_words, block_bytes in ((1 << 18, 8 << 20), (50, 5000)):
        monkeypatch.setattr(sequence_model, "PART_WORDS", part_words)
        monkeypatch.setattr(sequence_model, "BLOCK_BYTES", block_bytes)
        scores.append([r["score"] for r in language_model_scores(documents).orderBy("doc_id").collect()])
    assert len(scores[0]) == 300 and np.allclose(*scores, rtol=0.002)
