import hashlib

import numpy as np
import pyarrow as pa

from tests.llm.samples import no_documents, odd_documents, words
from tidewater.llm.fingerprints import add, alike, compare_with_edits, fingerprints, from_text, remove, to_text


def fingerprint(text):
    return to_text(*fingerprints(pa.array([text], pa.string())))[0]


def test_paragraphs_add_up_in_any_order():
    a, b, c = (words(k, 50) for k in range(3))
    assert fingerprint("\n".join([a, b, c])) == fingerprint("\n".join([c, a, b]))
    assert fingerprint("\n".join([a, b])) != fingerprint("\n".join([a, b, b]))
    assert add(fingerprint(a), fingerprint(f"{b}\n{c}")) == fingerprint(f"{a}\n{b}\n{c}")
    assert remove(fingerprint(f"{a}\n{b}\n{a}"), fingerprint(a)) == fingerprint(f"{b}\n{a}")
    assert fingerprint(None) == fingerprint("") != fingerprint("\n")


def test_likeness_follows_shared_text():
    a, b = words(1, 300), words(2, 300)
    half = " ".join(a.split()[:150] + b.split()[150:])
    lanes = lambda text: tuple(x[None] for x in from_text(fingerprint(text)))
    likeness = [float(alike(lanes(a), lanes(t))[0]) for t in (a, half, b)]
    assert likeness[0] == 1 and 0.25 < likeness[1] < 0.75 and likeness[2] < 0.3


def test_edits_take_the_next_text(spark):
    documents = odd_documents(spark).where("doc_id is not null and source is not null or text is null").distinct()
    rows = sorted(((r["doc_id"], r["text"] or "") for r in documents.collect()), reverse=True)
    found = {r["doc_id"]: r for r in compare_with_edits(documents).collect()}
    assert len(found) == len(rows)
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        n = len(text) // 3
        edited = text[: len(text) - n] + following[:n]
        assert found[doc_id]["n_chars"] == len(text)
        assert found[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (found[doc_id]["fingerprint"], found[doc_id]["edited_fingerprint"]) == (fingerprint(text), fingerprint(edited))
        assert 0 <= found[doc_id]["near_next"] <= 1 and 0 <= found[doc_id]["near_edited"] <= 1
    long = [r for r in found.values() if r["n_chars"] > 1000]
    assert np.mean([r["near_edited"] for r in long]) > np.mean([r["near_next"] for r in long]) + 0.3


def test_repeated_ids_and_empty_tables(spark):
    documents = odd_documents(spark)
    assert compare_with_edits(documents).count() == documents.count()
    assert compare_with_edits(no_documents(spark)).count() == 0
    one = compare_with_edits(documents.where("doc_id = 3")).first()
    assert one["near_next"] == 1
