"""All addresses and numbers here are made up for the tests."""

import random
import re
import tracemalloc

import numpy as np
import pytest

from tests.llm.samples import SCHEMA, no_documents, odd_documents
from tidewater.llm.personal_data import (
    KINDS, N_FEATURES, PIECE, SemiMarkovField, find_personal_data, labelled, mask_personal_data, passes_luhn, pattern_spans, personal_spans,
    pieces, runs, train_field,
)

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    """The patterns as they stand."""
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m.group().split("."))
                    or kind == 2 and 16 <= len(digits) <= 19 and passes_luhn(digits) or kind == 3 and 8 <= len(digits) <= 15):
                yield kind, *m.span()


def card(pick, n=16):
    digits = "".join(pick.choices("0123456789", k=n - 1))
    return next(digits + c for c in "0123456789" if passes_luhn(digits + c))


def entities(pick):
    number = card(pick)
    return pick.choice([
        f"{pick.choice(['ann', 'b.c', 'd_e'])}{pick.randint(1, 99)}@mail{pick.randint(1, 9)}.example.com",
        ".".join(str(pick.randint(0, 255)) for _ in range(4)),
        pick.choice([number, " ".join(number[k : k + 4] for k in (0, 4, 8, 12)), "-".join(number[k : k + 4] for k in (0, 4, 8, 12))]),
        f"+{pick.randint(1, 99)} {pick.randint(100, 999)} {pick.randint(1000000, 9999999)}"])


def test_spans_are_those_of_the_patterns():
    pick = random.Random(9)
    for _ in range(20_000):
        text = "".join(pick.choices(["1", "23", "456", "0", ".", "..", "@", "a", "b-", "+", " ", "(", ")", "-", "é", "٣", "²", "\n"], k=pick.randint(1, 30)))
        assert pattern_spans(text) == list(plain_spans(text)), text
    for _ in range(300):
        text = " ".join(entities(pick) for _ in range(5))
        assert pattern_spans(text) == list(plain_spans(text)), text


@pytest.fixture(scope="module")
def field(spark):
    pick = random.Random(1)
    texts = [f"write to {entities(pick)} or {entities(pick)} by {pick.randint(1, 3000)} and {entities(pick)}" for _ in range(600)]
    return train_field(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))


def test_neighbouring_numbers_are_told_apart(field):
    pick, right = random.Random(2), 0
    for _ in range(100):
        first, second = card(pick), card(pick)
        text = f"cards {first} {second} end"
        right += {(KINDS[k], text[a:b]) for k, a, b, _ in personal_spans(text, field)} == {("card", first), ("card", second)}
    assert right >= 90


def test_plain_text_is_left_alone(field):
    for text in ("in 1999 there were 12 of 340 left", "", "version 3.14", "at 10 20 30 40", "a@b", "²³ ٣"):
        assert personal_spans(text, field) == []


def test_pattern_spans_stay_and_others_do_not_touch_them(field):
    pick = random.Random(4)
    for _ in range(300):
        text = " ".join(pick.choice([entities(pick), card(pick), "7", "word", "12-3"]) for _ in range(6))
        found = personal_spans(text, field)
        plain = [s[:3] for s in found if s[3]]
        assert plain == pattern_spans(text)
        assert all(b <= c or d <= a for _, a, b, p in found if not p for _, c, d in plain)


def test_long_lists_of_addresses(field):
    text = " ".join(f"ann{k}@mail.example.com" for k in range(50_000)) + " 1" * 5000
    assert len(personal_spans(text, field)) == 50_000


def test_masked_documents(spark, field):
    rows = [(1, "call +49 555 0101234 now", "en", "web", 24, "r", 1, 2), (2, None, *[None] * 6), (3, "é none", "fr", None, 6, None, None, None)]
    masked = mask_personal_data(spark.createDataFrame(rows, SCHEMA))
    assert masked.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert [tuple(r) for r in masked.orderBy("doc_id").collect()] == [(1, "call [PHONE] now", "en", "web", 16, "r", 1, 2), *rows[1:]]
    documents = odd_documents(spark)
    assert find_personal_data(documents, field).count() == documents.count()
    assert mask_personal_data(no_documents(spark)).count() == 0


def test_address_parts_with_thousands_of_digits():
    zeros = "0" * 5000
    assert pattern_spans(f"at {zeros}.1.2.3 or {'9' * 5000}.1.2.3") == [(1, 3, 5009)]


def segmentations(field, run, at=0, before=0):
    """Score, segments and summed features by kind of every way to cut the run from word ``at`` on."""
    if at == run.words:
        yield 0.0, [], np.zeros((len(KINDS), N_FEATURES))
        return
    options = [(at + 1, 0, None)]
    for j in range(at + 1, run.words + 1):
        for i, _, _, features in run.ending(j):
            if i == at:
                options += [(j, k + 1, features) for k, shape in enumerate((1, 2, 3, 5)) if features[shape]]
    for j, kind, features in options:
        own = field.follows[before, kind] + (field.weights[kind - 1] @ features if kind else 0)
        for score, segments, sums in segmentations(field, run, j, kind):
            sums = sums.copy()
            if kind:
                sums[kind - 1] += features
            yield own + score, [(at, j, kind), *segments], sums


def test_segments_and_slopes_equal_those_of_all_segmentations():
    pick, numbers = random.Random(8), np.random.default_rng(8)
    for _ in range(60):
        text = " ".join(pick.choice([entities(pick), card(pick), "7", card(pick, 4)]) for _ in range(3))
        field = SemiMarkovField(numbers.normal(size=(len(KINDS), N_FEATURES)), numbers.normal(size=(len(KINDS) + 1,) * 2))
        run, = runs(text)
        every = list(segmentations(field, run))
        _, segments, _ = max(every, key=lambda x: x[0])
        assert sorted(field.best(run)) == sorted((k - 1, *run.core(i, j)) for i, j, k in segments if k)
        chances = np.exp([score for score, _, _ in every])
        expected = sum(c * sums for c, (_, _, sums) in zip(chances / chances.sum(), every))
        _, truth, sums = pick.choice(every)
        assert np.allclose(field.slopes(run, truth)[0], sums - expected)


def test_long_runs_are_learned_from_in_pieces():
    pick = random.Random(3)
    text = " ".join(entities(pick) for _ in range(500))
    cut = list(pieces(text))
    assert " ".join(cut) == text and len(cut) > 20 and all(len(p) >= PIECE for p in cut[:-1])
    assert sum(len(pattern_spans(p)) for p in cut) >= len(pattern_spans(text))
    assert any(kind for p in cut for _, segments in labelled(p) for _, _, kind in segments)


def test_memory_for_long_lines_of_numbers(field):
    text = " ".join(map(str, range(100_000, 130_000)))
    tracemalloc.start()
    found = personal_spans(text, field)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(kind == KINDS.index("card") for kind, _, _, _ in found)
    assert peak < 30_000 * 300
