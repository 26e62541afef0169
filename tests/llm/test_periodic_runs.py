import random

from tests.llm.samples import no_documents, odd_documents
from tidewater.llm.periodic_runs import collapse_runs, find_runs, run_report, without_repeats


def all_runs(words):
    """Every run, by trying each period at every place."""
    found = set()
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            if words[i] == words[i - q]:
                first = i
                while i < len(words) and words[i] == words[i - q]:
                    i += 1
                start, length = first - q, i - first + q
                smaller = any(all(words[k] == words[k - p] for k in range(start + p, start + length)) for p in range(1, q))
                if length >= max(6, 4 * q) and not smaller:
                    found.add((start, length, q))
            i += 1
    return sorted(found)


def test_runs_equal_trying_every_period():
    pick = random.Random(2)
    for k in range(3000):
        words = pick.choices("abc"[: pick.randint(1, 3)], k=pick.randint(0, 40))
        for _ in range(pick.randint(0, 3)):
            at, period = pick.randint(0, len(words)), pick.choices("abcd", k=pick.randint(1, 9))
            words[at:at] = (period * 7)[: pick.randint(0, 7 * len(period))]
        assert find_runs(words) == all_runs(words), words


def test_long_periods_inside_other_text():
    pick = random.Random(5)
    for period in (100, 257, 512, 1000):
        words = [pick.randrange(10**6) for _ in range(3333)] + [pick.randrange(50) for _ in range(period)] * 4 + [-1, -2]
        assert (3333, 4 * period, period) in find_runs(words)


def test_one_word_repeated_takes_few_steps():
    assert find_runs(["a"] * 300_000) == [(0, 300_000, 1)]
    blocks = (["a"] * 999 + ["b"]) * 100
    assert find_runs(blocks)[:2] == [(0, 999, 1), (0, 100_000, 1000)]


def test_repeats_are_dropped_once():
    words = "x a b a b a b a b y y y y y y z".encode().split()
    assert without_repeats(words, find_runs(words)) == b"x a b y z".split()


def test_odd_documents(spark):
    documents = odd_documents(spark)
    rows = collapse_runs(documents).collect()
    assert len(rows) == documents.count()
    texts = {(r["doc_id"], r["text"]) for r in documents.collect()}
    assert {(r["doc_id"], r["collapsed"]) for r in rows} == {
        (k, b" ".join(without_repeats(w := (t or "").encode().split(), find_runs(w))).decode()) for k, t in texts}
    assert collapse_runs(no_documents(spark)).count() == 0


def test_report_takes_the_first_of_the_longest_runs(spark):
    texts = [(1, "a a a a a a b b b b b b"), (2, "p q " * 5 + "r"), (3, None), (4, "one two")]
    got = {r["doc_id"]: r for r in run_report(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()}
    values = lambda k: tuple(got[k][c] for c in ("n_runs", "start", "length", "period", "exponent_milli"))
    assert [values(k) for k in (1, 2, 3, 4)] == [(2, 0, 6, 1, 6000), (1, 0, 10, 2, 5000), (0, None, None, None, None), (0, None, None, None, None)]
    sha = lambda text: spark.sql(f"SELECT sha2('{text}', 256)").first()[0]
    assert got[1]["runs_sha256"] == sha("0,6,1\\n6,6,1\\n") and got[1]["collapsed_sha256"] == sha("a b")
    assert got[3]["runs_sha256"] == got[3]["collapsed_sha256"] == sha("")
