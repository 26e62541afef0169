"""Find personal data: plain patterns, and a semi-Markov conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers where these
stand alone. Where several numbers follow each other, a pattern runs on from one into the
next and fails. There the random field chooses boundaries and types together: it scores
whole spans by their features and finds the best way to cut a run of words, in which each
entity has at most ``LONGEST`` words. It learns from runs in which the patterns are sure.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Words of an entity at most.
LONGEST = 5
#: Documents that the random field is trained on at most: those with the lowest hashes of their ids.
TRAINING_DOCUMENTS = 5000
#: Pieces of runs of words that it is trained on at most, the length from which a run is cut, and that of a piece at most.
#: Only a word or entity of enormous length makes a piece so long.
TRAINING_RUNS, PIECE, LONGEST_PIECE = 600, 200, 2000

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@" + _DOMAIN.pattern)
# No match can begin inside a run of digits if none begins at its start.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
# Words with a digit or an at sign, with one space between them.
_RUN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\x20[^\s0-9@]*+[0-9@]\S*+)*+")
_WORD = re.compile(r"[^\x20]+")
_CORE = re.compile(r"[A-Za-z0-9+(].*[A-Za-z0-9)]|[A-Za-z0-9]", re.DOTALL)

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """Kind number, start and end of what the plain patterns find, by kind and start."""
    found: list[Span] = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((0, start, done))
        at = text.find("@", max(at + 1, done))
    if not _MARK.search(text):
        return found
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255
                                                                 for p in m.group().split("."))]
    found += [(2, *m.span()) for m in _CARD.finditer(text)
              if m.end() - m.start() >= 16 and 16 <= len(d := _digits(m.group())) <= 19 and passes_luhn(d)]
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m.group())) <= 15]
    return found


def span_features(text: str) -> np.ndarray:
    """What the random field knows of a whole span."""
    digits = _digits(text)
    n, parts = len(digits), text.split(".")
    numeric = all(c in "0123456789 ().+-" for c in text)
    quad = len(parts) == 4 and all(re.fullmatch("[0-9]{1,3}", p) and int(p) <= 255 for p in parts)
    address = _EMAIL.fullmatch(text) is not None
    card = 16 <= n <= 19 and numeric and "." not in text and "+" not in text
    return np.array([1, address, quad, card and passes_luhn(digits), card, numeric and text[0] == "+" and 8 <= n <= 15,
                     numeric and text[0] != "+" and 8 <= n <= 15, n < 8, n > 19, not numeric, text.count(" ")], dtype=float)


N_FEATURES = 11
# The features without which a span can't be of each kind.
_SHAPES = [1, 2, 3, 5]


@dataclass
class Run:
    """Neighbouring words of ``text``; ``bounds`` holds the start and the end of each.

    Spans are made when they are asked for, so a line of a million numbers needs little memory.
    """

    text: str
    bounds: array

    @property
    def words(self) -> int:
        return len(self.bounds) // 2

    def core(self, i: int, j: int) -> tuple[int, int] | None:
        """Start and end of the words from ``i`` to before ``j`` without outer punctuation, if that leaves a part of both outer words."""
        core = _CORE.search(self.text, self.bounds[2 * i], self.bounds[2 * j - 1])
        return core.span() if core and core.start() < self.bounds[2 * i + 1] and core.end() > self.bounds[2 * j - 2] else None

    def ending(self, j: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """First word, start, end and features of the spans before word ``j`` that have the shape of an entity."""
        for i in range(max(0, j - LONGEST), j):
            start, end = self.core(i, j) or (0, 0)
            span = self.text[start:end]
            # Addresses are single words, phone numbers begin with a plus, and card numbers have 16 to 19 digits.
            if span[:1] == "+" or i == j - 1 and ("@" in span or "." in span) or end - start >= 16 and 16 <= sum(map(span.count, "0123456789")) <= 19:
                features = span_features(span)
                if features[_SHAPES].any():
                    yield i, start, end, features


def runs(text: str) -> Iterator[Run]:
    """All runs of words with digits or at signs."""
    for found in _RUN.finditer(text):
        yield Run(text, array("q", (x for m in _WORD.finditer(text, *found.span()) for x in m.span())))


@dataclass
class SemiMarkovField:
    """Weights of each kind's features, and of each kind after each; kind 0 is a word that is no entity."""

    weights: np.ndarray
    follows: np.ndarray

    def _into(self, run: Run, j: int) -> Iterator[tuple[int, np.ndarray, np.ndarray | None]]:
        """First word, scores by kind and features of the segments that end before word ``j``."""
        yield j - 1, np.array([0.0] + [-np.inf] * len(KINDS)), None
        for i, _, _, features in run.ending(j):
            yield i, np.concatenate([[-np.inf], np.where(features[_SHAPES] > 0, self.weights @ features, -np.inf)]), features

    def best(self, run: Run) -> list[Span]:
        """The entities of the likeliest segmentation."""
        value = np.full((run.words + 1, len(KINDS) + 1), -np.inf)
        value[0, 0] = 0
        length, before = np.zeros((2, *value.shape), np.int8)
        for j in range(1, run.words + 1):
            for i, scores, _ in self._into(run, j):
                through = value[i][:, None] + self.follows
                total = through.max(axis=0) + scores
                better = total > value[j]
                value[j, better], length[j, better], before[j, better] = total[better], j - i, through.argmax(axis=0)[better]
        found, j, kind = [], run.words, int(value[-1].argmax())
        while j:
            i = j - int(length[j, kind])
            if kind:
                found.append((kind - 1, *run.core(i, j)))
            j, kind = i, int(before[j, kind])
        return found

    def slopes(self, run: Run, truth: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """How the log probability of the true segments (start, end, kind) changes with the weights."""
        n, k = run.words, len(KINDS) + 1
        into = [[], *(list(self._into(run, j)) for j in range(1, n + 1))]
        forward, backward = np.full((n + 1, k), -np.inf), np.full((n + 1, k), -np.inf)
        forward[0, 0], backward[n] = 0, 0
        for j in range(1, n + 1):
            for i, scores, _ in into[j]:
                forward[j] = np.logaddexp(forward[j], np.logaddexp.reduce(forward[i][:, None] + self.follows, axis=0) + scores)
        for j in range(n, 0, -1):
            for i, scores, _ in into[j]:
                backward[i] = np.logaddexp(backward[i], np.logaddexp.reduce(self.follows + scores + backward[j], axis=1))
        total = np.logaddexp.reduce(forward[n])
        weights, follows = np.zeros_like(self.weights), np.zeros_like(self.follows)
        for j in range(1, n + 1):
            for i, scores, features in into[j]:
                chance = np.exp(forward[i][:, None] + self.follows + scores + backward[j] - total)
                follows -= chance
                if features is not None:
                    weights -= chance.sum(axis=0)[1:, None] * features
        before = 0
        for i, j, kind in truth:
            follows[before, kind] += 1
            if kind:
                weights[kind - 1] += next(features for start, _, features in into[j] if start == i and features is not None)
            before = kind
        return weights, follows


def labelled(text: str) -> Iterator[tuple[Run, list[tuple[int, int, int]]]]:
    """Runs of a text with their true segments, where the patterns are sure.

    Left out are runs in which a number goes on for too long, or a pattern's span isn't one of
    whole words.
    """
    found = {(a, b): kind + 1 for kind, a, b in pattern_spans(text)}
    for run in runs(text):
        own = sorted((i, j, found[a, b]) for j in range(1, run.words + 1) for i, a, b, _ in run.ending(j) if (a, b) in found)
        first, last = run.core(0, 1), run.core(run.words - 1, run.words)
        if not first or not last:
            continue
        inside = sum(first[0] <= a and b <= last[1] for a, b in found)
        if inside != len(own) or any(x[1] > y[0] for x, y in zip(own, own[1:])):
            continue
        if any(len(_digits(m.group())) > 19 for m in _CARD.finditer(text, first[0], last[1])):
            continue
        segments, at = [], 0
        for i, j, kind in [*own, (run.words, run.words, 0)]:
            segments += [(x, x + 1, 0) for x in range(at, i)]
            segments += [(i, j, kind)] if j > i else []
            at = j
        yield run, segments


def fit(examples: Sequence[tuple[Run, list[tuple[int, int, int]]]], rounds: int = 30) -> SemiMarkovField:
    """Maximise the likelihood of the true segments by AdaGrad. Without examples nothing is an entity."""
    field = SemiMarkovField(np.zeros((len(KINDS), N_FEATURES)), np.zeros((len(KINDS) + 1,) * 2))
    field.weights[:, 0] = -2.0
    sizes = [np.full(x.shape, 1e-3) for x in (field.weights, field.follows)]
    for _ in range(rounds):
        for start in range(0, len(examples), 20):
            slopes = [field.slopes(*example) for example in examples[start : start + 20]]
            for k, values in enumerate((field.weights, field.follows)):
                slope = sum(s[k] for s in slopes) - 0.01 * values
                sizes[k] += slope**2
                values += 0.5 * slope / np.sqrt(sizes[k])
    return field


def untouched(spans: list[Span]) -> Callable[[int, int], bool]:
    """Tells whether a part of the text, from start to end, overlaps none of the spans."""
    starts = sorted(a for _, a, _ in spans)
    furthest = list(accumulate(sorted((a, b) for _, a, b in spans), lambda most, s: max(most, s[1]), initial=0))
    return lambda start, end: furthest[bisect_left(starts, end)] <= start


def pieces(run: str) -> Iterator[str]:
    """A run of words, cut about every ``PIECE`` characters at a space outside the patterns' spans."""
    free, start = untouched(pattern_spans(run)), 0
    while (space := run.find(" ", start + PIECE)) >= 0:
        while space >= 0 and not free(space, space + 1):
            space = run.find(" ", space + 1)
        if space < 0:
            break
        yield run[start:space]
        start = space + 1
    yield run[start:]


def train_field(documents: DataFrame) -> SemiMarkovField:
    """Train on a bounded sample of the documents, of which those with the lowest hashes of their ids are taken."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = sorted({piece for text in batch.column(0).to_pylist() for m in _RUN.finditer(text) for piece in pieces(m.group())
                            if len(piece) <= LONGEST_PIECE})
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["run"])

    texts = documents.where("text is not null").select("text", F.xxhash64("doc_id", "text").alias("order"))
    # Only hashes are ordered, so that no task gathers the texts.
    last = texts.select("order").orderBy("order").limit(TRAINING_DOCUMENTS).agg(F.max("order")).first()[0]
    sample = texts.where(F.col("order") <= F.lit(last)).select("text")
    learned = [r["run"] for r in sample.mapInArrow(lines, "run string").distinct()
               .orderBy(F.xxhash64("run"), "run").limit(TRAINING_RUNS).collect()]
    return fit([example for text in learned for example in labelled(text)])


def personal_spans(text: str, field: SemiMarkovField) -> list[tuple[int, int, int, bool]]:
    """Kind number, start, end and whether a plain pattern found it, by kind and start."""
    plain = pattern_spans(text)
    spans = [(*s, True) for s in plain]
    free = untouched(plain)
    for run in runs(text):
        if any(free(start, end) for j in range(1, run.words + 1) for _, start, end, _ in run.ending(j)):
            spans += [(kind, start, end, False) for kind, start, end in field.best(run) if free(start, end)]
    return sorted(spans)


_SPANS = "array<struct<kind:string,start:bigint,end:bigint,by_pattern:boolean>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))


def find_personal_data(documents: DataFrame, field: SemiMarkovField | None = None) -> DataFrame:
    """``doc_id``, its ``personal_data`` by kind and start, and the text with each span replaced by its kind.

    Spans count code points and exclude their end. The patterns' spans always stay, and
    the random field adds others that don't overlap them. A NULL text has no spans and
    stays NULL in ``clean_text``. The other columns are in the struct ``row``.
    """
    sent = documents.sparkSession.sparkContext.broadcast(field or train_field(documents))

    @F.pandas_udf(f"spans {_SPANS}, clean_text string")
    def found(texts: pd.Series) -> pd.DataFrame:
        spans, clean = [], []
        for text in texts:
            own = personal_spans(text, sent.value) if text else []
            spans.append([{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for k, a, b, p in own])
            clean.append(masked(text, own) if own else text)
        return pd.DataFrame({"spans": spans, "clean_text": clean})

    return (documents.select(F.struct("*").alias("row"), found("text").alias("found"))
            .select("row", F.col("found.spans").alias("personal_data"), "found.clean_text"))


def masked(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans count as one."""
    parts, done = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b, _ in spans):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` replaced by its kind, and ``n_chars`` counted anew."""
    found = find_personal_data(documents)
    changed = {"text": F.col("clean_text"), "n_chars": F.when(F.size("personal_data") > 0, F.length("clean_text").cast("bigint"))
               .otherwise(F.col("row.n_chars"))}
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in documents.columns])


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document: the patterns' number of spans of each kind, their digest, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    plain = F.filter("personal_data", lambda s: s["by_pattern"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("row.doc_id", *counts, F.sha2(_listed(plain).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("personal_data")).alias("spans"))
