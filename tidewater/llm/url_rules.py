"""Allow and block rules for URLs, tested all at once by a bit-parallel automaton.

A rule is ``host/path`` with the wildcards ``*`` (any run of characters) and ``?`` (one
character); in the host neither matches ``/``. It fits its host and every subdomain, if
the URL's path starts with the rule's. All rules lie side by side in the bits of a few
64-bit words, and one shift and two masks move every rule on by one character, for a
whole column of URLs together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Blocked and allowed parts of the web: (verdict, rule).
DEFAULT_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
_SLASH = ord("/")
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class RuleAutomaton:
    """Shift-And masks of a list of rules. Bit ``first[k] + i`` says that rule k has matched i characters."""

    def __init__(self, rules: Sequence[str]):
        accepts: list[np.ndarray] = []
        repeats: list[np.ndarray] = []
        self.first, self.last = [], []
        anything, in_host = np.ones(256, bool), np.arange(256) != _SLASH
        nothing = np.zeros(256, bool)
        for rule in rules:
            self.first.append(len(accepts))
            accepts.append(nothing)
            repeats.append(in_host)  # what precedes the rule's host
            host = True
            for c in b"." + rule.encode() + b"*":
                wild = in_host if host else anything
                if c == ord("*"):
                    repeats[-1] = repeats[-1] | wild
                    continue
                host = host and c != _SLASH
                accepts.append(wild if c == ord("?") else np.arange(256) == c)
                repeats.append(nothing)
            self.last.append(len(accepts) - 1)
        self.words = max(1, -(-len(accepts) // 64))
        self.accepts, self.repeats = self._masks(accepts), self._masks(repeats)
        self.start = np.zeros(self.words, np.uint64)
        for bit in self.first:
            self.start[bit // 64] |= np.uint64(1 << bit % 64)

    def _masks(self, rows: list[np.ndarray]) -> np.ndarray:
        masks = np.zeros((256, self.words), np.uint64)
        for bit, row in enumerate(rows):
            masks[row, bit // 64] |= np.uint64(1 << bit % 64)
        return masks

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """For each ``.host/path`` text and each rule, whether the rule fits."""
        raw = [t.encode() for t in texts]
        lengths = np.array([len(x) for x in raw], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(raw), np.uint8)
        heads = (np.cumsum(lengths) - lengths)[order]
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        state = np.tile(self.start, (len(raw), 1))
        for step, n in enumerate(active):
            now, c = state[:n], data[heads[:n] + step]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.accepts[c]) | (now & self.repeats[c])
        out = np.zeros((len(raw), len(self.last)), bool)
        for k, bit in enumerate(self.last):
            out[order, k] = (state[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1)
        return out


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES, otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``, replacing columns of these names.

    The longest fitting rule decides, of equally long ones the first in the list. Without
    one, ``rule`` is NULL and the verdict is ``otherwise``; so it is for a NULL URL or one
    without ``://``.
    """
    ranked = sorted(rules, key=lambda r: -len(r[1]))
    automaton = RuleAutomaton([rule for _, rule in ranked])

    @F.pandas_udf("int")
    def longest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            fits = automaton.matches(texts.tolist())
            fits = np.column_stack([fits, np.ones(len(fits), bool)])
            yield pd.Series(fits.argmax(axis=1).astype(np.int32))

    named = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    which = longest(F.concat(F.lit("."), "host", "path"))
    choices = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for verdict, rule in ranked],
                      F.struct(F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict")))
    return (named.withColumn("rule", which).withColumn("rule", F.get(choices, F.col("rule")))
            .withColumns({"verdict": F.col("rule.verdict"), "rule": F.col("rule.rule")}))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for the URL of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
