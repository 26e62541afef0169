"""Find stretches of words that repeat with a period, and keep one period of each.

Words are read once, in order. A diagonal is a distance (lag) at which words have been the same for a
while; it is open as long as each next word equals the one that far back. Earlier
occurrences of a word open diagonals, and one that ends after enough matches gives a run
at once. A lag from 2**k to below 2**(k+1) is opened at multiples of 2**k only, as a run is longer than that, and not
where a shorter open lag already explains the words. So a text of n words takes
about n log n steps, even if it is one word repeated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run is at least this many words and this many periods long.
LEAST_WORDS = 6
LEAST_PERIODS = 4

Run = tuple[int, int, int]


def find_runs(words: Sequence) -> list[Run]:
    """Start, length and smallest period of every run that no neighbouring word extends, by start and period."""
    seen: dict[object, list[int]] = {}
    diagonals: dict[int, int] = {}  # lag: first word that equals the one that far before it
    found: dict[tuple[int, int], int] = {}

    def close(lag: int, end: int) -> None:
        start = diagonals.pop(lag) - lag
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * lag):
            # Multiples of a period end where it ends.
            found[start, end] = min(lag, found.get((start, end), lag))

    for i, word in enumerate(words):
        if diagonals:
            for lag in [lag for lag in diagonals if words[i - lag] != word]:
                close(lag, i)
        earlier = seen.get(word)
        if earlier is None:
            seen[word] = [i]
            continue
        opened_here = 2 * (i & -i)
        for place in reversed(earlier):
            lag = i - place
            if lag >= opened_here:
                break
            if lag in diagonals or any(shorter < lag <= i - first for shorter, first in diagonals.items()):
                continue
            first = i
            while first > lag and words[first - 1] == words[first - 1 - lag]:
                first -= 1
            diagonals[lag] = first
        earlier.append(i)
    for lag in list(diagonals):
        close(lag, len(words))
    return sorted((start, end - start, period) for (start, end), period in found.items())


def without_repeats(words: Sequence[bytes], runs: list[Run]) -> list[bytes]:
    """The words that are not repeated: of each run its first period stays, unless another run drops it."""
    if not runs:
        return list(words)
    edges = [0] * (len(words) + 1)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [word for word, dropped in zip(words, accumulate(edges)) if not dropped]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words) and the ``collapsed`` text of every document.

    Words are what stands between spaces and the control characters 9 to 13; the collapsed text has one space
    between them. A NULL or blank text has no runs and collapses to an empty text. Repeated rows and ids give
    a row each.
    """

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                runs, texts = [], []
                for text in part.column(1):
                    # Bytes are split at exactly these characters.
                    words = (text.as_py() or "").encode().split()
                    found = find_runs(words)
                    runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                    texts.append(b" ".join(without_repeats(words, found)).decode())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(runs, _RUNS), pa.array(texts, pa.string())],
                                                 names=["doc_id", "runs", "collapsed"])

    return documents.select("doc_id", "text").mapInArrow(
        collapsed, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def run_report(documents: DataFrame) -> DataFrame:
    """The longest run of each document, the number of its runs, and checksums of all runs and of the collapsed text.

    Of runs of equal length the first counts, then that with the smallest period.
    """
    found = collapse_runs(documents)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    period = -F.col("longest.period")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), period.alias("period"),
        F.floor(1000 * F.col("longest.length") / period).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
