"""Fetching a table of URLs on the executors.

The driver never downloads anything: URLs are hash-partitioned into ``parallelism``
tasks and each task fetches its URLs with ``mapInPandas``, retrying rate-limit and
server errors with exponential back-off. ``parallelism`` therefore also bounds the
number of concurrent connections to the remote host. Fetching has side effects (a
retried task fetches again), so callers should land the bodies before parsing them.

The transport is a plain function ``get(url, timeout) -> (status, body)``, so tests
and offline runs can supply their own. When the URL table carries a column of recorded
outcomes (``struct<status:int, body:string, attempts:int>``), those are returned
instead of calling the transport.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Executors may not have this package installed; its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
FETCH_SCHEMA = "url string, status int, body string, attempts int"


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url`` with the standard library; HTTP errors come back as their status."""
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


def _fetcher(get: Callable[[str, float], tuple[int, str]], url_col: str, recorded_col: str | None,
             max_attempts: int, backoff_seconds: float, timeout: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            replay = pdf[recorded_col] if recorded_col else None
            for i, url in enumerate(pdf[url_col]):
                recorded = replay.iloc[i] if replay is not None else None
                if recorded is not None:
                    out.append((url, recorded["status"], recorded["body"], recorded["attempts"]))
                    continue
                status, body, attempt = None, None, 0
                while attempt < max_attempts:
                    status, body = get(url, timeout)
                    attempt += 1
                    if status not in RETRYABLE_STATUSES:
                        break
                    if attempt < max_attempts:
                        time.sleep(backoff_seconds * 2 ** (attempt - 1))
                out.append((url, status, body, attempt))
            yield pd.DataFrame(out, columns=["url", "status", "body", "attempts"])
    return fetch


def fetch_pages(urls: DataFrame, url_col: str = "url",
                get: Callable[[str, float], tuple[int, str]] = http_get,
                recorded_col: str | None = None, parallelism: int = 8, max_attempts: int = 4,
                backoff_seconds: float = 0.5, timeout: float = 30.0) -> DataFrame:
    """Fetch every URL once (with retries) on the executors: ``url, status, body, attempts``.

    ``recorded_col`` holds recorded outcomes to return instead, after however many attempts;
    ``max_attempts`` limits live requests only.
    """
    cols = [url_col] + ([recorded_col] if recorded_col else [])
    spread = urls.select(*cols).repartition(parallelism, url_col)
    fn = _fetcher(get, url_col, recorded_col, max_attempts, backoff_seconds, timeout)
    return spread.mapInPandas(fn, FETCH_SCHEMA)


def recorded_attempts(log: DataFrame) -> DataFrame:
    """Per URL of a fetch log, the response at which retrying its requests in order ends, and their number.

    That is the first response that isn't retryable, else the last one. A URL may have any
    number of responses: only this one's body is kept, and the others are counted without theirs.
    """
    final = ~F.coalesce(F.col("status").isin(*RETRYABLE_STATUSES), F.lit(False))
    place = F.struct("requested_at", "response_id", "status")
    whole = F.struct("requested_at", "response_id", "status", "body")
    ends = log.groupBy("url").agg(F.coalesce(F.min(F.when(final, whole)), F.max(whole)).alias("_end"))
    stops = log.groupBy("url").agg(F.min(F.when(final, place)).alias("_stop")).withColumnRenamed("url", "_url")
    retried = F.col("_stop").isNull() | (place < F.col("_stop"))
    counts = (log.join(stops, F.col("url").eqNullSafe(F.col("_url"))).groupBy("_url")
              .agg((F.count_if(retried) + F.max(F.col("_stop").isNotNull().cast("int"))).alias("_attempts")))
    return ends.join(counts, F.col("url").eqNullSafe(F.col("_url"))).select(
        "url", F.struct(F.col("_end.status").cast("int").alias("status"), F.col("_end.body").alias("body"),
                        F.col("_attempts").cast("int").alias("attempts")).alias("recorded"))


def raise_for_status(fetched: DataFrame) -> DataFrame:
    """Fail the job when any fetched page has a status outside 200-299."""
    bad = fetched.where(~F.col("status").between(200, 299) | F.col("status").isNull())
    first = bad.select("url", "status").limit(5).collect()
    if first:
        listed = ", ".join(f"{r.url} ({r.status})" for r in first)
        raise RuntimeError(f"fetch failed: {listed}")
    return fetched
