"""Fingerprints of texts that add up: a homomorphic hash of the multiset of their paragraphs.

Every paragraph (what stands between line feeds) is hashed to a wide vector, and a text's
fingerprint is the sum of its paragraphs' vectors, each lane modulo a power of two. So the
order of paragraphs doesn't matter, and a paragraph is added to or taken from a text by
adding or subtracting its vector. The vector has two parts: ``IDENTITY_LANES`` lanes
of a cryptographic hash, which tell whether two texts have the same paragraphs, and
``LIKENESS_LANES`` lanes in which every pair of neighbouring words adds or subtracts one,
which tell how alike two texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import chunks, mix, text_bytes, word_hashes

#: Lanes of 32 bits.
IDENTITY_LANES = 16
#: Lanes of 16 bits.
LIKENESS_LANES = 128
_IDENTITY_BYTES = 4 * IDENTITY_LANES
_LINE_FEED = 10


def fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The identity lanes and the likeness lanes of every text, one row each."""
    identity = np.zeros((len(texts), IDENTITY_LANES), "<u4")
    likeness = np.zeros((len(texts), LIKENESS_LANES), "<u2")
    for first, last, data, offsets in chunks(*text_bytes(texts)):
        n, raw = last - first, data.tobytes()
        lines = [raw[a:b].split(b"\n") for a, b in zip(offsets[:-1], offsets[1:])]
        digests = b"".join(hashlib.blake2b(line, digest_size=_IDENTITY_BYTES).digest() for text in lines for line in text)
        heads = np.cumsum([0] + [len(text) for text in lines])[:-1]
        identity[first:last] = np.add.reduceat(np.frombuffer(digests, "<u4").reshape(-1, IDENTITY_LANES), heads, axis=0, dtype=np.uint32)
        cuts = np.union1d(offsets, np.flatnonzero(data == _LINE_FEED))
        words, counts = word_hashes(data, cuts)
        if len(words):
            before = np.concatenate([[np.uint64(0)], words[:-1]])
            before[(np.cumsum(counts) - counts)[counts > 0]] = 0
            pairs = mix(words + np.uint64(3) * before)
            owner = np.repeat(np.searchsorted(offsets, cuts[:-1], side="right") - 1, counts)
            lane = owner * LIKENESS_LANES + (pairs >> np.uint64(32)).astype(np.int64) % LIKENESS_LANES
            sign = np.where(pairs & np.uint64(1), 1.0, -1.0)
            sums = np.bincount(lane, weights=sign, minlength=n * LIKENESS_LANES)
            likeness[first:last] = sums.astype(np.int64).astype(np.uint16).reshape(n, -1)
    return identity, likeness


def to_text(identity: np.ndarray, likeness: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text."""
    return [a.tobytes().hex() + b.tobytes().hex() for a, b in zip(identity, likeness)]


def from_text(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """The lanes of a fingerprint written by ``to_text``."""
    raw = bytes.fromhex(fingerprint)
    return np.frombuffer(raw[:_IDENTITY_BYTES], "<u4"), np.frombuffer(raw[_IDENTITY_BYTES:], "<u2")


def add(a: str, b: str) -> str:
    """The fingerprint of the paragraphs of ``a`` and ``b`` together."""
    return "".join(to_text(*[(x + y)[None] for x, y in zip(from_text(a), from_text(b))]))


def remove(a: str, b: str) -> str:
    """The fingerprint of ``a`` without the paragraphs of ``b``."""
    return "".join(to_text(*[(x - y)[None] for x, y in zip(from_text(a), from_text(b))]))


def alike(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Likeness from 0 to 1, row by row: 1 for the same paragraphs, else an estimate of the
    cosine between the counts of neighbouring words, with a standard error below 0.1."""
    x, y = a[1].view(np.int16).astype(float), b[1].view(np.int16).astype(float)
    size = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    cosine = np.divide((x * y).sum(axis=1), size, out=np.zeros(len(size)), where=size > 0)
    return np.where((a[0] == b[0]).all(axis=1), 1.0, np.clip(cosine, 0.0, 1.0))


def with_next_text(documents: DataFrame) -> DataFrame:
    """Lay documents out so that each follows the one before it in descending order of ``doc_id``.

    Returns ``part``, ``guest``, ``doc_id`` and ``text``, with whole parts in one partition in
    order. The last row of a part is a guest: the first document of the next part, or
    after the last part that of the first. Rows that share an id are ordered by a hash of
    the text; a NULL id comes last.
    """
    spark = documents.sparkSession
    ids = documents.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"))
    n_parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = ids.select(F.percentile_approx("id", [k / n_parts for k in range(1, n_parts)], 10_000)).first()[0] or []
    bounds = F.array(*[F.lit(x).cast("bigint") for x in sorted(set(bounds), reverse=True)])
    part = F.size(F.filter(bounds, lambda x: x > F.col("id")))
    # One row per part.
    heads = ids.groupBy(part.alias("part")).agg(F.max("id").alias("head")).orderBy("part").collect()
    hosts = [F.struct(F.lit(h["head"]).cast("bigint").alias("head"), F.lit(heads[k - 1]["part"]).alias("host"))
             for k, h in enumerate(heads)]
    if not hosts:
        return documents.select(F.lit(0).alias("part"), F.lit(False).alias("guest"), "doc_id", "text")
    as_guest = F.filter(F.array(*hosts), lambda x: x["head"] == F.col("id"))
    places = F.concat(F.array(F.struct(part.alias("part"), F.lit(False).alias("guest"))),
                      F.transform(as_guest, lambda x: F.struct(x["host"].alias("part"), F.lit(True).alias("guest"))))
    return (documents.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"))
            .select("doc_id", "text", "id", F.explode(places).alias("place"))
            .select("place.part", "place.guest", "doc_id", "text", "id", F.xxhash64("text").alias("tie"))
            .repartition("part").sortWithinPartitions("part", "guest", F.desc("id"), "tie")
            .select("part", "guest", "doc_id", "text"))


_RESULT = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and a copy whose last third is the start of the next document.

    The next document is the one with the next lower ``doc_id``, after the lowest the
    highest. A NULL text is empty; an empty table gives an empty result.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried: list[tuple] = []
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = carried + [(part, guest, doc_id, text or "") for part, guest, doc_id, text in
                                  zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns))]
                carried = rows[-1:]
                if len(rows) > 1:
                    yield _compare(rows)

    return with_next_text(documents).mapInArrow(compared, _RESULT)


def _compare(rows: list[tuple]) -> pa.RecordBatch:
    """Compare each row but the last with the row after it; a row followed by another part's is a guest and has no result."""
    texts = [row[3] for row in rows]
    own = fingerprints(pa.array(texts, pa.large_string()))
    kept = np.array([k for k, row in enumerate(rows[:-1]) if not row[1]], dtype=np.int64)
    edited = []
    for k in kept:
        n = len(texts[k]) // 3
        edited.append(texts[k][: len(texts[k]) - n] + texts[k + 1][:n])
    other = fingerprints(pa.array(edited, pa.large_string()))
    mine, following = tuple(x[kept] for x in own), tuple(x[kept + 1] for x in own)
    return pa.RecordBatch.from_arrays([
        pa.array([rows[k][2] for k in kept], pa.int64()), pa.array([len(texts[k]) for k in kept], pa.int64()),
        pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
        pa.array(to_text(*mine), pa.string()), pa.array(to_text(*other), pa.string()),
        pa.array(alike(mine, other), pa.float64()), pa.array(alike(mine, following), pa.float64()),
    ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies, with their likeness."""
    return compare_with_edits(spark.read.parquet(f"{folder}/documents.parquet"))
