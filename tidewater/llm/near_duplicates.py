"""Groups of near-duplicate texts: MinHash candidates, exact links on full shingle sets, connected components.

A text's set is its distinct runs of ``shingle_words`` words, or its whole word sequence if
it has fewer. Texts are linked when the sets' intersection makes up at least
``percent`` % of their union. The steps:

1. Each text gets a minimum under each of ``BANDS * ROWS`` universal hash functions, and
   texts with equal sets become one class.
2. Classes that agree on all minima of a band share a bucket. At 85 % likeness a pair
   misses every bucket with a chance of 4e-7.
3. Within a bucket, signatures are verified: a text stays if its minima agree with another
   one's about as often as those of linked texts do, in this band for the first time.
4. Links between these are confirmed on the full sets. As only connectedness counts,
   texts already in the bucket's largest group needn't be compared with each other, so a
   bucket of near copies costs little more than one comparison each. A large bucket is
   split into blocks, and only a few texts of its first block are compared with all others.
5. Alternating large-star and small-star steps turn the links into components.
6. In large buckets, texts that are still outside the bucket's largest component are strays.
   They are compared with all texts of other components there, and their links are added.
   So no link between components is lost, while a large family of near copies causes
   rows in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import chunks, mix, text_bytes, word_hashes
from tidewater.llm.workspace import Workspace

BANDS, ROWS = 20, 4
#: Texts of a block when signatures are compared, and when sets are. A task holds two blocks at most.
BLOCK_SIGNATURES, BLOCK_TEXTS = 4096, 256
#: One in so many texts of a large bucket's first block is compared with the other blocks.
LEADERS_APART = 8
#: Size of the filter that tells which texts are read again; 8 MB at any number of texts.
FILTER_BITS = 1 << 26
_BAND_SHIFT = 58
_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
_FACTORS = (_SEEDS[::2] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_TERMS = (_SEEDS[1::2] >> np.uint64(32)).astype(np.uint32)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, one after the other, and their number for each text."""
    words, counts = word_hashes(data, offsets)
    if not len(words):
        return words, counts
    text = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    first = np.repeat(counts, counts) == left
    runs = words.copy()
    for k in range(1, size):
        step = np.zeros(len(words), np.uint64)
        step[:-k or None] = words[k:]
        step[left <= k] = 0
        runs = mix(runs + np.uint64(2 * k + 1) * step)
    kept = (left >= size) | first
    runs, text = runs[kept], text[kept]
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    return runs[new], np.bincount(text[new], minlength=len(counts))


def _totals(sets: np.ndarray, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums that tell sets apart."""
    return np.add.reduceat(sets, heads).view(np.int64), np.add.reduceat(mix(sets), heads).view(np.int64)


def signatures(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_hash``, the size of the set ``n``, its sums ``a`` and ``b``, and its ``minima`` (32-bit integers); NULL for an empty set."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in chunks(*text_bytes(batch.column(1))):
                sets, counts = shingles(data, offsets, shingle_words)
                full = np.flatnonzero(counts)
                a, b = np.zeros((2, last - first), np.int64)
                minima = np.zeros((last - first, len(_FACTORS)), np.uint32)
                if len(full):
                    heads = (np.cumsum(counts) - counts)[full]
                    a[full], b[full] = _totals(sets, heads)
                    short, value = (sets >> np.uint64(32)).astype(np.uint32), np.empty(len(sets), np.uint32)
                    for k, (factor, term) in enumerate(zip(_FACTORS, _TERMS)):
                        np.multiply(short, factor, out=value)
                        value += term
                        minima[full, k] = np.minimum.reduceat(value, heads)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(first, last - first) for c in (0, 2)), pa.array(counts, pa.int64()), pa.array(a),
                     pa.array(b), pa.array([m.tobytes() if n else None for m, n in zip(minima, counts)], pa.binary())],
                    names=["doc_id", "text_hash", "n", "a", "b", "minima"])

    return documents.select("doc_id", "text", F.xxhash64("text")).mapInArrow(
        signed, "doc_id bigint, text_hash bigint, n bigint, a bigint, b bigint, minima binary")


def _filter_bits(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix(ids.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64))
    return tuple(((hashes >> np.uint64(shift)) % np.uint64(FILTER_BITS)).astype(np.int64) for shift in (0, 32))


def id_filter(ids: DataFrame) -> np.ndarray:
    """A Bloom filter of ``doc_id``: each id sets two bits. Where it is full, more texts pass than need be."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            for at in _filter_bits(batch.column(0)):
                bits[at] = True
        packed = np.packbits(bits).view(np.int64)
        used = np.flatnonzero(packed)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(packed[used])], names=["word", "bits"])

    rows = ids.select("doc_id").mapInArrow(words, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    packed = np.zeros(FILTER_BITS // 64, np.int64)
    packed[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return packed.view(np.uint8)


def shingle_sets(documents: DataFrame, shingle_words: int, wanted: DataFrame) -> DataFrame:
    """``doc_id``, the set's sums ``a`` and ``b``, and the ``shingles`` as sorted 64-bit integers, for all ``wanted`` ids and few others."""
    bits = documents.sparkSession.sparkContext.broadcast(id_filter(wanted))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = np.logical_and(*((bits.value[at >> 3] >> (7 - (at & 7))) & 1 for at in _filter_bits(batch.column(0))))
            batch = batch.filter(pa.array(passed))
            for first, last, data, offsets in chunks(*text_bytes(batch.column(1))):
                sets, counts = shingles(data, offsets, shingle_words)
                full = np.flatnonzero(counts)
                if len(full):
                    heads = (np.cumsum(counts) - counts)[full]
                    a, b = _totals(sets, heads)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, last - first).take(pa.array(full)), pa.array(a), pa.array(b),
                         pa.array([sets[x : x + n].tobytes() for x, n in zip(heads, counts[full])], pa.binary())],
                        names=["doc_id", "a", "b", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(listed, "doc_id bigint, a bigint, b bigint, shingles binary")


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same members as all links between these sets would."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, at = np.unique(np.concatenate(sets), return_inverse=True)
    heads = np.cumsum(sizes) - sizes
    group, links, done = np.arange(n), [], np.zeros(n, bool)
    marked = np.zeros(int(at.max()) + 1, bool)
    # The members of the largest group needn't be compared once all the others have been.
    while len(np.unique(group)) > 1:
        largest = np.bincount(group, minlength=n).argmax()
        left = np.flatnonzero(~done & (group != largest)) if done.any() else np.arange(n)
        if not len(left):
            break
        x = int(left[0])
        done[x] = True
        own = at[heads[x] : heads[x] + sizes[x]]
        marked[own] = True
        common = np.add.reduceat(marked[at], heads, dtype=np.int64)
        marked[own] = False
        for y in np.flatnonzero(100 * common >= percent * (sizes + sizes[x] - common)):
            if group[y] != group[x]:
                links.append((x, int(y)))
                group[group == group[y]] = group[x]
    return links


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple]]]:
    """The rows of each key, which is the first three columns; rows come sorted by it."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, group in groupby(rows, key=lambda row: row[:3]):
        yield key, [row[3:] for row in group]


def in_blocks(members: DataFrame, size: int, leading: Column | None = None) -> DataFrame:
    """Deal the members of each ``key`` to tasks ``i``, ``j`` of two blocks of about ``size``, where leading members meet all others.

    Without ``leading``, one in ``LEADERS_APART`` members of each key's first block lead.
    """
    leads = F.lit(1) if leading is None else F.greatest(F.lit(1), F.ceil(F.count_if(leading) / size))
    split = (members.groupBy("key").agg(F.ceil(F.count("*") / size).alias("blocks"), leads.cast("bigint").alias("leads"))
             .where("blocks > 1"))
    block, lead_block = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.coalesce(n, F.lit(1)))
                         for seed, n in enumerate((F.col("blocks"), F.col("leads"))))

    def upto(count: str) -> Column:
        return F.sequence(F.lit(0).cast("bigint"), F.coalesce(count, F.lit(1)) - 1)

    def task(i: Column, j: Column) -> Column:
        return F.struct(i.alias("i"), j.alias("j"))

    leads_here = leading if leading is not None else F.pmod(F.xxhash64("doc_id", F.lit(0)), LEADERS_APART * F.coalesce("blocks", F.lit(1))) == 0
    tasks = F.array_union(F.transform(upto("leads"), lambda i: task(i, block)),
                          F.filter(F.transform(upto("blocks"), lambda j: task(lead_block, j)), lambda _: leads_here))
    return members.join(split, "key", "left").select(*members.columns, F.explode(tasks).alias("task")).select(*members.columns, "task.*")


def likely_members(members: DataFrame, percent: int) -> DataFrame:
    """The members of each bucket ``key`` that are likely linked by their ``minima`` with one of another ``root``, and share no earlier band with it.

    The bar for agreeing minima is 25 % below ``percent``, which a link misses with a
    chance below 1e-6.
    """

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (key, _, _), rows in _blocks(batches):
            minima = np.frombuffer(b"".join(r[5] for r in rows), np.uint32).reshape(len(rows), -1)
            roots = np.array([r[4] for r in rows], np.int64)
            least, kept = (percent - 25) * minima.shape[1] / 100, []
            for x, own in enumerate(minima):
                equal = minima == own
                equal[roots == roots[x]] = False
                equal = equal[np.count_nonzero(equal, axis=1) >= least]
                if (equal.reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1) == key >> _BAND_SHIFT).any():
                    kept.append(rows[x][:4])
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * len(kept), pa.int64()), *(pa.array([r[c] for r in kept], pa.int64()) for c in range(3)),
                 pa.array([r[3] for r in kept], pa.bool_())], names=["key", "doc_id", "a", "b", "stray"])

    dealt = members.select("key", "i", "j", "doc_id", "a", "b", "stray", "root", "minima").repartition("key", "i", "j")
    return dealt.sortWithinPartitions("key", "i", "j").mapInArrow(
        verified, "key bigint, doc_id bigint, a bigint, b bigint, stray boolean").distinct()


def confirmed_links(members: DataFrame, percent: int) -> DataFrame:
    """Links ``u``, ``v`` within each (``key``, ``i``, ``j``) of ``doc_id`` and ``shingles``.

    Which links connect a group depends on the order of its members, so they are sorted:
    a repeated task gives the same ones.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _blocks(batches):
            if len(rows) > 1:
                links = spanning_links([np.frombuffer(sets, np.uint64) for _, sets in rows], percent)
                yield _pairs([(rows[x][0], rows[y][0]) for x, y in links])

    dealt = members.select("key", "i", "j", "doc_id", "shingles").repartition("key", "i", "j")
    return dealt.sortWithinPartitions("key", "i", "j", "doc_id", "shingles").mapInArrow(linked, "u bigint, v bigint")


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["u", "v"])


def _state(edges: DataFrame) -> tuple:
    """Figures that change when any edge does."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def components(links: DataFrame, space: Workspace) -> DataFrame:
    """The smallest node that each linked ``node`` reaches, as ``root``, by alternating large-star and small-star."""
    ends = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges = space.keep(ends.where("u > v").distinct())
    before = _state(edges)
    while True:
        # Large star: each node hangs its larger neighbours on its smallest one.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: each node hangs its smaller neighbours and itself on the smallest.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                                                F.struct("u", F.col("m").alias("v")))).alias("e"))
        edges = space.keep(small.select("e.u", "e.v").where("u > v").distinct())
        state = _state(edges)
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state


def with_strays(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of each ``key`` that has several components, with their ``root`` and whether they are a ``stray`` outside the largest one."""
    rooted = (members.join(roots, F.col("doc_id") == F.col("node"), "left")
              .select(*members.columns, F.coalesce("root", "doc_id").alias("root")))
    largest = (rooted.groupBy("key", "root").agg(F.count("*").alias("n")).groupBy("key")
               .agg(F.max(F.struct("n", "root"))["root"].alias("largest"), F.count("*").alias("roots")).where("roots > 1"))
    return rooted.join(largest, "key").select(*rooted.columns, (F.col("root") != F.col("largest")).alias("stray"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """For each row ``doc_id``, ``n_shingles`` (the size of its set), ``component_id`` (the smallest id of its group) and ``text_hash``.

    A NULL, empty or blank text has no shingles and is alone in its group. Ids should be
    unique: groups that have the same smallest id count as one. A row without an id gets
    the group of an equal text that has one, else NULL.
    """
    space = Workspace(documents.sparkSession, "near_duplicates")
    signed = space.keep(signatures(documents, shingle_words))
    full = signed.where("n > 0 and doc_id is not null")
    classes = space.keep(full.groupBy("n", "a", "b").agg(F.min(F.struct("doc_id", "minima")).alias("first"))
                         .select("n", "a", "b", "first.*"))
    # The band's number comes first in a bucket's key.
    bands = [F.lit(k << _BAND_SHIFT) + F.shiftrightunsigned(F.xxhash64(F.substring("minima", 4 * ROWS * k + 1, 4 * ROWS)), 64 - _BAND_SHIFT)
             for k in range(BANDS)]
    buckets = classes.select("doc_id", "a", "b", F.explode(F.array(*bands)).alias("key"))
    shared = space.keep(buckets.groupBy("key").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id", "a", "b")).alias("who"))
                        .where("size > 1").groupBy("size", "who").agg(F.min("key").alias("key")))  # the same members are compared once

    def linked(members: DataFrame, leading: Column | None = None) -> DataFrame:
        # Minima are joined on only here, as most texts share no bucket.
        candidates = in_blocks(members, BLOCK_SIGNATURES, leading).join(classes.select("doc_id", "a", "b", "minima"), ["doc_id", "a", "b"])
        likely = space.keep(likely_members(candidates, percent))
        sets = shingle_sets(documents, shingle_words, likely)
        return confirmed_links(in_blocks(likely, BLOCK_TEXTS, leading).join(sets, ["doc_id", "a", "b"]), percent)

    roots = components(linked(buckets.join(shared.select("key"), "key").withColumns({"root": F.col("doc_id"), "stray": F.lit(False)})), space)
    large = shared.where(F.col("size") > BLOCK_TEXTS).select("key")
    apart = space.keep(with_strays(buckets.join(large, "key"), roots))
    if not apart.isEmpty():
        known = roots.select(F.col("node").alias("u"), F.col("root").alias("v"))
        roots = components(known.unionByName(linked(apart, F.col("stray"))), space)
    labels = (classes.join(roots, F.col("doc_id") == F.col("node"), "left")
              .select("n", "a", "b", F.coalesce("root", "doc_id").alias("component_id")))
    return (signed.join(labels, ["n", "a", "b"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "text_hash"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, at 85 % of shared runs of three words, and which one is kept."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=3, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
