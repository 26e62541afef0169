"""A trie of conversations, so that shared beginnings are stored and computed once.

Conversations may branch: one begins with the first turns of another and goes on with its own.
Such texts are never put together. The first turns of a conversation have a fingerprint of the
form m1*B + m2*B**2 + ... modulo a prime, where m is a turn's hash. The fingerprint of any stretch is the
difference of two of these, and moving a stretch to another place multiplies it by a power of B. So the
fingerprint of every beginning of a branch follows from those of its two sources.
Equal beginnings of one length are one node of the trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.workspace import Workspace

_PRIME = (1 << 31) - 1
# Four fingerprints side by side, each with a base of its own.
_BASES = (1_103_515_245, 1_299_709_127, 1_640_531_513, 2_024_237_689)
_INVERSES = tuple(pow(base, -1, _PRIME) for base in _BASES)
_KEY = ["depth", "a", "b"]
#: A node with more than this part of all nodes as children is sent to every task; there are fewer than this many.
_PARENTS = 4096
#: Ids, at most, that are listed together for the checksum of a node.
_LISTED = 1 << 14


def _powers(exponent: Column, bases: Sequence[int]) -> list[Column]:
    """Each base to the power of ``exponent``, modulo the prime, by repeated squaring."""
    steps = F.array(*[F.struct(F.lit(1 << k).cast("bigint").alias("bit"), *[
        F.lit(pow(base, 1 << k, _PRIME)).cast("bigint").alias(f"f{n}") for n, base in enumerate(bases)]) for k in range(31)])
    one = F.struct(*[F.lit(1).cast("bigint").alias(f"f{n}") for n in range(len(bases))])
    result = F.aggregate(steps, one, lambda done, step: F.when(
        exponent.cast("bigint").bitwiseAND(step["bit"]) == 0, done).otherwise(
        F.struct(*[(done[f"f{n}"] * step[f"f{n}"] % _PRIME).alias(f"f{n}") for n in range(len(bases))])))
    return [result[f"f{n}"] for n in range(len(bases))]


def _packed(values: Sequence[Column], name: str) -> list[Column]:
    """Four values below 2**31 in the two columns ``{name}a`` and ``{name}b``."""
    return [(values[k] * (1 << 31) + values[k + 1]).alias(f"{name}{letter}") for k, letter in ((0, "a"), (2, "b"))]


def _unpacked(name: str) -> list[Column]:
    """The four values of two packed columns; NULL counts as 0."""
    pair = [F.coalesce(F.col(f"{name}{letter}"), F.lit(0).cast("bigint")) for letter in "ab"]
    return [value for x in pair for value in (F.shiftright(x, 31), x.bitwiseAND(_PRIME))]


def _hashes(seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64("role", "text", F.lit(seed + k)), F.lit(_PRIME).cast("bigint")) for k in range(len(_BASES))]


def _beginnings(turns: DataFrame, seed: int) -> DataFrame:
    """Each turn's ``place`` from 1, its length, its hash, and the fingerprints of the turns up to and before it."""
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    terms = [F.col(f"m{k}") * power % _PRIME for k, power in enumerate(_powers(F.col("place"), _BASES))]
    placed = turns.select("*", *[m.alias(f"m{k}") for k, m in enumerate(_hashes(seed))]).withColumn("place", F.row_number().over(in_order))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.select("*", *[t.alias(f"t{k}") for k, t in enumerate(terms)]).select(
        "*", *[(F.sum(f"t{k}").over(so_far) % _PRIME).alias(f"h{k}") for k in range(4)])
    return summed.select(
        "conv_id", "place", F.char_length("text").cast("bigint").alias("chars"), *_packed([F.col(f"m{k}") for k in range(4)], "turn_"),
        *_packed([F.col(f"h{k}") for k in range(4)], "to_"),
        *_packed([(F.col(f"h{k}") - F.col(f"t{k}") + _PRIME) % _PRIME for k in range(4)], "before_"))


def _rebuilt(stored: DataFrame, branches: DataFrame) -> DataFrame:
    """One row for every beginning of every branched conversation, the empty one included."""
    sizes = stored.groupBy("conv_id").agg(F.max("place").alias("turns"))
    ends = stored.select(F.col("conv_id").alias("of"), F.col("place").alias("at"), F.col("to_a"), F.col("to_b"))
    plans = (branches.join(sizes.withColumnRenamed("turns", "own_turns"), "conv_id", "left")
             .join(sizes.select(F.col("conv_id").alias("base_id"), F.col("turns").alias("base_turns")), "base_id", "left")
             .withColumn("taken", F.least("head", F.coalesce("base_turns", F.lit(0))))
             .withColumn("length", F.col("taken") + F.greatest(F.coalesce("own_turns", F.lit(0)) - F.col("head"), F.lit(0))))
    for name, of, at in (("base_", "base_id", "taken"), ("own_", "conv_id", "head")):
        end = ends.withColumnsRenamed({"to_a": f"{name}a", "to_b": f"{name}b"})
        plans = plans.join(end, (F.col("of") == F.col(of)) & (F.col("at") == F.col(at)), "left").drop("of", "at")
    moved = _powers(F.col("head") - F.col("taken"), _INVERSES)
    plans = plans.select("*", *_packed(moved, "moved_"))

    none = F.lit(0).cast("bigint")
    roots = plans.select("conv_id", F.lit(0).alias("depth"), "length", none.alias("chars"), none.alias("turn_a"), none.alias("turn_b"),
                         none.alias("a"), none.alias("b"), none.alias("parent_a"), none.alias("parent_b"))
    longest = plans.agg(F.max("taken")).first()[0] or 0
    first = stored.where(F.col("place") <= longest).withColumnRenamed("conv_id", "base_id")
    heads = (plans.select("conv_id", "base_id", "taken", "length").where("taken > 0").join(first, "base_id").where("place <= taken")
             .select("conv_id", F.col("place").alias("depth"), "length", "chars", "turn_a", "turn_b", F.col("to_a").alias("a"),
                     F.col("to_b").alias("b"), F.col("before_a").alias("parent_a"), F.col("before_b").alias("parent_b")))

    def joined(name: str) -> list[Column]:
        parts = zip(_unpacked("base_"), _unpacked("moved_"), _unpacked(name), _unpacked("own_"))
        return [(base + factor * ((here - own + _PRIME) % _PRIME)) % _PRIME for base, factor, here, own in parts]

    depth = (F.col("place") - F.col("head") + F.col("taken")).alias("depth")
    tails = stored.join(plans, "conv_id").where("place > head").select(
        "conv_id", depth, "length", "chars", "turn_a", "turn_b", *_packed(joined("to_"), ""), *_packed(joined("before_"), "parent_"))
    return roots.unionByName(heads).unionByName(tails)


def _ends(rows: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in ascending order with commas between.

    Ids are listed in ranges, and the ranges of a node hashed one after another, so no node's ids are gathered.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    listed = (rows.where("depth = length").groupBy(*_KEY, F.floor(F.col("conv_id") / _LISTED).alias("range"))
              .agg(ids.alias("ids")).repartition(*_KEY).sortWithinPartitions(*_KEY, "range"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def rows_of(done: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * 4
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.string()))], names=[*_KEY, "ends"])

        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(k).to_pylist() for k in (0, 1, 2, 4))):
                if key == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            yield rows_of(done)
        if node:
            yield rows_of([(*node, digest.hexdigest())])

    return listed.mapInArrow(hashed, "depth int, a bigint, b bigint, ends string")


def _with_parents(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """Add ``parent``, the ``conv_id`` of each node's parent."""
    parents = nodes.join(children, _KEY).select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent"), "children")
    key, most = ["depth", "parent_a", "parent_b"], nodes.count() / _PARENTS
    # Many conversations may go on from the same turns. Those nodes are few.
    common = F.broadcast(parents.where(F.col("children") > most).drop("children"))
    other = parents.where(F.col("children") <= most).drop("children")
    below = nodes.where("depth > 0")
    return (below.join(common, key).unionByName(below.join(common, key, "left_anti").join(other, key))
            .unionByName(nodes.where("depth = 0").withColumn("parent", F.lit(None).cast("bigint"))))


def prefix_trie(turns: DataFrame, branches: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """The nodes of the trie of all conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn``, NULL first, then by role and
    text; a NULL role or text is empty, and turns without a ``conv_id`` belong to no conversation. ``branches`` has one
    row per conversation: ``conv_id`` begins with the first ``head`` turns of ``base_id`` (with all if it has fewer) and
    goes on with its own turns after its first ``head``. Without ``branches`` conversations are taken as they are.

    Returns for each node: ``conv_id`` (its smallest member), ``depth`` (turns), ``parent`` (the parent's ``conv_id``), ``members``,
    ``children``, ``leaves`` (of its subtree), ``saved`` (characters that its subtree stores once instead of once for
    each member) and ``ends`` (SHA-256 of the ids that end here). The root has depth 0 and all conversations, also those
    without turns. No conversations give no nodes.

    Members of a node are checked to have the same parent and the same last turn, and equal hashes of turns to
    stand for equal texts. Should two fingerprints ever collide, the job fails and can be repeated with another ``seed``.
    """
    space = Workspace(turns.sparkSession, "prefix_trie")
    told = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    stored = space.keep(_beginnings(told, seed))
    if branches is None:
        branches = stored.select("conv_id").distinct().select("conv_id", F.col("conv_id").alias("base_id"), F.lit(0).alias("head"))
    rows = space.keep(_rebuilt(stored, branches.select("conv_id", "base_id", F.col("head").cast("int").alias("head"))))

    same = [F.min(c) == F.max(c) for c in ("parent_a", "parent_b", "turn_a", "turn_b", "chars")]
    nodes = space.keep(rows.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("members"), F.max("length").alias("longest"), F.max("chars").alias("chars"),
        F.max("parent_a").alias("parent_a"), F.max("parent_b").alias("parent_b"), (same[0] & same[1] & same[2] & same[3] & same[4]).alias("same")))
    repeated = stored.groupBy("turn_a", "turn_b").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    text = F.struct("role", "text")
    unequal = (told.select("role", "text", *_packed(_hashes(seed), "turn_")).join(repeated, ["turn_a", "turn_b"], "left_semi")
               .groupBy("turn_a", "turn_b").agg((F.min(text) != F.max(text)).alias("unequal")).where("unequal"))
    if not nodes.where("NOT same").isEmpty() or not unequal.isEmpty():
        raise RuntimeError("different turns have the same fingerprint; repeat with another seed")

    # A node's values are counted at its smallest member and handed up along that conversation. From the
    # first turn where another member is smaller, that conversation's whole sum goes to the nodes above.
    own = nodes.select("conv_id", "depth", ((F.col("members") - 1) * F.col("chars")).alias("saved"),
                       (F.col("longest") == F.col("depth")).cast("bigint").alias("leaf"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    sums = (rows.select("conv_id", *_KEY).join(own, ["conv_id", "depth"], "left")
            .select(*_KEY, F.sum("saved").over(below).alias("saved"), F.sum("leaf").over(below).alias("leaf"))
            .groupBy(*_KEY).agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaves")))
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count(F.lit(1)).alias("children"))
    return (_with_parents(nodes, children).join(sums, _KEY).join(children, _KEY, "left").join(_ends(rows), _KEY, "left")
            .select("conv_id", "depth", "parent", "members", F.coalesce("children", F.lit(0)).alias("children"), "leaves", "saved",
                    F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends")))
