"""Parent-pointer chains and connected components as iterative DataFrame jobs.

Both algorithms need a number of rounds that grows with the logarithm of the graph,
not with its depth or diameter, and each round is a join plus an aggregate. After
every round the state is checkpointed to the session's shared checkpoint folder,
which keeps plans short and lets a lost executor's work be recomputed from the last
round instead of from the input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _rounds(n: int) -> int:
    return max(1, math.ceil(math.log2(max(n, 2)))) + 1


def _double(state: DataFrame, rounds: int, carry_path: bool) -> DataFrame:
    """Pointer doubling: each unfinished node jumps to the pointer of its pointer.

    ``state`` has ``id, ptr, steps, done, broken`` (and ``seg`` when ``carry_path``).
    ``seg`` lists the labels strictly below ``ptr`` down to the node, or the whole
    chain once ``done``. Carry paths only where every walk ends: on a cycle they
    would double in every round.
    """
    for _ in range(rounds):
        active = state.where(~F.col("done"))
        n_active = active.count()
        if n_active == 0:
            break
        look_cols = [F.col("id").alias("l_id"), F.col("ptr").alias("l_ptr"),
                     F.col("steps").alias("l_steps"), F.col("done").alias("l_done"),
                     F.col("broken").alias("l_broken")]
        if carry_path:
            look_cols.append(F.col("seg").alias("l_seg"))
        look = state.select(*look_cols)
        moved = active.join(look, F.col("ptr") == F.col("l_id"))
        cols = [F.col("id"), F.col("l_ptr").alias("ptr"),
                (F.col("steps") + F.col("l_steps")).alias("steps"),
                F.col("l_done").alias("done"), F.col("l_broken").alias("broken")]
        if carry_path:
            cols.append(F.concat(F.col("l_seg"), F.col("seg")).alias("seg"))
        extra = [c for c in state.columns if c not in {"id", "ptr", "steps", "done", "broken", "seg"}]
        moved = moved.select(*cols, *extra)
        state = _cut(state.where(F.col("done")).unionByName(moved))
    return state


def resolve_chains(nodes: DataFrame, id_col: str, parent_col: str,
                   label: Column | None = None) -> DataFrame:
    """Follow parent pointers from every node to the top of its chain.

    ``nodes`` holds one row per distinct ``id_col``. A chain ends at a node whose
    parent is NULL or names no node (then ``broken`` is true). Output columns:

    * ``id``, ``top``, ``depth`` (steps taken), ``broken``;
    * ``path``: labels from the top down to the node (``label`` defaults to the id
      as decimal text);
    * ``kind``: 'acyclic', 'tail' (the walk runs into a cycle) or 'member' (on a
      cycle); for the last two ``top``, ``depth`` and ``path`` are NULL, ``entry``
      names the cycle node a tail enters, and ``cycle_id`` (the smallest id on the
      cycle) and ``cycle_len`` describe the cycle.
    """
    lab = label if label is not None else F.col(id_col).cast("string")
    base = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"),
                        lab.alias("label"))
    ids = base.select(F.col("id").alias("pid"))
    n = base.count()
    linked = base.join(ids, F.col("parent") == F.col("pid"), "left")
    terminal = F.col("parent").isNull() | F.col("pid").isNull()
    first = _cut(linked.select(
        "id", "parent", "label",
        F.when(terminal, F.col("id")).otherwise(F.col("parent")).alias("ptr"),
        F.when(terminal, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("steps"),
        terminal.alias("done"),
        (F.col("parent").isNotNull() & F.col("pid").isNull()).alias("broken")))
    rounds = _rounds(n)

    # Pointers alone find the cycles, so that no path is ever built along one.
    unresolved = _double(first.select("id", "ptr", "steps", "done", "broken"), rounds, False).where(~F.col("done"))
    if unresolved.isEmpty():
        seeded = first.select("id", "ptr", "steps", "done", "broken", F.array(F.col("label")).alias("seg"))
        return _double(seeded, rounds, True).select(
            "id", F.col("ptr").alias("top"), F.col("steps").cast("int").alias("depth"), "broken",
            F.col("seg").alias("path"), F.lit("acyclic").alias("kind"),
            F.lit(None).cast("bigint").alias("entry"), F.lit(None).cast("bigint").alias("cycle_id"),
            F.lit(None).cast("bigint").alias("cycle_len"))

    # Some walks never end: after more than n steps a pointer sits on a cycle, and
    # every cycle node is the pointer of some unfinished node.
    members = _cut(unresolved.select(F.col("ptr").alias("id")).distinct())

    # Phase 2: chains with paths; cycle nodes are left out and act as chain ends.
    mem_ids = members.select(F.col("id").alias("mid"))
    nonmem = first.join(mem_ids, first["id"] == mem_ids["mid"], "left_anti")
    parent_is_member = nonmem.join(mem_ids, F.col("parent") == F.col("mid"), "left")
    enters = F.col("mid").isNotNull()
    start = parent_is_member.select(
        "id",
        F.when(enters, F.col("id")).otherwise(F.col("ptr")).alias("ptr"),
        F.when(enters, F.lit(0).cast("bigint")).otherwise(F.col("steps")).alias("steps"),
        (F.col("done") | enters).alias("done"),
        F.col("broken"),
        F.array(F.col("label")).alias("seg"),
        F.when(enters, F.col("parent")).alias("entry_at_top"))
    phase2 = _double(start.select("id", "ptr", "steps", "done", "broken", "seg"), rounds, True)
    tops = start.select(F.col("id").alias("t_id"), F.col("entry_at_top"))
    resolved = phase2.join(tops, F.col("ptr") == F.col("t_id"), "left")
    chains = resolved.select(
        "id", F.col("ptr").alias("top"), F.col("steps").alias("depth"), "broken",
        F.col("seg").alias("path"), F.col("entry_at_top").alias("entry"),
        F.when(F.col("entry_at_top").isNotNull(), F.lit("tail")).otherwise(F.lit("acyclic")).alias("kind"))

    # Phase 3: on each cycle, doubling with a running minimum names the cycle.
    cyc = members.join(first.select("id", "parent"), "id").select(
        "id", F.col("parent").alias("ptr"), F.col("id").alias("minv"))
    for _ in range(rounds):
        look = cyc.select(F.col("id").alias("l_id"), F.col("ptr").alias("l_ptr"),
                          F.col("minv").alias("l_minv"))
        cyc = _cut(cyc.join(look, cyc["ptr"] == look["l_id"]).select(
            "id", F.col("l_ptr").alias("ptr"), F.least("minv", "l_minv").alias("minv")))
    sizes = cyc.groupBy(F.col("minv").alias("s_minv")).agg(F.count(F.lit(1)).alias("cycle_len"))
    member_rows = cyc.join(sizes, F.col("minv") == F.col("s_minv")).select(
        "id", F.lit(None).cast("bigint").alias("top"), F.lit(None).cast("bigint").alias("depth"),
        F.lit(False).alias("broken"), F.lit(None).cast("array<string>").alias("path"),
        F.lit("member").alias("kind"), F.lit(None).cast("bigint").alias("entry"),
        F.col("minv").alias("cycle_id"), "cycle_len")
    cyc_of = member_rows.select(F.col("id").alias("e_id"), F.col("cycle_id").alias("e_cycle"),
                                F.col("cycle_len").alias("e_len"))
    with_cycle = chains.join(cyc_of, F.col("entry") == F.col("e_id"), "left").select(
        "id", "top", "depth", "broken", "path", "kind", "entry",
        F.col("e_cycle").alias("cycle_id"), F.col("e_len").alias("cycle_len"))
    out = with_cycle.unionByName(member_rows)
    return out.select("id", "top", F.col("depth").cast("int").alias("depth"), "broken", "path",
                      "kind", "entry", "cycle_id", "cycle_len")


def reach_counts(chains: DataFrame) -> DataFrame:
    """For each node, the number of distinct other nodes whose walk passes through it.

    Takes the output of :func:`resolve_chains` built with id labels. Chain nodes
    count the nodes below them on any path (one exploded row per ancestor of each
    node, which is the size of the transitive closure and no more). A cycle node is
    reached by the other nodes of its cycle and by every tail that runs into it.
    """
    chain_rows = chains.where(F.col("kind") != "member")
    ancestors = chain_rows.select(F.posexplode("path").alias("pos", "anc"),
                                  F.size("path").alias("len"))
    below = (ancestors.where(F.col("pos") < F.col("len") - 1)
             .groupBy(F.col("anc").cast("bigint").alias("id"))
             .agg(F.count(F.lit(1)).alias("reach")))
    # Tails of the same cycle: each reaches every node of the cycle.
    tails_per_cycle = (chain_rows.where(F.col("kind") == "tail")
                       .groupBy("cycle_id").agg(F.count(F.lit(1)).alias("tails")))
    members = chains.where(F.col("kind") == "member").join(tails_per_cycle, "cycle_id", "left")
    member_reach = members.select(
        "id", (F.col("cycle_len") - 1 + F.coalesce(F.col("tails"), F.lit(0))).alias("reach"))
    non_member = chains.where(F.col("kind") != "member").select("id").join(below, "id", "left")
    return non_member.select("id", F.coalesce("reach", F.lit(0)).alias("reach")).unionByName(
        member_reach.select("id", F.col("reach").cast("bigint").alias("reach")))


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Connected components of an undirected graph given as ``src, dst`` id pairs.

    Alternates the large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014), which converge in O(log^2 n) rounds
    whatever the diameter. Each step is a grouped minimum and a join, so no node
    ever holds its neighbour list in memory. Returns ``vertex, component`` for every
    vertex that has an edge, with ``component`` the smallest vertex of its component.
    """
    e = edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")) \
             .where(F.col("a") != F.col("b")).distinct()
    e = _cut(e)
    for _ in range(max_rounds):
        e = _cut(_small_star(_large_star(e)))
        # Converged when the edges form disjoint stars: every vertex has at most one
        # parent and no parent has a parent of its own.
        chained = e.join(e.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        shared = e.groupBy("a").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
        if chained.select(F.lit(1).alias("x")).unionByName(shared.select(F.lit(1).alias("x"))).isEmpty():
            break
    else:
        raise RuntimeError("connected components did not converge")
    roots = e.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    children = e.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    return children.unionByName(roots)


def _both(e: DataFrame) -> DataFrame:
    return e.select("a", "b").unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(e: DataFrame) -> DataFrame:
    both = _both(e)
    m = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")).withColumnRenamed("a", "m_a")
    out = both.where(F.col("b") > F.col("a")).join(m, F.col("a") == F.col("m_a")).select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    return out.where(F.col("a") != F.col("b")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    both = _both(e)
    le = both.where(F.col("b") <= F.col("a"))
    m = le.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")).withColumnRenamed("a", "m_a")
    nbrs = le.join(m, F.col("a") == F.col("m_a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    selves = m.select(F.col("m_a").alias("a"), F.col("m").alias("b"))
    out = nbrs.unionByName(selves)
    return out.where(F.col("a") != F.col("b")).distinct()
