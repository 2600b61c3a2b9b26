"""Graph jobs on donor names: following chains of name rules, and grouping names that
are linked through shared emails or addresses.

Both are iterative Spark jobs. Each round is a join of a node or edge table with itself;
the number of rounds grows with the logarithm of the longest chain (or component
diameter), not with the data. After each round the table is checkpointed to the shared
checkpoint folder, which cuts the lineage (a lost executor recomputes one round, not the
whole history) and keeps plans small. The driver only reads one count per round to
decide whether to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givingscope.session import checkpoint_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------------------------------
# Chains of rules: a functional graph (each raw name has at most one next name).
# ---------------------------------------------------------------------------------------


def _double(jumps: DataFrame) -> DataFrame:
    """One pointer-doubling round: a walk not yet at its end jumps by the walk of the
    node it has reached, doubling the covered steps."""
    a = jumps.alias("a")
    b = jumps.alias("b")
    j = a.join(b, F.col("a.to") == F.col("b.node"), "left")
    done = F.col("a.done")
    return j.select(
        F.col("a.node").alias("node"),
        F.when(done, F.col("a.to")).otherwise(F.col("b.to")).alias("to"),
        F.when(done, F.col("a.steps")).otherwise(F.col("a.steps") + F.col("b.steps")).alias("steps"),
        F.when(done, F.lit(True)).otherwise(F.col("b.done")).alias("done"),
        F.when(done, F.col("a.lo")).otherwise(F.least(F.col("a.lo"), F.col("b.lo"))).alias("lo"),
    )


def _walk(jumps: DataFrame, max_rounds: int) -> DataFrame:
    """Double until every walk is done or ``max_rounds`` rounds were made."""
    jumps = _checkpoint(jumps)
    for _ in range(max_rounds):
        if jumps.where(~F.col("done")).limit(1).count() == 0:
            break
        jumps = _checkpoint(_double(jumps))
    return jumps


def resolve_chains(edges: DataFrame, src: str = "raw_name", dst: str = "canonical_name") -> DataFrame:
    """Final name and hop count of every chain start.

    ``edges``: (src, dst) pairs; a source with several targets keeps the smallest. A walk
    follows edges until a name without outgoing edge (``final_name``; ``hops`` edges). A
    walk that enters a cycle ends at the smallest name on that cycle, with ``hops`` the
    edges followed up to the first repeated name (tail length + cycle length).
    """
    nxt = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).groupBy(F.col(src).alias("node")).agg(
        F.min(dst).alias("to")
    )
    nxt = _checkpoint(nxt)
    n_nodes = nxt.count()
    max_rounds = max(1, int(n_nodes).bit_length() + 1)
    starts = nxt.select(F.col("node").alias("_has_edge"))
    init = nxt.join(starts, nxt["to"] == starts["_has_edge"], "left").select(
        "node",
        "to",
        F.lit(1).cast("long").alias("steps"),
        F.col("_has_edge").isNull().alias("done"),
        F.least("node", "to").alias("lo"),
    )
    walks = _walk(init, max_rounds)

    finished = walks.where("done").select(F.col("node").alias("raw_name"), F.col("to").alias("final_name"), "steps")
    open_walks = walks.where(~F.col("done"))
    if open_walks.limit(1).count() == 0:
        return finished.select("raw_name", "final_name", F.col("steps").cast("int").alias("hops"))

    # Walks that never end are in or lead into a cycle. After 2^rounds >= n steps each
    # stands on its cycle; cycle nodes are exactly the reached nodes, and the smallest
    # name seen over that many steps from a cycle node is the cycle's smallest name.
    on_cycle = open_walks.select(F.col("to").alias("c")).distinct()
    cycle_nodes = (
        walks.join(on_cycle, walks["node"] == on_cycle["c"]).select(F.col("node").alias("c"), F.col("lo").alias("cycle_min"))
    )
    cycle_nodes = _checkpoint(cycle_nodes)
    cycle_len = cycle_nodes.groupBy("cycle_min").agg(F.count(F.lit(1)).alias("cycle_len"))

    # Tail length: steps from each open walk's start to the first cycle node, by the
    # same doubling with cycle nodes as ends.
    tail_edges = nxt.join(open_walks.select("node"), "node", "left_semi")
    tail_init = (
        tail_edges.join(cycle_nodes.select(F.col("c").alias("node"), F.lit(True).alias("_on")), "node", "left")
        .join(cycle_nodes.select(F.col("c").alias("_to_c")), F.col("to") == F.col("_to_c"), "left")
        .select(
            "node",
            F.when(F.col("_on").isNotNull(), F.col("node")).otherwise(F.col("to")).alias("to"),
            F.when(F.col("_on").isNotNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("steps"),
            (F.col("_on").isNotNull() | F.col("_to_c").isNotNull()).alias("done"),
            F.col("node").alias("lo"),
        )
    )
    tails = _walk(tail_init, max_rounds)
    looped = (
        tails.select(F.col("node").alias("raw_name"), F.col("to").alias("entry"), F.col("steps").alias("tail"))
        .join(cycle_nodes, F.col("entry") == F.col("c"))
        .join(cycle_len, "cycle_min")
        .select("raw_name", F.col("cycle_min").alias("final_name"), (F.col("tail") + F.col("cycle_len")).alias("steps"))
    )
    return finished.unionByName(looped).select("raw_name", "final_name", F.col("steps").cast("int").alias("hops"))


# ---------------------------------------------------------------------------------------
# Connected components: alternating large-star / small-star rounds on an edge list.
# ---------------------------------------------------------------------------------------


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest of itself and its neighbours."""
    sym = _both_ways(edges)
    low = sym.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return sym.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    sym = _both_ways(edges)
    smaller = sym.where(F.col("v") < F.col("u"))
    low = smaller.groupBy("u").agg(F.min("v").alias("m"))
    neighbours = smaller.join(low, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return neighbours.unionByName(low.select("u", F.col("m").alias("v"))).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a leaf to its only centre (components are stars)."""
    oriented = edges.select(F.greatest("u", "v").alias("hi"), F.least("u", "v").alias("lo")).distinct()
    multi = oriented.groupBy("hi").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") > 1)
    if multi.limit(1).count() > 0:
        return False
    both = oriented.select("lo").distinct().join(oriented.select(F.col("hi").alias("lo")).distinct(), "lo")
    return both.limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """Component of every node: (node, component) with component the smallest node.

    ``edges``: (u, v) pairs of nodes. Isolated nodes form their own component.
    """
    e = edges.where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
    e = _checkpoint(e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    while not _is_star_forest(e):
        e = _checkpoint(_small_star(_large_star(e)))
    leaves = e.select(F.greatest("u", "v").alias("_n"), F.least("u", "v").alias("component"))
    all_nodes = nodes.select(F.col(node).alias("_n")).where(F.col("_n").isNotNull()).distinct()
    labelled = all_nodes.join(leaves, "_n", "left")
    return labelled.select(F.col("_n").alias(node), F.coalesce("component", "_n").alias("component"))


def star_edges(pairs: DataFrame, key: str, node: str) -> DataFrame:
    """Edges linking every node of a key group to the group's smallest node.

    Links a group without emitting all pairs inside it: a group of k nodes gives k - 1
    edges, and the per-key minimum is a partial aggregate, so a very common key is cheap.
    """
    clean = pairs.where(F.col(key).isNotNull() & F.col(node).isNotNull()).select(key, node).distinct()
    low = clean.groupBy(key).agg(F.min(node).alias("_m"))
    return clean.join(low, key).where(F.col(node) != F.col("_m")).select(F.col(node).alias("u"), F.col("_m").alias("v"))
