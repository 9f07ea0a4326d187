"""Graph operators as iterated DataFrame joins: reachability, levels, cycles, pointer jumping.

Each round is one join and one aggregation over edge-shaped data; the plan is cut after every
round (``checkpoint`` into the shared checkpoint folder) so the lineage never grows with the
number of rounds and a lost executor only recomputes one round. Rounds stop when nothing changes,
so their count follows the graph (its depth), not the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warehouse_etl.session import cut_lineage


def transitive_closure(edges: DataFrame, *, src: str = "src", dst: str = "dst") -> DataFrame:
    """All (src, dst, hops) with a path of one or more edges, hops the shortest path length.

    Breadth-first and semi-naive: each round extends only the pairs found in the previous round
    and keeps pairs not seen before.
    """
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()
    e = cut_lineage(e)
    found = cut_lineage(e.withColumn("hops", F.lit(1)))
    frontier = found
    hops = 1
    while True:
        hops += 1
        step = (
            frontier.select(F.col("src").alias("f_src"), F.col("dst").alias("mid"))
            .join(e.select(F.col("src").alias("mid"), F.col("dst").alias("e_dst")), "mid")
            .select(F.col("f_src").alias("src"), F.col("e_dst").alias("dst"))
            .distinct()
            .join(found, ["src", "dst"], "left_anti")
            .withColumn("hops", F.lit(hops))
        )
        # read back from the stored pairs: stored on its own, a round may keep filters on columns of
        # earlier rounds, and Spark cannot plan a union of such tables
        found = cut_lineage(found.unionByName(step))
        frontier = found.where(F.col("hops") == hops)
        if frontier.isEmpty():
            return found


def mutual_groups(closure: DataFrame) -> DataFrame:
    """Strongly connected groups of the nodes that lie on a cycle: (node, group_id, size).

    Two nodes share a group when each reaches the other; a node on a cycle reaches itself.
    group_id is the group's least node.
    """
    a = closure.select(F.col("src").alias("node"), F.col("dst").alias("other"))
    b = closure.select(F.col("dst").alias("node"), F.col("src").alias("other"))
    mutual = a.join(b, ["node", "other"])
    on_cycle = closure.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node"))
    return (
        mutual.join(on_cycle, "node", "left_semi")
        .groupBy("node")
        .agg(F.min("other").alias("group_id"), F.count_distinct("other").cast("int").alias("size"))
    )


def dag_levels(nodes: DataFrame, edges: DataFrame, *, node: str = "node") -> DataFrame:
    """Level of each node: 0 without upstream edges, else 1 + the greatest upstream level.

    Nodes on a cycle, or downstream of one, never get all upstream levels and stay NULL.
    Returns (node, level, upstreams).
    """
    n = nodes.select(F.col(node).alias("node")).distinct()
    e = cut_lineage(edges.select("src", "dst").distinct())
    indegree = e.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("upstreams"))
    state = cut_lineage(
        n.join(indegree, "node", "left")
        .select("node", F.coalesce("upstreams", F.lit(0)).cast("int").alias("upstreams"))
        .withColumn("level", F.when(F.col("upstreams") == 0, F.lit(0)))
    )
    while True:
        known = state.where(F.col("level").isNotNull()).select(F.col("node").alias("src"), F.col("level").alias("up_level"))
        ready = (
            e.join(known, "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.count(F.lit(1)).alias("done"), F.max("up_level").alias("top"))
        )
        nxt = state.join(ready, "node", "left").select(
            "node",
            "upstreams",
            F.coalesce(
                F.col("level"),
                F.when(F.col("done") == F.col("upstreams"), F.col("top") + 1),
            ).cast("int").alias("level"),
            (F.col("level").isNull() & (F.col("done") == F.col("upstreams"))).alias("changed"),
        )
        nxt = cut_lineage(nxt)
        if nxt.where("changed").isEmpty():
            return nxt.drop("changed")
        state = nxt.drop("changed")


def pointer_roots(parents: DataFrame, *, node: str = "node", parent: str = "parent") -> DataFrame:
    """Root of every node by following parent pointers, with depth, by pointer jumping.

    Each round replaces a pointer with its target's pointer and adds the depths, so the number of
    rounds grows with log(depth). A walk ends at a node whose parent is NULL (root) or unknown
    (dangling). Walks that keep going beyond the number of nodes must revisit a node: they get a
    NULL root and depth. Returns (node, root, depth, dangling).
    """
    p = parents.select(F.col(node).alias("node"), F.col(parent).alias("parent"))
    total = p.count()
    known = p.select(F.col("node").alias("anc"))
    # state: current ancestor, steps taken to reach it, and whether the walk has ended there
    first = (
        p.join(known.withColumnRenamed("anc", "parent").withColumn("exists", F.lit(True)), "parent", "left")
        .select(
            "node",
            F.when(F.col("parent").isNull() | F.col("exists").isNull(), F.col("node")).otherwise(F.col("parent")).alias("anc"),
            F.when(F.col("parent").isNull() | F.col("exists").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("depth"),
            (F.col("parent").isNull() | F.col("exists").isNull()).alias("ended"),
            (F.col("parent").isNotNull() & F.col("exists").isNull()).alias("dangling"),
        )
    )
    state = cut_lineage(first)
    while True:
        open_ = state.where(~F.col("ended") & (F.col("depth") <= total))
        if open_.isEmpty():
            break
        hop = state.select(
            F.col("node").alias("anc"),
            F.col("anc").alias("anc2"),
            F.col("depth").alias("depth2"),
            F.col("ended").alias("ended2"),
            F.col("dangling").alias("dangling2"),
        )
        moved = state.where(~F.col("ended")).join(hop, "anc").select(
            "node",
            F.col("anc2").alias("anc"),
            (F.col("depth") + F.col("depth2")).alias("depth"),
            F.col("ended2").alias("ended"),
            F.col("dangling2").alias("dangling"),
        )
        moved = state.where(F.col("ended")).unionByName(moved)
        state = cut_lineage(moved)
    cyclic = ~F.col("ended") | (F.col("depth") > total)
    return state.select(
        "node",
        F.when(cyclic, F.lit(None)).otherwise(F.col("anc")).alias("root"),
        F.when(cyclic, F.lit(None)).otherwise(F.col("depth")).cast("int").alias("depth"),
        F.when(cyclic, F.lit(False)).otherwise(F.col("dangling")).alias("dangling"),
    )
