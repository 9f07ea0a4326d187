"""Connected components of a large undirected graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warehouse_etl.llm.tables import stored


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least``: the smallest node among ``a`` and all ``b`` it has an edge to.

    The minimum is aggregated map-side and joined back, so a node with very many edges is not
    gathered in one task.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node of ``edges(a, b)``; the root is the smallest reachable node.

    Edges have no direction; repeated edges and loops are allowed. Each round first links every
    node's larger neighbours to its smallest one, then its smaller neighbours, until nothing
    changes. Rounds grow with the logarithm of the longest path; each is stored, so plans stay
    short and a lost executor repeats one round only.
    """
    edges = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        stars = _with_least_neighbour(large)
        small = stars.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            stars.select("a", F.col("least").alias("b"))
        )
        edges = stored(small.where("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        seen = state
