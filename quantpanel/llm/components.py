"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantpanel.llm.store import stored


def components(edges: DataFrame) -> DataFrame:
    """Nodes of the edges (a, b) with the smallest node that each one reaches.

    Every round first links a node's larger neighbours to the smallest one, then
    its smaller neighbours, until each component is a star around its smallest
    node.  The number of rounds grows with the logarithm of the longest path, and
    a node with very many neighbours is only ever reduced to a minimum.
    Returns (node, root); self-links and repeated edges are allowed.
    """
    state, edges = None, stored(_oriented(edges.select("a", "b")), "edges")
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("least"))
        far = (both.join(smallest, "a").where("b > a")
               .select(F.col("b").alias("a"), F.least("a", "least").alias("b")))
        far = _oriented(far)
        least = far.groupBy("a").agg(F.min("b").alias("least"))
        near = far.join(least, "a")
        edges = stored(_oriented(near.select("b", "least").union(near.select("a", "least")).toDF("a", "b")), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(edges.select("b", "b").distinct())
        state = now


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
