"""Connected components of an edge DataFrame by alternating star contraction.

Every round hangs each node's larger neighbours under its smallest one
(large star), then each node's smaller neighbours and itself under the
smallest of those (small star).  Path lengths shrink geometrically, so a
chain of n nodes settles in a logarithmic number of rounds.  When nothing
changes, every node hangs directly under the smallest node of its component.
Lineage is cut every round with a reliable ``checkpoint()``, so a lost
executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rakbuku.sources.workspace import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("root"))
    return (both.where(F.col("dst") > F.col("src")).join(least, "src")
            .select(F.col("dst").alias("src"), F.col("root").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger to the smaller node."""
    least = edges.groupBy("src").agg(F.min("dst").alias("root"))
    rest = (edges.join(least, "src").where(F.col("dst") != F.col("root"))
            .select(F.col("dst").alias("src"), F.col("root").alias("dst")))
    return rest.union(least.select("src", F.col("root").alias("dst"))).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """edges(src, dst) -> (node, component) for every node that isn't the smallest of its component.

    Edges with a null end and loops are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    state = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().checkpoint())
    seen = None
    while True:
        mark = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return state.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        seen = mark
        state = _small_star(_large_star(state)).checkpoint()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """nodes(node), edges(src, dst) -> (node, component) with component = smallest node id."""
    return (nodes.select("node").distinct().join(component_roots(edges), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
