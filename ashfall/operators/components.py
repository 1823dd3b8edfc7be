"""Connected components of a graph given as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014): each round is a few grouped
aggregations and joins over the edge list, and the number of rounds grows
with the logarithm of the component size rather than its diameter.  Edges are
written to the shared folder after every round, so lineage stays short and a lost executor
only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ashfall.operators.materialize import materialized


def _large_star(e: DataFrame) -> DataFrame:
    sym = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (sym.where(F.col("v") > F.col("u")).join(lowest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    o = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lowest = o.groupBy("u").agg(F.min("v").alias("m"))
    moved = o.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = lowest.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, src: str, dst: str,
                         component: str = "component", max_rounds: int = 200) -> DataFrame:
    """``nodes`` with ``component``, the smallest node id of its connected component.

    ``edges`` holds undirected links (src, dst) between node ids; a node without
    links is its own component.
    """
    e = (edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"))
         .where(F.col("u") != F.col("v")).distinct())
    e = materialized(e)
    for _ in range(max_rounds):
        e = materialized(_small_star(_large_star(e)))
        # Every edge points from a larger node to a smaller one.  The edges form
        # stars around each component's smallest node exactly when every node
        # starts at most one edge and none is both a start and an end.
        ends = e.select("v").distinct().select(F.col("v").alias("u"), F.lit(1).alias("end"))
        starts = e.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
        if starts.join(ends, "u", "left").where((F.col("n") > 1) | F.col("end").isNotNull()).isEmpty():
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    labels = e.groupBy(F.col("u").alias("_node")).agg(F.min("v").alias("_label"))
    return (nodes.join(labels, nodes[node] == labels["_node"], "left")
            .withColumn(component, F.coalesce(F.col("_label"), F.col(node)))
            .drop("_node", "_label"))
