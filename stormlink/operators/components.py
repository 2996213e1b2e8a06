"""Connected components of an edge table by alternating star contractions.

Every step replaces a node's edges by edges to the smallest node it sees: first its larger
neighbours are tied to that node, then the node and its smaller neighbours are. The graph
stays connected where it was and ends as one star per component, after about log(n) steps.
No step gathers a node's neighbours; a hub with millions of edges is reduced by a partial
minimum and its edges pass through a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormlink.tables import kept_table


def _tied_to_smallest(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    return edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).where("u != v").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
    return _tied_to_smallest(both.where("v > u"), smallest)


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = down.groupBy("u").agg(F.min("v").alias("least"))
    own = smallest.select("u", F.col("least").alias("v"))
    return _tied_to_smallest(down, smallest).union(own).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(u, v)``; a component is named by its smallest node.

    Edges from a node to itself and repeated edges are harmless; a node that has only such
    edges is left out, like a node without edges.
    """
    stars = kept_table(edges.where("u != v").distinct(), "edges")
    before = _state(stars)
    while before[0]:
        stars = kept_table(_small_star(_large_star(stars)), "edges")
        after = _state(stars)
        if after == before:
            break
        before = after
    centres = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(centres)
