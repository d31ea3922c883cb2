"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadline.llm.stored import stored


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node beside it."""
    both = edges.union(edges.select("v", "u")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", "m")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge to a smaller one, ``root``
    being the smallest node it can reach.

    ``edges`` has two columns of comparable ids.  The two steps above turn
    each component into a star around its root in a number of rounds that
    grows with the logarithm of its size.  Nulls and loops are ignored.
    """
    a, b = (F.col(c) for c in edges.columns)
    edges = stored(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .distinct(), "edges")
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.toDF("node", "root")
        mark, edges = now, stored(_link_smaller(_link_larger(edges)), "edges")
