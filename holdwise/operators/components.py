"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdwise.sources.tables import saved


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of ``edges``; a component is named by its smallest node.

    Each round ties the larger neighbours of every node, then the smaller ones,
    to its smallest neighbour, which turns any graph into stars in a
    logarithmic number of rounds.  Minima are aggregated before the shuffle and
    joined back, so a node with very many edges never has them in one task.
    Nodes may be of any type that has an order.  Edges with a null end or equal
    ends count as a mention of their node only; an empty table gives an empty
    result.
    """
    edges = edges.select(F.col(left).alias("u"), F.col(right).alias("v"))
    nodes = edges.select(F.explode(F.array("u", "v")).alias("node")).where("node is not null").distinct()
    stars = saved(edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                  .distinct(), "edges")
    seen = None
    while seen != (seen := _fingerprint(stars)):
        stars = saved(_small_star(_large_star(stars)), "edges")
    roots = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Differs, but for a hash collision, when the set of edges differs."""
    return tuple(edges.select(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())
