"""Connected components of a graph given as links, by joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.workspace import written


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to by any path, for every node of ``links(a, b)``.

    Links are turned, round by round, into links from each node to a smaller
    one nearby (large and small stars in turn) until every node points at its
    root. Each round ends as a written table, so no lineage grows and a lost
    executor costs one round. Groupings take a minimum, which is computed
    before the shuffle; a node with very many links meets its minimum in a join
    of two plain shuffles, whose large partitions Spark splits.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = written(edges, "links")
    before = None
    while (state := tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())) != before:
        before = state
        edges = written(small_star(written(large_star(edges), "links")), "links")
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest neighbour, or to itself if that is smaller."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = written(edges.groupBy("a").agg(F.min("b").alias("least")), "least")
    moved = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
