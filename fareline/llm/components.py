"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.sources import written


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): every node that has a link, with the smallest node it can reach.

    Each pass hangs the larger neighbours of every node on its smallest neighbour, then the
    smaller ones, until only stars are left, in about log(n) passes. Nodes with very many
    links are no bottleneck: minima are aggregated before the shuffle, and the joins are
    plain joins whose large partitions Spark can split. A link with a null end is ignored;
    a link from a node to itself gives a component of one.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    ends = written(ends.distinct(), "links")
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = _downward(ends)
    before = None
    while True:
        edges = _hang(edges.union(edges.select("b", "a")), larger_only=True)
        edges = written(_hang(edges, larger_only=False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(edges.toDF("node", "root"), "node", "left").select(
        "node", F.coalesce("root", "node").alias("component")
    )


def _downward(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )


def _hang(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links from each node's neighbours (and the node) to the smallest of them all."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    near = edges.join(least, "a")
    if larger_only:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))
        )
    return _downward(moved)
