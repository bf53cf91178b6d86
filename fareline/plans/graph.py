"""The trip graph: zones as nodes, pickup-to-dropoff trips as weighted edges.

Edges are aggregated from the fact with map-side partial counts, so the
graph is bounded by zones squared however large the fact grows.  Iterative
algorithms run as DataFrame joins and aggregations over that graph; lineage
is cut with reliable checkpoints in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.operators.joins import bounded_broadcast


def trip_edges(fact: DataFrame, min_trips: int = 1) -> DataFrame:
    """``(src, dst, w)``: trips from pickup zone ``src`` to dropoff zone ``dst``."""
    e = fact.filter(F.col("pickup_zone_key").isNotNull() & F.col("dropoff_zone_key").isNotNull()).groupBy(
        F.col("pickup_zone_key").alias("src"), F.col("dropoff_zone_key").alias("dst")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("w"))
    return e.filter(F.col("w") >= F.lit(min_trips))


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 300, check_every: int = 5) -> DataFrame:
    """Weighted PageRank with dangling nodes spreading their rank evenly.

    ``rank(v) = (1 - d)/N + d * (sum_u rank(u) w(u,v)/W(u) + sum_dangling rank/N)``.
    Since ranks sum to 1, the uniform part equals ``(1 - d * S) / N`` with
    ``S`` the rank flowing along edges, so one join and one aggregation per
    iteration suffice.  Every ``check_every`` iterations the ranks are
    checkpointed and the L1 change measured; iteration stops below ``tol``.
    Output ``(zone_key, rank)``.
    """
    nodes = _nodes(edges).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("zone_key"), F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    trans = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p")).checkpoint()
    trans_b = bounded_broadcast(trans)
    everyone = Window.partitionBy()  # over the node set: bounded by the zone domain
    rank = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    it = 0
    while it < max_iter:
        start = rank
        for _ in range(check_every):
            flow = rank.join(trans_b, rank["node"] == trans_b["src"]).groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
            nxt = nodes.join(flow, nodes["node"] == flow["dst"], "left").select("node", F.coalesce("c", F.lit(0.0)).alias("c"))
            s = F.sum("c").over(everyone)
            rank = nxt.select("node", (F.lit(damping) * F.col("c") + (F.lit(1.0) - F.lit(damping) * s) / F.lit(float(n))).alias("rank"))
            it += 1
        rank = rank.checkpoint()
        delta = rank.join(start.withColumnRenamed("rank", "r0"), "node").agg(F.sum(F.abs(F.col("rank") - F.col("r0")))).collect()[0][0]
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} iterations")
    return rank.select(F.col("node").alias("zone_key"), "rank")


def hop_distance(edges: DataFrame, origin: int) -> DataFrame:
    """Least number of edges from ``origin`` to every reachable node (breadth
    first, one join per level); the origin itself has 0 hops."""
    spark = edges.sparkSession
    adj = bounded_broadcast(edges.select("src", "dst").distinct())
    visited = spark.range(1).select(F.lit(int(origin)).cast("bigint").alias("zone_key"), F.lit(0).cast("bigint").alias("hops"))
    frontier = visited.select(F.col("zone_key").alias("node"))
    level = 0
    while True:
        level += 1
        reached = frontier.join(adj, frontier["node"] == adj["src"]).select(F.col("dst").alias("zone_key")).distinct()
        new = reached.join(visited, "zone_key", "left_anti").checkpoint()
        if new.limit(1).count() == 0:
            break
        visited = visited.unionByName(new.select("zone_key", F.lit(level).cast("bigint").alias("hops"))).checkpoint()
        frontier = new.select(F.col("zone_key").alias("node"))
    return visited
