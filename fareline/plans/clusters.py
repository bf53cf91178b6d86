"""Zones grouped by the shape of their hour-of-day demand.

Profiles (24 shares per zone) come from one aggregation of the fact.
Clustering starts from Spark ML's k-means and is then refined with Lloyd
steps until the assignment is a fixed point: every cluster non-empty and no
zone strictly nearer to another cluster's mean profile.  Only the k x 24
centers travel to the driver between steps.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOURS = list(range(24))


def hour_profiles(fact: DataFrame, min_trips: int = 100) -> DataFrame:
    """``(zone_key, h0..h23)``: share of each zone's trips in each pickup hour,
    for zones with at least ``min_trips`` trips."""
    per = fact.groupBy(F.col("pickup_zone_key").alias("zone_key"), "pickup_hour").agg(F.count(F.lit(1)).alias("n"))
    zone_total = F.sum("n").over(Window.partitionBy("zone_key"))  # at most 24 rows per zone
    shares = per.withColumn("total", zone_total).filter(F.col("total") >= F.lit(min_trips))
    shares = shares.withColumn("share", F.col("n") / F.col("total"))
    wide = shares.groupBy("zone_key").pivot("pickup_hour", HOURS).agg(F.first("share"))
    return wide.select("zone_key", *[F.coalesce(F.col(str(h)), F.lit(0.0)).alias(f"h{h}") for h in HOURS])


def _sq_dist(center: list[float]) -> Column:
    return sum(((F.col(f"h{h}") - F.lit(float(center[h]))) ** 2 for h in HOURS), F.lit(0.0))


def _assign(profiles: DataFrame, centers: list[list[float]]) -> DataFrame:
    d = F.array(*[_sq_dist(c) for c in centers])
    best = F.array_position(d, F.array_min(d)) - 1
    return profiles.withColumn("cluster", best.cast("int"))


def _centers(assigned: DataFrame, k: int) -> dict[int, list[float]]:
    rows = assigned.groupBy("cluster").agg(*[F.avg(f"h{h}").alias(f"h{h}") for h in HOURS]).collect()
    return {r["cluster"]: [r[f"h{h}"] for h in HOURS] for r in rows}


def demand_clusters(profiles: DataFrame, k: int = 6, seed: int = 7, max_steps: int = 100) -> DataFrame:
    """``(zone_key, cluster, distance)`` at a k-means fixed point."""
    profiles = profiles.checkpoint()
    n = profiles.select(*[f"h{h}" for h in HOURS]).distinct().count()  # equal profiles cannot be told apart
    k = max(1, min(k, n))
    if n == 0:
        return profiles.select("zone_key", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    vec = VectorAssembler(inputCols=[f"h{h}" for h in HOURS], outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features").fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = _assign(profiles, centers).checkpoint()
    for _ in range(max_steps):
        means = _centers(assigned, k)
        for empty in [c for c in range(k) if c not in means]:
            # Reseed an empty cluster with the zone farthest from all means so far.
            far = assigned.withColumn(
                "d", F.array_min(F.array(*[_sq_dist(means[i]) for i in means]))
            ).orderBy(F.col("d").desc(), "zone_key").first()
            means[empty] = [far[f"h{h}"] for h in HOURS]
        centers = [means[c] for c in range(k)]
        nxt = _assign(profiles, centers).checkpoint()
        changed = nxt.join(assigned.select("zone_key", F.col("cluster").alias("old")), "zone_key").filter(
            F.col("cluster") != F.col("old")
        ).count()
        assigned = nxt
        if changed == 0 and len(_centers(assigned, k)) == k:
            break
    else:
        raise RuntimeError(f"no fixed point after {max_steps} steps")
    final = _centers(assigned, k)
    dist = F.coalesce(*[F.when(F.col("cluster") == i, F.sqrt(_sq_dist(final[i]))) for i in final])
    return assigned.select("zone_key", F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"))
