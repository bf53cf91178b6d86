"""Analytics checked against brute force, exact computations or held-out accuracy."""

import math
import random
from collections import deque
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from fareline.jobs import inputs
from fareline.plans import anomalies, clusters, forecast, graph, reports
from fareline.schemas import FACT_SCHEMA


def _fact(spark, pairs):
    """Fact rows for ``(pickup_zone, dropoff_zone, n)`` triples (other columns fixed)."""
    rows = []
    i = 0
    for pu, do, n in pairs:
        for _ in range(n):
            i += 1
            rows.append((f"k{i}", "2024-01", date(2024, 1, 10), pu, do, 1, 1, 10, 1.0, 2.0, 10, 10.0, 1.0, 12.5))
    return spark.createDataFrame(rows, FACT_SCHEMA)


def _power_iteration(edges, d=0.85, iters=500):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    n = len(nodes)
    out = {u: 0 for u in nodes}
    for u, _, w in edges:
        out[u] += w
    r = {u: 1 / n for u in nodes}
    for _ in range(iters):
        nxt = {u: (1 - d) / n for u in nodes}
        dangling = sum(r[u] for u in nodes if out[u] == 0)
        for u, v, w in edges:
            nxt[v] += d * r[u] * w / out[u]
        for u in nodes:
            nxt[u] += d * dangling / n
        r = nxt
    return r


def test_pagerank_matches_power_iteration(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randint(1, 12), rnd.randint(1, 15), rnd.randint(1, 5)) for _ in range(40)]
    fact = _fact(spark, pairs)
    edges = graph.trip_edges(fact)
    got = {r.zone_key: r.rank for r in graph.pagerank(edges).collect()}
    agg = {}
    for u, v, n in pairs:
        agg[(u, v)] = agg.get((u, v), 0) + n
    want = _power_iteration([(u, v, w) for (u, v), w in agg.items()])
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-6)


def test_hop_distance_matches_bfs(spark):
    pairs = [(1, 2, 3), (2, 3, 1), (3, 4, 5), (1, 5, 2), (5, 4, 1), (6, 1, 2), (4, 4, 1)]
    fact = _fact(spark, pairs)
    for min_trips in (1, 2):
        edges = graph.trip_edges(fact, min_trips)
        got = {r.zone_key: r.hops for r in graph.hop_distance(edges, 1).collect()}
        adj = {}
        for u, v, n in pairs:
            if n >= min_trips:
                adj.setdefault(u, set()).add(v)
        dist, q = {1: 0}, deque([1])
        while q:
            u = q.popleft()
            for v in adj.get(u, ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        assert got == dist
    lonely = graph.hop_distance(graph.trip_edges(fact), 99).collect()
    assert [(r.zone_key, r.hops) for r in lonely] == [(99, 0)]


def test_demand_clusters_are_a_fixed_point(spark, data_dir):
    fact = inputs.layers(spark, f"{data_dir}/sf0.01").fact
    profiles = clusters.hour_profiles(fact)
    result = clusters.demand_clusters(profiles, k=6)
    prof = {r.zone_key: [r[f"h{h}"] for h in range(24)] for r in profiles.collect()}
    assign = {r.zone_key: (r.cluster, r.distance) for r in result.collect()}
    assert set(assign) == set(prof)
    members = {}
    for z, (c, _) in assign.items():
        members.setdefault(c, []).append(prof[z])
    assert sorted(members) == list(range(6))
    means = {c: [sum(col) / len(col) for col in zip(*ps)] for c, ps in members.items()}
    for z, (c, dist) in assign.items():
        own = math.dist(prof[z], means[c])
        assert dist == pytest.approx(own, abs=1e-9)
        assert all(math.dist(prof[z], m) >= own - 1e-9 for m in means.values())


def test_exact_sample_sizes_and_reproducibility(spark):
    rows = []
    for s, n in (("a", 1), ("b", 49), ("c", 150), ("d", 2000)):
        rows += [(f"{s}{i}", s) for i in range(n)]
    rows += [(f"n{i}", None) for i in range(30)]
    df = spark.createDataFrame(rows, "trip_sk string, stratum string")
    sample = reports.stratified_sample(df, ["stratum"], fraction=0.1, seed=9)
    got = {r[0]: r[1] for r in sample.groupBy("stratum").count().collect()}
    assert got == {"a": 1, "b": 5, "c": 15, "d": 200, None: 3}
    again = reports.stratified_sample(df, ["stratum"], fraction=0.1, seed=9)
    assert sorted(r.trip_sk for r in sample.collect()) == sorted(r.trip_sk for r in again.collect())
    other = reports.stratified_sample(df, ["stratum"], fraction=0.1, seed=10)
    assert sorted(r.trip_sk for r in other.collect()) != sorted(r.trip_sk for r in sample.collect())
    assert sample.select("trip_sk").distinct().count() == sample.count()


def test_approximate_quantiles_within_rank_error(spark, data_dir):
    ly = inputs.layers(spark, f"{data_dir}/sf0.01")
    approx = {r.pickup_hour: r for r in reports.approx_fare_quantiles_by_hour(ly.fact).collect()}
    fares = {}
    for r in ly.fact.select("pickup_hour", "fare_amount").collect():
        fares.setdefault(r.pickup_hour, []).append(r.fare_amount)
    for hour, vals in fares.items():
        vals.sort()
        n = len(vals)
        row = approx[hour]
        assert row.trips == n
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.95, row.p95)):
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approximate_distinct_keys_within_two_percent(spark, data_dir):
    from fareline.plans.trips import cleaned_keyed

    ck = cleaned_keyed(inputs.layers(spark, f"{data_dir}/sf0.01").raw)
    got = {r.source_month: r for r in reports.approx_distinct_trips_by_month(ck).collect()}
    exact = {r[0]: (r[1], r[2]) for r in ck.groupBy("source_month").agg(F.count("*"), F.countDistinct("trip_sk")).collect()}
    for m, (rows, keys) in exact.items():
        assert got[m].rows == rows
        assert abs(got[m].approx_keys - keys) <= 0.02 * keys


def test_heavy_pairs_contain_every_heavy_pair(spark):
    pairs = [(1, 1, 50), (1, 2, 30), (2, 3, 1)] + [(3, z, 1) for z in range(100, 260)]
    fact = _fact(spark, pairs)
    got = {(r.pickup_zone_key, r.dropoff_zone_key): r.est_trips for r in reports.approx_top_od_pairs(fact).collect()}
    total = sum(n for _, _, n in pairs)
    assert got == {(u, v): n for u, v, n in pairs if n >= 0.01 * total}


def test_seasonal_forecast_beats_flat_mean_on_held_out_week(spark, data_dir):
    fact = inputs.layers(spark, f"{data_dir}/sf0.01").fact
    counts = forecast.hourly_counts(fact).cache()
    start = date(2024, 6, 24)
    fc = forecast.seasonal_forecast(counts, start, weeks=4)
    assert fc.count() == counts.select("zone_key").distinct().count() * 168
    mae = forecast.forecast_error(fc, counts).first().mae
    hist = counts.filter((F.to_date("hour_start") >= F.lit(start - timedelta(days=28))) & (F.to_date("hour_start") < F.lit(start)))
    flat = hist.groupBy("zone_key").agg((F.sum("trips") / F.lit(28 * 24.0)).alias("f"))
    flat_fc = fc.join(flat, "zone_key", "left").select("zone_key", "forecast_hour", F.coalesce("f", F.lit(0.0)).alias("forecast_trips"))
    assert mae <= forecast.forecast_error(flat_fc, counts).first().mae


def test_anomaly_scores_flag_planted_meter_faults(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(400):
        dist = rnd.uniform(1, 8)
        minutes = int(dist * 4 + rnd.randint(1, 6))
        fare = round(3 + 2.5 * dist + 0.5 * minutes, 2)
        rows.append((f"n{i}", "2024-01", date(2024, 1, 10), 1, 2, 1, 1, 10, 1.0, dist, minutes, fare, 0.0, fare + 1.5))
    rows.append(("fault_fare", "2024-01", date(2024, 1, 10), 1, 2, 1, 1, 10, 1.0, 1.0, 6, 480.0, 0.0, 481.5))
    rows.append(("fault_speed", "2024-01", date(2024, 1, 10), 1, 2, 1, 1, 10, 1.0, 95.0, 3, 20.0, 0.0, 21.5))
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    out = {r.trip_sk: r for r in anomalies.anomaly_scores(fact).collect()}
    assert out["fault_fare"].is_anomaly and "fare_per_mile" in out["fault_fare"].reasons
    assert out["fault_speed"].is_anomaly and "miles_per_hour" in out["fault_speed"].reasons
    normal_flagged = sum(1 for k, r in out.items() if k.startswith("n") and r.is_anomaly)
    assert normal_flagged <= 0.02 * 400


def test_approximate_minutes_quantiles_within_rank_error(spark, data_dir):
    ly = inputs.layers(spark, f"{data_dir}/sf0.01")
    approx = {r.borough: r for r in reports.approx_trip_minutes_quantiles(ly.fact, ly.dims).collect()}
    zones = {r.location_id: r.borough for r in ly.dims.zone.collect()}
    mins = {}
    for r in ly.fact.select("pickup_zone_key", "trip_minutes").collect():
        mins.setdefault(zones[r.pickup_zone_key], []).append(r.trip_minutes)
    for borough, vals in mins.items():
        vals.sort()
        n = len(vals)
        row = approx[borough]
        assert row.trips == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
