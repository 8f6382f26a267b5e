"""Approximate and iterative operators checked against brute-force versions."""

import math
from collections import defaultdict, deque

import numpy as np
from pyspark.sql import functions as F

from contrail.operators import graph, sketches
from contrail.plans.inputs import history


def _delays(spark, tables):
    rows = history(spark, tables).where(F.col("DEP_DELAY").isNotNull()).select("OP_UNIQUE_CARRIER", "DEP_DELAY").collect()
    by = defaultdict(list)
    for r in rows:
        by[r[0]].append(r[1])
    return by


def test_approx_quantiles_within_rank_error(spark, small_tables):
    by = _delays(spark, small_tables)
    got = sketches.approx_quantiles(history(spark, small_tables)).collect()
    assert {r.OP_UNIQUE_CARRIER for r in got} == set(by)
    for r in got:
        vals = sorted(by[r.OP_UNIQUE_CARRIER])
        n = len(vals)
        assert r.n_values == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            below = sum(1 for x in vals if x < v)
            upto = sum(1 for x in vals if x <= v)
            assert below <= (q + 0.01) * n and upto >= (q - 0.01) * n


def test_exact_quantiles_nearest_rank(spark, small_tables):
    by = _delays(spark, small_tables)
    for r in sketches.exact_quantiles(history(spark, small_tables)).collect():
        vals = sorted(by[r.OP_UNIQUE_CARRIER])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v == vals[math.ceil(round(q * len(vals), 9)) - 1]


def test_approx_distinct_routes_and_merge(spark, small_tables):
    h = history(spark, small_tables)
    exact = {
        r[0]: r[1]
        for r in h.where(F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull())
        .groupBy("OP_UNIQUE_CARRIER")
        .agg(F.countDistinct("ORIGIN", "DEST"))
        .collect()
    }
    est = {r[0]: r[1] for r in sketches.approx_distinct_routes(h).collect()}
    for carrier, e in est.items():
        x = exact.get(carrier, 0)
        assert (e == 0) if x == 0 else abs(e - x) <= 0.05 * x
    early = sketches.route_sketches(h.where(F.year("FL_DATE") < 2022))
    late = sketches.route_sketches(h.where(~(F.year("FL_DATE") < 2022) | F.col("FL_DATE").isNull()))
    merged = {r[0]: r[1] for r in sketches.estimate_routes(sketches.merge_route_sketches(early.unionByName(late))).collect()}
    for carrier, e in merged.items():
        x = exact.get(carrier, 0)
        assert (e == 0) if x == 0 else abs(e - x) <= 0.05 * x


def test_heavy_hitters_bounds(spark, small_tables):
    h = history(spark, small_tables).where(F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull())
    counts = {(r[0], r[1]): r[2] for r in h.groupBy("ORIGIN", "DEST").count().collect()}
    n = sum(counts.values())
    got = {(r.ORIGIN, r.DEST): r.est_flights for r in sketches.heavy_hitter_routes(h).collect()}
    for route, c in counts.items():
        if c >= 0.01 * n:
            assert route in got
        if c < 0.009 * n:
            assert route not in got
    for route, e in got.items():
        assert abs(e - counts[route]) <= 0.001 * n


def _edges(spark, pairs):
    # Made-up network for the test: codes as stored, with a self-loop, a dangling node and a case variant.
    return spark.createDataFrame([(o, d) for o, d in pairs], "ORIGIN string, DEST string")


PAIRS = [("A", "B"), ("A", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("D", "D"), ("a", "A"), ("E", "F"), (None, "G"), ("H", None)]


def test_pagerank_matches_dense_solution(spark):
    got = {r.airport: r.rank for r in graph.pagerank(_edges(spark, PAIRS)).collect()}
    nodes = sorted({x for p in PAIRS for x in p if x is not None})
    ix = {v: i for i, v in enumerate(nodes)}
    n, d = len(nodes), 0.85
    w = np.zeros((n, n))
    for o, t in PAIRS:
        if o is not None and t is not None and o != t:
            w[ix[o], ix[t]] += 1
    m = np.zeros((n, n))
    for i in range(n):
        s = w[i].sum()
        m[i] = w[i] / s if s > 0 else 1.0 / n
    p = np.linalg.solve(np.eye(n) - d * m.T, np.full(n, (1 - d) / n))
    assert set(got) == set(nodes)
    for v in nodes:
        assert abs(got[v] - p[ix[v]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_and_hops(spark):
    df = _edges(spark, PAIRS)
    comps = {r.airport: (r.component, r.component_size) for r in graph.connected_components(df).collect()}
    assert comps["A"] == ("A", 5) and comps["a"] == ("A", 5) and comps["D"] == ("A", 5)
    assert comps["E"] == ("E", 2) and comps["G"] == ("G", 1) and comps["H"] == ("H", 1)
    hops = {r.airport: r.hops for r in graph.hops_from(df, "A").collect()}
    adj = defaultdict(set)
    for o, t in PAIRS:
        if o is not None and t is not None:
            adj[o].add(t)
    dist, queue = {"A": 0}, deque(["A"])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    assert hops == dist
