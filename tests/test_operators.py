"""Distributed operators against brute-force versions on small made-up rows."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from ledgerflow.operators import graph
from ledgerflow.operators.heavy_hitters import frequent_items


def test_frequent_items_bounds(spark):
    rnd = random.Random(5)
    items = ["hot"] * 3000 + ["warm"] * 150 + [f"x{rnd.randint(0, 5000)}" for _ in range(7000)] + [None] * 10
    df = spark.createDataFrame([(i,) for i in items], "item string").repartition(5)
    out = {r.item: r.est for r in frequent_items(df, "item", 0.01, 0.001).collect()}
    truth = Counter(i for i in items if i is not None)
    n = sum(truth.values())
    for item, c in truth.items():
        if c >= 0.01 * n:
            assert item in out
    for item, est in out.items():
        assert truth[item] >= 0.005 * n
        assert truth[item] - 0.001 * n <= est <= truth[item] + 0.001 * n


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(vs) for vs in groups.values() for v in vs}


@pytest.mark.parametrize("hub_edges", [3, 1_000_000])
def test_connected_components_matches_union_find(spark, monkeypatch, hub_edges):
    monkeypatch.setattr(graph, "HUB_EDGES", hub_edges)
    rnd = random.Random(11)
    edges = [(f"v{rnd.randint(0, 60)}", f"v{rnd.randint(0, 60)}") for _ in range(45)]
    edges += [("hub", f"h{i}") for i in range(30)] + [("solo", "solo")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.component for r in graph.connected_components(df).collect()}
    assert got == _components(edges)


@pytest.mark.parametrize("hub_edges", [3, 1_000_000])
def test_pagerank_matches_power_iteration(spark, monkeypatch, hub_edges):
    monkeypatch.setattr(graph, "HUB_EDGES", hub_edges)
    rnd = random.Random(2)
    edges = [(f"a{rnd.randint(0, 25)}", f"a{rnd.randint(0, 30)}") for _ in range(120)]
    df = spark.createDataFrame([(a, b, 1) for a, b in edges], "src string, dst string, weight int")
    got = {r.vertex: r.pagerank for r in graph.pagerank(df).collect()}
    names = sorted({x for e in edges for x in e})
    idx = {v: i for i, v in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for a, b in edges:
        w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    pr = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = pr[out == 0].sum()
        share = np.divide(pr, out, out=np.zeros(n), where=out > 0)
        pr = 0.15 / n + 0.85 * (share @ w + dangling / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in names:
        assert abs(got[v] - pr[idx[v]]) <= 1e-6 * pr[idx[v]]
