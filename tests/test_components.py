"""Components against a union-find on random graphs, and long chains."""

from __future__ import annotations

import random

from leadwright.operators.components import connected_components


def direct(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None:
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    return sorted((x, find(x)) for x in list(parent))


def test_random_graphs_and_chains(spark):
    rng = random.Random(4)
    graph = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)] + [(None, 3), (900, None), (901, 901)]
    order = rng.sample(range(1000, 2200), 1200)
    star = [(5000, 5001 + i) for i in range(500)]
    pairs = graph + list(zip(order, order[1:])) + star + star[:5]
    got = connected_components(spark.createDataFrame(pairs, "a long, b long"))
    assert sorted(map(tuple, got.collect())) == direct(pairs)
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
