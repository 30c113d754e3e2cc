"""Connected components against a plain union-find."""

import random

from lodestar.operators.components import connected_components


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {(x, find(x)) for x in parent if find(x) != x}


def test_matches_union_find(spark):
    """Chains, a star, repeated and self links, and random trees, in one graph."""
    pairs = [(1, 1), (3, 2), (2, 3), (3, 2)]
    pairs += [(i, i + 1) for i in range(100, 140)]
    pairs += [(200, i) for i in range(201, 250)] + [(300, 249)]
    pairs += [(1000 + random.Random(i).randrange(200), 1000 + i) for i in range(150)]
    pairs += [(5, None), (None, 6)]
    edges = spark.createDataFrame(pairs, "a long, b long")
    found = connected_components(edges, "a", "b").rows.collect()
    assert {tuple(r) for r in found} == union_find(p for p in pairs if None not in p)
    assert len(found) == len(set(found))


def test_no_links(spark):
    edges = spark.createDataFrame([], "a long, b long")
    assert connected_components(edges, "a", "b").rows.collect() == []
