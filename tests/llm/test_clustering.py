"""Centroid clustering against plain k-means in Python integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from stockwise.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, label int, `cluster` string, id int"


def plain(rows, clusters, rounds, dimensions, scale=256):
    kept = [(r[0], [math.floor(x * scale) for x in r[1]]) for r in rows
            if r[1] is not None and len(r[1]) == dimensions and all(x is not None and math.isfinite(x) and abs(x) < 1e5 for x in r[1])]
    ordered = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    places = [p for _, p in ordered[:clusters]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), i) for i, c in enumerate(places))

    for _ in range(rounds):
        groups = {}
        for _, p in kept:
            groups.setdefault(nearest(p)[1], []).append(p)
        places = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else c for i, c in enumerate(places)]
    return sorted((str(i), *reversed(nearest(p))) for i, p in kept), places


def rows_of(rng, n, dimensions, grid):
    """Vectors on a coarse grid, so that ties and equal vectors are common."""
    return [(i, [rng.randrange(-grid, grid) / 64 for _ in range(dimensions)], 0, "x", 1) for i in range(n)]


@pytest.mark.parametrize("dimensions,clusters,grid", [(2, 7, 6), (8, 12, 40), (3, 1, 5)])
def test_equals_plain_kmeans(spark, dimensions, clusters, grid):
    rng = random.Random(dimensions)
    rows = rows_of(rng, 400, dimensions, grid)
    rows += [rows[3], rows[3], (None, rows[5][1], None, None, None), (900, None, 0, "x", 1), (901, [], 0, "x", 1), (902, [0.5], 0, "x", 1)]
    rows += [(903 + i, [bad] + [0.0] * (dimensions - 1), 0, "x", 1) for i, bad in enumerate((None, math.nan, math.inf, -math.inf, 3e30))]
    rows += [(950, [9000.5] * dimensions, 0, "x", 1)]
    found, held = clustering.cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters, rounds=4, dimensions=dimensions)
    expected, places = plain(rows, clusters, 4, dimensions)
    got = found.collect()
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in got) == expected
    held = {r.cluster: r for r in held.collect()}
    assert [held[i].centroid for i in range(len(places))] == places
    assert sum(r.inertia for r in held.values()) == sum(r.distance for r in got)


def test_fewer_vectors_than_clusters_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0], 0, "x", 1), (2, [1.0, 2.0], 0, "x", 1)], SCHEMA)
    found, held = clustering.cluster_vectors(few, clusters=5, dimensions=2)
    assert {(r.vec_id, r.cluster, r.distance) for r in found.collect()} == {(1, 0, 0), (2, 0, 0)}
    assert held.count() == 2
    found, held = clustering.cluster_vectors(few.limit(0), clusters=5, dimensions=2)
    assert found.columns == ["vec_id", "cluster", "distance"] and found.count() == held.count() == 0


def test_search_measures_few_distances():
    """Once centroids settle, bounds and balls leave out most of the distances."""
    rng = np.random.default_rng(1)
    centres = rng.integers(-3000, 3000, (50, 8))
    points = (centres[rng.integers(0, 50, 4000)] + rng.integers(-40, 40, (4000, 8))).astype(np.int32)
    measured = []
    original = clustering.squared
    try:
        clustering.squared = lambda p, o: measured.append(len(p)) or original(p, o)
        centroids = clustering.Centroids(centres)
        measured.clear()
        state = np.zeros(4000, np.int64), np.ones(4000, np.int64), np.full(4000, np.inf), np.zeros(4000)
        centroids.search(points, *state)
        first = sum(measured)
        measured.clear()
        centroids.search(points, *state)
    finally:
        clustering.squared = original
    assert first < 4000 * 50
    assert sum(measured) < 4000
