"""Clusters against a plain loop in Python integers, and the search against all distances."""

import hashlib
import math

import numpy as np

from daybook.llm import centroid_clusters


def brute_force(rows, k=8, rounds=10):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((far(v, c), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for j in range(len(centroids)):
            mine = [v for (_, v), c in zip(kept, own) if c == j]
            if mine:
                centroids[j] = [sum(x) // len(mine) for x in zip(*mine)]
    last = [(i, *nearest(v)) for i, v in kept]
    inertia = [sum(d for _, d, c in last if c == j) for j in range(len(centroids))]
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    return sorted((i, c, d, inertia[c], sum(inertia), digest(centroids[c])) for i, d, c in last)


def answers(found):
    return sorted(tuple(r) for r in found.collect())


def test_small_table_with_odd_and_repeated_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.integers(-2, 3, size=64) / 2 + rng.normal(scale=0.1, size=64)).tolist()) for i in range(60)]
    rows += [(i, [0.25] * 64) for i in range(60, 100)] + [(5, [0.5] * 64), (5, [0.5] * 64)]
    rows += [(200, None), (201, []), (202, [1.0] * 63), (203, [None] * 64), (204, [float("nan")] * 64), (205, [float("-inf")] * 64)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, cluster int")
    assert answers(centroid_clusters.clustered(table)) == brute_force(rows)
    assert answers(centroid_clusters.clustered(table.where("vec_id < 3"))) == brute_force(rows[:3])
    assert centroid_clusters.clustered(table.where("vec_id = 202")).count() == 0


def test_search_finds_the_nearest_with_ties():
    rng = np.random.default_rng(4)
    for k in (1, 2, 40):
        centroids = rng.integers(-3, 4, size=(k, 3))
        points = rng.integers(-4, 5, size=(500, 3))
        distances = ((points[:, None] - centroids[None]) ** 2).sum(2)
        own, distance = centroid_clusters.nearest_centroids(points, centroids)
        assert (own == distances.argmin(1)).all() and (distance == distances.min(1)).all()
