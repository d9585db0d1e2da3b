"""Clusters against plain k-means with all distances, in Python integers."""

import hashlib
import math
import random

import numpy as np

from fareline.llm import centroids


def plain_clusters(rows, k, rounds, dimensions=4, scale=256):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    places = [v for _, v in start[:k]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), i) for i, c in enumerate(places))

    for _ in range(rounds):
        members = [[] for _ in places]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        places = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, places)]
    return [(i, nearest(v)[1], nearest(v)[0], places[nearest(v)[1]]) for i, v in kept]


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0] is None, r[0] or 0, r[1:]))


SCHEMA = "vec_id long, embedding array<float>, cluster string, key string, v string"


def test_clusters_match_a_full_comparison(spark):
    draw = random.Random(4)
    middles = [[draw.uniform(-1, 1) for _ in range(4)] for _ in range(9)]
    rows = [(i, [float(np.float32(draw.gauss(x, 0.15))) for x in middles[i % 9]]) for i in range(1500)]
    rows += [(5, rows[5][1]), (None, [0.0, 0.1, 0.0, 0.0]), (None, [0.5] * 4)] + [(2000 + i, [0.25] * 4) for i in range(300)]
    rows += [(3000, None), (3001, []), (3002, [1.0] * 3), (3003, [1.0, None, 1.0, 1.0]), (3004, [1.0, math.nan, 1.0, 1.0]),
             (3005, [math.inf, 1.0, 1.0, 1.0]), (3006, [1.0] * 5)]
    rows = [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    table = spark.createDataFrame([(i, v, "x", "x", "x") for i, v in rows], SCHEMA).repartition(3)
    for k, rounds in ((12, 5), (1, 2), (5, 0)):
        got = centroids.cluster_vectors(table, k=k, rounds=rounds, dimensions=4)
        assert ordered(got.collect()) == ordered(plain_clusters(rows, k, rounds))
    few = table.where("vec_id < 6")
    assert ordered(centroids.cluster_vectors(few, k=40, dimensions=4).collect()) == ordered(
        plain_clusters([r for r in rows if r[0] is not None and r[0] < 6], 40, 5))
    assert centroids.cluster_vectors(table.where("false"), dimensions=4).count() == 0


def test_far_components_keep_distances_in_range(spark):
    table = spark.createDataFrame([(1, [3e38, -3e38]), (2, [-3e38, 3e38]), (3, [0.0, 0.0])], "vec_id long, embedding array<float>")
    got = {r.vec_id: r.distance for r in centroids.cluster_vectors(table, k=1, dimensions=2).collect()}
    assert got == {1: 2 * centroids.LARGEST ** 2, 2: 2 * centroids.LARGEST ** 2, 3: 0}


def test_bounds_hold_for_every_point_of_a_sphere_and_are_tighter_than_the_way_gone():
    draw = np.random.default_rng(1)
    tighter = 0
    for _ in range(300):
        old = draw.normal(size=(6, 5)) * 100
        new = old + draw.normal(size=(6, 5)) * 20
        radius = draw.uniform(0, 120, 6)
        bound = centroids.planar_loosening(old, new, radius)
        way = np.linalg.norm(new - old, axis=1)
        for i in range(6):
            points = draw.normal(size=(400, 5))
            points = old[i] + points / np.linalg.norm(points, axis=1)[:, None] * radius[i]
            closer = [np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1)
                      for j in range(6) if j != i]
            assert np.max(closer) <= bound[i] + 1e-9
            tighter += bound[i] < 0.95 * np.delete(way, i).max()
    assert tighter > 300
