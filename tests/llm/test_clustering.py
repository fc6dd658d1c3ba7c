"""Exact k-means against a version that measures every distance."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from churnmart.llm.clustering import choose_pivots, cluster_vectors, nearest_centroids, pivot_distances


def plain_clusters(rows, clusters, rounds, dimensions, scale):
    rows = [(i, v) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)]
    x = np.floor(np.array([v for _, v in rows], float) * scale).astype(int)
    order = sorted((i for i in range(len(rows)) if rows[i][0] is not None),
                   key=lambda i: (hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest(), x[i].tolist()))
    centres = x[order[:clusters]].copy()
    for step in range(rounds + 1):
        d = ((x[:, None] - centres) ** 2).sum(axis=2)
        best = d.argmin(axis=1)
        for c in np.unique(best) if step < rounds else ():
            centres[c] = x[best == c].sum(axis=0) // (best == c).sum()
    return [(rows[i][0], int(best[i]), int(d[i, best[i]])) for i in range(len(rows))], centres.tolist()


def test_clusters_equal_those_of_all_distances(spark):
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((6, 4))
    rows = [(i, (centres[i % 6] + draw.standard_normal(4) / 5).tolist()) for i in range(300)]
    rows += [(i, [0.5, -0.5, 0.25, 0.0]) for i in range(300, 400)] + [rows[0], rows[0], (None, [1.0, 1.0, 1.0, 1.0])]
    rows += [(900, None), (901, []), (902, [1.0]), (903, [1.0, None, 1.0, 1.0]), (904, [float("nan")] * 4), (905, [float("inf"), 0.0, 0.0, 0.0])]
    vectors = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, cluster int")
    found, clusters = cluster_vectors(vectors, clusters=9, rounds=4, dimensions=4, scale=64)
    want, want_centres = plain_clusters(rows, 9, 4, 4, 64)
    key = lambda row: (row[0] is None, row)
    assert sorted((tuple(row) for row in found.collect()), key=key) == sorted(want, key=key)
    table = clusters.orderBy("cluster").collect()
    assert [row["centroid"] for row in table] == want_centres
    assert sum(row["size"] for row in table) == len(want) and sum(row["inertia"] for row in table) == sum(row[2] for row in want)
    few, names = cluster_vectors(vectors.where(F.col("vec_id") < 3), clusters=9, rounds=2, dimensions=4)
    assert few.count() >= 3 and names.count() >= 3
    none, names = cluster_vectors(vectors.limit(0))
    assert (none.count(), names.count()) == (0, 0)


def test_bounds_spare_most_distances_of_separate_clusters():
    draw = np.random.default_rng(6)
    centres = draw.integers(-200, 200, (40, 64))
    x = centres[draw.integers(0, 40, 5000)] + draw.integers(-9, 10, (5000, 64))
    pivots, pairs = choose_pivots(x[:40])
    cluster, distance, measured = nearest_centroids(x, pivot_distances(x, pivots), centres, pivot_distances(centres, pivots), pairs)
    d = ((x[:, None] - centres) ** 2).sum(axis=2)
    assert (cluster == d.argmin(axis=1)).all() and (distance == d.min(axis=1)).all()
    assert measured < d.size / 2
