"""Exact k-means over integer vectors, with most distances ruled out by Ptolemy's inequality.

For four points x, c, p and q, Ptolemy's inequality gives
d(x, c) * d(p, q) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)|. With fixed
pivots p and q, whose distances to every vector are measured once and stored,
each round gets a lower bound on the distance of a vector to every centroid
from the centroids' own few pivot distances. Only centroids whose bound isn't
above the best distance found so far are measured, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from churnmart.llm.frames import read_table
from churnmart.session import materialize

#: Pivots. Each forms a pair with the next one, which costs less than measuring all centroids would.
PIVOTS = 12
#: Vectors that are compared with all centroids at once.
BLOCK = 4096
#: Far more than the rounding errors of a bound, which takes about ten operations in double precision.
SLACK = 2.0 ** -44
#: Whole components stay below this, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of rows of whole numbers, without rounding."""
    gap = a - b
    return np.einsum("...d,...d->...", gap, gap)


def pivot_distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance of each row to each pivot."""
    return np.sqrt(np.stack([squared(x, p) for p in pivots], axis=1).astype(float)) if len(pivots) else np.empty((len(x), 0))


def choose_pivots(points: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, float]]]:
    """Up to PIVOTS different points, and pairs of them (p, q, distance) in a ring."""
    pivots = np.unique(points, axis=0)[:PIVOTS] if len(points) else points
    ring = [(p, (p + 1) % len(pivots)) for p in range(len(pivots) if len(pivots) > 2 else len(pivots) - 1)]
    return pivots, [(p, q, float(np.sqrt(float(squared(pivots[p], pivots[q]))))) for p, q in ring]


def ptolemaic_bounds(far: np.ndarray, centre_far: np.ndarray, pairs: list[tuple[int, int, float]]) -> np.ndarray:
    """Lower bounds on the squared distance of each row to each centroid, rounded down."""
    bound = np.zeros((len(far), len(centre_far)))
    for p, q, apart in pairs:
        one, two = far[:, p, None] * centre_far[:, q], far[:, q, None] * centre_far[:, p]
        np.maximum(bound, (np.abs(one - two) - SLACK * (one + two)) / apart, out=bound)
    return bound * bound * (1 - SLACK)


def nearest_centroids(x: np.ndarray, far: np.ndarray, centroids: np.ndarray, centre_far: np.ndarray,
                      pairs: list[tuple[int, int, float]]) -> tuple[np.ndarray, np.ndarray, int]:
    """Each row's nearest centroid (ties: the smaller number), its squared distance, and how many were measured."""
    bound = ptolemaic_bounds(far, centre_far, pairs)
    cluster = bound.argmin(axis=1)
    best, measured = squared(x, centroids[cluster]), len(x)
    for c in range(len(centroids)):
        rows = np.flatnonzero((bound[:, c] <= best) & (cluster != c))
        d = squared(x[rows], centroids[c])
        closer = (d < best[rows]) | (d == best[rows]) & (c < cluster[rows])
        best[rows[closer]], cluster[rows[closer]] = d[closer], c
        measured += len(rows)
    return cluster, best, measured


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), width)


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """vec_id and ``whole``, the vector times ``scale`` rounded down, of all vectors that can be clustered."""
    limit = LARGEST / scale
    usable = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < limit))
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("int"))
    return vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", whole.alias("whole"))


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256,
                    seed: int = 2) -> tuple[DataFrame, DataFrame]:
    """k-means over ``vectors`` (vec_id, embedding) in whole numbers, so that the result never depends on partitions.

    Components are multiplied by ``scale`` and rounded down. The first
    centroids are the vectors with the smallest SHA-256 of "seed:vec_id".
    Every round assigns each vector to its nearest centroid and then moves
    each centroid to the mean of its vectors, rounded down; one without
    vectors stays. A last assignment follows.

    Returns the vectors (vec_id, cluster, distance: squared) and the clusters
    (cluster, centroid, size, inertia: the sum of its distances). Left out are
    vectors that are null, of another length, or hold a null, a number that is
    not finite, or one whose squared distances would not fit 64 bits.
    Repeated rows count as often as they occur; rows without an id are
    clustered but never start a cluster. With fewer vectors than ``clusters``
    there are as many clusters as vectors, and none for an empty table.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.where("vec_id is not null").orderBy(order, "whole").limit(clusters).collect()
    centroids = np.array([row["whole"] for row in first], np.int64).reshape(len(first), dimensions)
    pivots, pairs = choose_pivots(centroids)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = pivot_distances(_matrix(batch.column(1), dimensions, np.int64), pivots)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(far) + 1) * len(pivots), pa.int32()), pa.array(far.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "whole", "far"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    points = materialize(whole.mapInArrow(measured, f"vec_id {kind}, whole array<int>, far array<double>"), "points")

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
        centre_far = pivot_distances(centroids, pivots)
        for batch in batches:
            for i in range(0, batch.num_rows if len(centroids) else 0, BLOCK):
                part = batch.slice(i, BLOCK)
                x, far = _matrix(part.column(1), dimensions, np.int64), _matrix(part.column(2), len(pivots), float)
                yield part.column(0), x, *nearest_centroids(x, far, centroids, centre_far, pairs)[:2]

    def sums_of(centroids: np.ndarray) -> DataFrame:
        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            size, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
            for _, x, cluster, _ in assigned(batches, centroids):
                size += np.bincount(cluster, minlength=len(centroids))
                for c in np.unique(cluster):
                    total[c] += x[cluster == c].sum(axis=0)
            yield pa.record_batch([pa.array(np.arange(len(centroids))), pa.array(size), pa.array(list(total), pa.list_(pa.int64()))],
                                  ["cluster", "size", "total"])

        return points.mapInArrow(summed, "cluster long, size long, total array<long>").groupBy("cluster").agg(
            F.sum("size").alias("size"), F.array(*[F.sum(F.col("total")[i]) for i in range(dimensions)]).alias("total"))

    for _ in range(rounds if len(centroids) else 0):
        for row in sums_of(centroids).where("size > 0").collect():  # one row a cluster
            centroids[row["cluster"]] = [total // row["size"] for total in row["total"]]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in assigned(batches, centroids):
            yield pa.record_batch([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = materialize(points.mapInArrow(placed, f"vec_id {kind}, cluster int, distance long"), "clusters")
    sizes = {row["cluster"]: row for row in found.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum("distance").alias("inertia")).collect()}  # one row a cluster
    table = [(c, centre, sizes[c]["size"] if c in sizes else 0, sizes[c]["inertia"] if c in sizes else 0)
             for c, centre in enumerate(centroids.tolist())]
    return found, spark.createDataFrame(table, "cluster int, centroid array<int>, size long, inertia long")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each row of ``embeddings``, with its distance, the clusters' inertia and a digest of the centroid."""
    found, clusters = cluster_vectors(read_table(spark, folder, "embeddings"))
    total = clusters.agg(F.coalesce(F.sum("inertia"), F.lit(0))).first()[0]
    named = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), F.lit(total).cast("long").alias("inertia"),
                            F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))
    return found.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
