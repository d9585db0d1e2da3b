"""K-means over integer vectors with bounds that spare most distance computations.

Every vector keeps an upper bound of the distance to its centroid and a lower
bound of the distance to all others.  When centroids move, the lower bound is
loosened.  The members of a cluster lie in a sphere, and in the plane through its
centre and a moved centroid one sees how much closer that centroid can come to
any point of the sphere: mostly less than the way it went.  Vectors whose bounds
overlap are ambiguous and are compared with all centroids, in exact integers, so
the clusters are those of a full comparison.

A round is one pass over the stored vectors without a shuffle, and one aggregate
with a row per cluster and task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import stored

# Components beyond this are taken as it, so that squared distances fit 64 bits.
LARGEST = 1 << 26
# Below this, double-precision arithmetic on the components is exact.
_EXACT_DOUBLE = 1 << 21
_STATE = "cluster int, upper double, lower double"


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int, vector: str, key: str) -> DataFrame:
    """(key, v): the vectors of the right length whose components are all finite, as floor(scale * x)."""
    def whole(x: Column) -> Column:
        return F.floor(F.least(F.greatest(x.cast("double") * scale, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))).cast("int")

    def broken(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return vectors.where((F.size(vector) == dimensions) & ~F.exists(vector, broken)).select(
        F.col(key).alias("key"), F.transform(vector, whole).alias("v"))


def first_centroids(vectors: DataFrame, k: int, seed: int, dimensions: int) -> np.ndarray:
    """The vectors whose keys have the smallest digests, in order of the digest."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    rows = vectors.orderBy(F.sha2(name, 256), "v").limit(k).collect()
    return np.array([r.v for r in rows], np.int64).reshape(-1, dimensions)


def squared_distances(v: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to all centroids."""
    largest = max(np.abs(v).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if largest < _EXACT_DOUBLE else np.int64
    v, c = v.astype(kind), centroids.astype(kind)
    return ((v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def planar_loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much closer another centroid may have come to any member of each cluster.

    A point x comes closer by 2 t d / (|x - p| + |x - q|) when a centroid goes the
    way d from p to q, where t is the part of x - m along that way and m its middle.
    That is at most d times the cosine between the two, and seen from m the whole
    sphere lies within an angle around its centre.
    """
    way = (new - old).astype(np.float64)
    length = np.sqrt((way * way).sum(axis=1))
    middle = (old + new) / 2
    apart = np.sqrt(np.maximum(((old[:, None, :] - middle) ** 2).sum(axis=2), 1e-100))
    along = ((old[:, None, :] - middle) * way).sum(axis=2) / (apart * np.maximum(length, 1e-100))
    width = np.arcsin(np.minimum(radius[:, None] / apart, 1.0))
    angle = np.where(radius[:, None] >= apart, 0, np.arccos(np.clip(along, -1, 1)) - width)
    closer = length * np.cos(np.clip(angle, 0, np.pi / 2))
    np.fill_diagonal(closer, 0)
    return closer.max(axis=1, initial=0)


def _half_gaps(centroids: np.ndarray) -> np.ndarray:
    """Half the distance of each centroid to the nearest other one."""
    gaps = np.sqrt(squared_distances(centroids, centroids).astype(np.float64))
    np.fill_diagonal(gaps, np.inf)
    return gaps.min(axis=1, initial=np.inf) / 2


def reassign(v: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray,
             centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """New (cluster, upper, lower); only vectors with overlapping bounds are compared with all centroids."""
    cluster, upper, lower = cluster.copy(), upper.copy(), lower.copy()
    half = _half_gaps(centroids)

    def ambiguous(rows: np.ndarray) -> np.ndarray:
        # A little wider than the bounds, for rounding.
        clear = np.maximum(lower[rows], half[cluster[rows]])
        return rows[~(upper[rows] * (1 + 1e-9) + 1e-6 < clear)]

    rows = ambiguous(np.arange(len(v)))
    own = (v[rows].astype(np.int64) - centroids[cluster[rows]]).astype(np.float64)
    upper[rows] = np.sqrt((own * own).sum(axis=1))
    rows = ambiguous(rows)
    if len(rows):
        distances = squared_distances(v[rows], centroids)
        cluster[rows] = nearest = distances.argmin(axis=1)
        distances = distances.astype(np.float64)
        upper[rows] = np.sqrt(distances[np.arange(len(rows)), nearest])
        distances[np.arange(len(rows)), nearest] = np.inf
        lower[rows] = np.sqrt(distances.min(axis=1))
    return cluster, upper, lower


def _pass(state: DataFrame, centroids: np.ndarray, drift: np.ndarray, loosening: np.ndarray) -> DataFrame:
    """Assign all vectors after the centroids moved."""
    dimensions = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch.column("v").flatten().to_numpy().reshape(-1, dimensions)
            cluster, upper, lower = (batch.column(c).to_numpy() for c in ("cluster", "upper", "lower"))
            found = reassign(v, cluster, upper + drift[cluster], lower - loosening[cluster], centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("v"), pa.array(found[0], pa.int32()), *map(pa.array, found[1:])],
                ["key", "v", "cluster", "upper", "lower"])

    return state.mapInArrow(assign, state.schema)


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, dimensions: int = 64,
                    scale: int = 256, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """(``key``, cluster, distance, centroid) of each vector, with squared distances in scaled integers.

    The first centroids are vectors drawn by a digest of their keys.  Each round
    assigns every vector to the nearest centroid (ties: the smaller number) and
    moves the centroids to the mean of their vectors, rounded down; empty ones
    stay.  Vectors of another length, or with null or non-finite components, are
    left out.  Repeated rows count each.
    """
    kind = vectors.schema[key].dataType.simpleString()
    ready = stored(integer_vectors(vectors, dimensions, scale, vector, key), "integer-vectors")
    centroids = first_centroids(ready, k, seed, dimensions)
    n = len(centroids)
    # No bound is known yet, so the first round compares every vector.
    state = ready.select("key", "v", F.lit(0).alias("cluster"), F.lit(float("inf")).alias("upper"),
                         F.lit(0.0).alias("lower"))
    drift, loosening = np.zeros(n), np.zeros(n)
    for _ in range(rounds):
        state = stored(_pass(state, centroids, drift, loosening), "clustered-vectors")
        sums = state.groupBy("cluster").agg(
            F.count("*").alias("n"), F.max("upper").alias("radius"),
            F.array(*(F.sum(F.col("v")[i]) for i in range(dimensions))).alias("sum")).collect()
        moved, radius = centroids.copy(), np.zeros(n)
        for row in sums:
            moved[row.cluster] = [x // row.n for x in row.sum]
            radius[row.cluster] = row.radius
        drift = np.sqrt(((moved - centroids).astype(np.float64) ** 2).sum(axis=1))
        loosening = planar_loosening(centroids, moved, radius)
        centroids = moved

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            away = batch.column("v").flatten().to_numpy().reshape(-1, dimensions).astype(np.int64) - centroids[cluster]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("cluster"), pa.array((away * away).sum(axis=1))],
                [key, "cluster", "distance"])

    final = _pass(state, centroids, drift, loosening).mapInArrow(measure, f"`{key}` {kind}, cluster int, distance long")
    places = vectors.sparkSession.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>")
    return final.join(F.broadcast(places), "cluster").select(key, "cluster", "distance", "centroid")
