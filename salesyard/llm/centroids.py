"""Exact centroid clustering of embeddings, with most distances ruled out by means and deviations.

Components are turned into integers, so sums and squared distances are exact and don't depend on
how the vectors are spread over tasks.  The squared distance of two vectors is at least their
number of components times the squares of the differences of their means and of their standard
deviations.  Centroids are sorted by mean; each vector looks at them outward from its own mean,
leaves out those whose bound exceeds the best distance so far, and stops where means alone rule
out all that follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import stored

SCALE = 256
# Scaled components beyond this would overflow a squared distance of a few thousand components.
LARGEST = 1 << 25


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid of each vector, the smaller one between equals, and the squared distance."""
    size = vectors.shape[1]
    sums, spreads = _sum_and_spread(vectors)
    centre_sums, centre_spreads = _sum_and_spread(centroids)
    order = np.argsort(centre_sums, kind="stable")
    sorted_sums, sorted_spreads = centre_sums[order], centre_spreads[order]
    # The next centroids to look at, below and above the vector's mean.
    above = np.searchsorted(sorted_sums, sums)
    below = above - 1
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    found = np.zeros(len(vectors), np.int64)
    # Means far outside stand for the ends of the list.
    padded = np.concatenate([[-np.inf], sorted_sums, [np.inf]])
    open_ = np.arange(len(vectors))
    while len(open_):
        down, up = sums[open_] - padded[below[open_] + 1], padded[above[open_] + 1] - sums[open_]
        lower = down <= up
        gap = np.where(lower, down, up)
        going = gap * gap <= best[open_] * (size * _SAFE)
        open_, lower, gap = open_[going], lower[going], gap[going]
        at = np.where(lower, below[open_], above[open_])
        below[open_] -= lower
        above[open_] += ~lower
        close = gap * gap + (spreads[open_] - sorted_spreads[at]) ** 2 <= best[open_] * (size * _SAFE)
        rows, numbers = open_[close], order[at[close]]
        distances = ((vectors[rows] - centroids[numbers]) ** 2).sum(axis=1)
        better = (distances < best[rows]) | ((distances == best[rows]) & (numbers < found[rows]))
        best[rows[better]], found[rows[better]] = distances[better], numbers[better]
    return found, best


# Bounds are rounded, so they rule out a centroid only if they exceed the best distance by this much.
_SAFE = 1 + 1e-6


def _sum_and_spread(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the sum of its components, and its standard deviation on the scale of that sum."""
    sums = vectors.sum(axis=1)
    return sums, vectors.std(axis=1) * vectors.shape[1]


def cluster(vectors: DataFrame, clusters: int, rounds: int, seed: int, size: int, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """Assign each vector of ``size`` components to the nearest of ``clusters`` centroids.

    Components count as ``floor(256 * x)``.  The first centroids are the vectors whose keys have
    the smallest SHA-256 digests together with ``seed``; in each round every centroid moves to the
    mean of its vectors, rounded down, and one without vectors stays.  Returns ``key``, ``cluster``,
    ``distance`` (squared), ``centroid`` (its final components), and the sums of all distances in
    the cluster (``cluster_inertia``) and in the table (``inertia``).

    Vectors that are null, have another size or a component that is null or not finite are left
    out.  Rows without a key are clustered but start no centroid unless all lack one; of equal keys,
    the vector that sorts first comes first.  With fewer vectors than ``clusters`` there are fewer centroids, and
    none from an empty table.  A component beyond 131,072 raises an error, since its squared
    distances aren't sure to fit a 64-bit integer.
    """
    scaled = stored(_scaled_vectors(vectors, size, key, vector), "vectors")
    first = (scaled.where(F.col(key).isNotNull())
             .orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256), "point").limit(clusters).collect())
    if not first:
        first = scaled.orderBy("point").limit(clusters).collect()
    centroids = np.array([r["point"] for r in first], np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(scaled, centroids)
    key_type = scaled.schema[key].dataType.simpleString()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, distance = nearest(_matrix(batch.column(1), size), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int32()), pa.array(distance)],
                                             [key, "cluster", "distance"])

    found = stored(scaled.mapInArrow(assign, f"`{key}` {key_type}, cluster int, distance bigint"), "clusters")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    total = sum(r["cluster_inertia"] for r in sums)
    # One row per centroid.
    about = [(r["cluster"], centroids[r["cluster"]].tolist(), r["cluster_inertia"], total) for r in sums]
    described = scaled.sparkSession.createDataFrame(
        about, "cluster int, centroid array<bigint>, cluster_inertia bigint, inertia bigint")
    return found.join(F.broadcast(described), "cluster").select(
        key, "cluster", "distance", "centroid", "cluster_inertia", "inertia")


def centroid_digest(centroid: str = "centroid") -> Column:
    """SHA-256 of a centroid's components, joined by commas."""
    return F.sha2(F.array_join(F.col(centroid).cast("array<string>"), ","), 256)


def _scaled_vectors(vectors: DataFrame, size: int, key: str, vector: str) -> DataFrame:
    values = F.col("values")
    usable = (F.size(values) == size) & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    point = F.transform(values, lambda x: F.when(F.abs(x) <= LARGEST / SCALE, F.floor(x * SCALE)).otherwise(
        F.raise_error(F.concat(F.lit("vector component too large: "), x.cast("string"))).cast("bigint")))
    return (vectors.select(F.col(f"`{key}`"), F.col(f"`{vector}`").cast("array<double>").alias("values"))
            .where(F.coalesce(usable, F.lit(False))).select(key, point.alias("point")))


def _matrix(points: pa.Array, size: int) -> np.ndarray:
    return points.flatten().to_numpy().reshape(-1, size)


def _moved(scaled: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's next place.  Tasks send one sum per centroid and component."""
    count, size = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((count, size), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            points = _matrix(batch.column(0), size)
            found, _ = nearest(points, centroids)
            np.add.at(sums, found, points)
            counts += np.bincount(found, minlength=count)
        used = np.repeat(counts > 0, size)
        yield pa.RecordBatch.from_pydict({
            "cluster": np.repeat(np.arange(count), size)[used], "at": np.tile(np.arange(size), count)[used],
            "total": sums.ravel()[used], "vectors": np.repeat(counts, size)[used]})

    fields = "cluster bigint, at bigint, total bigint, vectors bigint"
    sums = (scaled.select("point").mapInArrow(add, fields).groupBy("cluster", "at")
            .agg(F.sum("total").alias("total"), F.sum("vectors").alias("vectors")).toPandas())
    moved = centroids.copy()
    moved[sums["cluster"], sums["at"]] = sums["total"] // sums["vectors"]
    return moved
