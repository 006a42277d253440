"""Centroid clustering against comparing every vector with every centroid.  All vectors are made up for the test."""

import hashlib
import math
import random

import numpy as np
import pytest

from salesyard.llm import centroids


def plain_clusters(rows, clusters, rounds, seed, size):
    """key -> (cluster, squared distance, components of the centroid)"""
    kept = [(k, [math.floor(256 * x) for x in v]) for k, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    places = [v for _, v in start[:clusters]]

    def find(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(places))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(find(v)[1], []).append(v)
        places = [[sum(x) // len(x) for x in zip(*groups[i])] if i in groups else c for i, c in enumerate(places)]
    return {k: (find(v)[1], find(v)[0], places[find(v)[1]]) for k, v in kept}


@pytest.mark.parametrize("clusters, rounds", [(7, 3), (40, 5), (1, 1), (5, 0)])
def test_clusters_equal_comparing_everything(spark, clusters, rounds):
    pick = random.Random(4)
    rows = [(i, [pick.gauss(i % 5, 0.4) / 9 for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, rows[3][1]) for i in range(200)] + [(500, [0.0] * 8), (501, [0.01] * 8), (502, [-0.001] * 8)]
    odd = [(600, None), (601, []), (602, [1.0] * 7), (603, [None] + [1.0] * 7), (604, [math.nan] * 8), (605, [math.inf] * 8)]
    table = spark.createDataFrame([(k, v, "x") for k, v in rows + odd], "vec_id int, embedding array<double>, cluster string")
    found = centroids.cluster(table.repartition(4), clusters, rounds, 2, 8).collect()
    expected = plain_clusters(rows + odd, clusters, rounds, 2, 8)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid"]) for r in found} == expected
    assert {r["inertia"] for r in found} == {sum(d for _, d, _ in expected.values())}
    for r in found:
        assert r["cluster_inertia"] == sum(d for c, d, _ in expected.values() if c == r["cluster"])


def test_search_skips_distances_but_finds_the_nearest():
    pick = np.random.default_rng(1)
    places = pick.integers(-200, 200, (50, 64)) + pick.integers(-300, 300, (50, 1))
    vectors = places[pick.integers(0, 50, 2000)] + pick.integers(-20, 20, (2000, 64))
    distances = ((vectors[:, None] - places) ** 2).sum(axis=2)
    found, best = centroids.nearest(vectors, places)
    assert (found == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_equal_centroids_take_the_smaller_number():
    places = np.array([[5, 5], [1, 1], [1, 1], [3, -1]])
    found, best = centroids.nearest(np.array([[1, 1], [2, 2], [1, 0]]), places)
    assert found.tolist() == [1, 1, 1] and best.tolist() == [0, 2, 1]


def test_small_tables_and_missing_keys(spark):
    schema = "vec_id int, embedding array<float>"
    assert centroids.cluster(spark.createDataFrame([], schema), 3, 2, 2, 2).collect() == []
    rows = spark.createDataFrame([(None, [1.0, 1.0]), (7, [1.0, 1.0]), (7, [0.0, 0.0])], schema)
    assert sorted(r["distance"] for r in centroids.cluster(rows, 3, 2, 2, 2).collect()) == [0, 0, 0]
    with pytest.raises(Exception, match="too large"):
        centroids.cluster(spark.createDataFrame([(1, [1e30, 0.0])], schema), 3, 2, 2, 2).collect()
