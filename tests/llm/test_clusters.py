"""Clustering over short forms of the vectors, against plain distances."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linesmith.llm import clusters


def plain(vectors: np.ndarray, centroids: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    for left in range(rounds, -1, -1):
        distances = ((vectors[:, None, :] - centroids) ** 2).sum(2)
        own = distances.argmin(1)
        if left:
            centroids = np.array([vectors[own == k].sum(0) // (own == k).sum() if (own == k).any() else c for k, c in enumerate(centroids)])
    return own, distances.min(1)


@pytest.mark.parametrize("part_vectors", [clusters.PART_VECTORS, 50])
def test_clusters_equal_plain_distances(spark, monkeypatch, part_vectors):
    monkeypatch.setattr(clusters, "PART_VECTORS", part_vectors)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-60, 60, (700, 6))
    vectors[300:500] = vectors[3]
    vectors[500:600] //= 30  # many ties
    centroids = np.concatenate([vectors[:5], vectors[3:4], [[10_000] * 6]])  # one twice, one without vectors
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<int>").repartition(3)
    found, _ = clusters.cluster_vectors(rows, centroids)
    own, distance = plain(vectors, centroids, clusters.ROUNDS)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == {i: (own[i], distance[i]) for i in range(700)}


def test_few_vectors_are_read_where_clusters_lie_apart():
    rng = np.random.default_rng(6)
    centroids = rng.integers(-900, 900, (8, 32))
    vectors = (centroids[rng.integers(0, 8, 5000)] + rng.integers(-20, 20, (5000, 32))).astype(np.int32)
    own, read = clusters.nearest(*clusters.cells(vectors), vectors, centroids)
    assert read < 500 and (own == plain(vectors.astype(np.int64), centroids, 0)[0]).all()


def test_odd_vectors_take_no_part(spark):
    odd = [None, [], [1.0] * 3, [float("nan"), 1.0], [None, 1.0], [float("inf"), 0.0], [-1e300, 0.0], [0.5, -0.01]]
    rows = spark.createDataFrame(list(enumerate(odd)), "vec_id long, embedding array<double>")
    found = rows.select("vec_id", clusters.whole_vectors(F.col("embedding"), 2, 64).alias("vector")).where("vector is not null")
    assert [(r.vec_id, r.vector) for r in found.collect()] == [(7, [32, -1])]
