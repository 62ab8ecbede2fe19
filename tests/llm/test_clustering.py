"""Centroid clusters of made-up vectors, against comparing every vector with every centroid."""

import itertools

import numpy as np
import pytest

from tidemark.llm import clustering


@pytest.mark.parametrize("axes, bits", [(1, 3), (2, 3), (3, 2), (5, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_the_grid(axes, bits):
    cells = np.array(list(itertools.product(range(2 ** bits), repeat=axes)))
    keys = [row.tobytes() for row in clustering.hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    ordered = cells[np.argsort(np.array(keys, dtype=object))]
    assert (np.abs(np.diff(ordered, axis=0)).sum(1) == 1).all()


def brute(vectors, centroids, rounds):
    for n in range(rounds + 1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(2)
        clusters = distances.argmin(1)
        if n < rounds:
            centroids = np.array([vectors[clusters == c].sum(0) // max((clusters == c).sum(), 1) if (clusters == c).any() else centroid
                                  for c, centroid in enumerate(centroids)])
    return clusters, distances.min(1), centroids


@pytest.mark.parametrize("spread", [3, 300, 10 ** 6])
def test_clusters_are_those_of_plain_comparison(spark, monkeypatch, spread):
    monkeypatch.setattr(clustering, "BLOCK", 16)
    rng = np.random.default_rng(spread)
    middles = rng.integers(-10 ** 5, 10 ** 5, (6, 5))
    vectors = middles[rng.integers(0, 6, 400)] + rng.integers(-spread, spread + 1, (400, 5))
    vectors[300:] = vectors[0]
    start = np.vstack([vectors[:5], vectors[:1], [[10 ** 7] * 5]])  # a repeated centroid and one without vectors
    odd = [(900, None), (901, [1, 2]), (902, [1, 2, None, 4, 5]), (903, [2 ** 31 - 1] * 5), (None, [1] * 5), (904, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in [*enumerate(vectors.tolist()), *odd]], "id long, vector array<int>, place string")
    assigned, centroids = clustering.centroid_clusters(table, start.tolist(), 4)
    clusters, distances, expected = brute(vectors, start, 4)
    assert (centroids == expected).all()
    assert sorted(map(tuple, assigned.collect())) == list(zip(range(400), clusters, distances))


def test_far_centroids_are_skipped_without_changing_the_result():
    rng = np.random.default_rng(1)
    centroids = rng.integers(0, 1000, (50, 3))
    for _ in range(50):
        block = rng.integers(0, 1000, 3) + rng.integers(0, 40, (30, 3))
        found, distance = clustering.nearest_centroids(block, block.min(0), block.max(0), centroids)
        every = ((block[:, None] - centroids) ** 2).sum(2)
        assert (found == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_job_over_a_folder(spark, tmp_path):
    rows = [(i, [i / 7, -i / 3]) for i in range(20)] + [(50, [float("nan"), 1.0]), (51, None), (52, [1e300, 0.0]), (None, [0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = clustering.embedding_clusters(spark, str(tmp_path), dimensions=2, clusters=3).collect()
    assert sorted(r.vec_id for r in found) == list(range(20))
    assert sum(r.distance for r in found) == found[0].inertia
    assert clustering.embedding_clusters(spark, str(tmp_path), dimensions=5).collect() == []
