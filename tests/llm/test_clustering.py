import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fretscope.llm import vantage_tree
from fretscope.llm.clustering import cluster_vectors
from fretscope.llm.vantage_tree import VantagePointTree, squared_distances
from tests.llm.corpus import frame, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def reference_nearest_centroid(
    vector: list[int], centroids: list[list[int]]
) -> tuple[int, int]:
    distance, cluster_id = min(
        (sum((a - b) ** 2 for a, b in zip(vector, centroid)), i)
        for i, centroid in enumerate(centroids)
    )
    return cluster_id, distance


def reference_clustering(
    rows: list[tuple], n_clusters: int, n_iterations: int = 3
) -> tuple[Counter, list]:
    vectors = [
        (vec_id, [math.floor(64 * x) for x in embedding]) for vec_id, embedding in rows
    ]
    sorted_by_hash = sorted(
        ("z" if i is None else sha256(f"1:{i}".encode()).hexdigest(), vector)
        for i, vector in vectors
    )
    centroids = [vector for _, vector in sorted_by_hash[:n_clusters]]
    for _ in range(n_iterations):
        labels = [
            reference_nearest_centroid(vector, centroids)[0] for _, vector in vectors
        ]
        for cluster_id in set(labels):
            members = [
                vector
                for (_, vector), label in zip(vectors, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(components) // len(members) for components in zip(*members)
            ]
    return (
        Counter(
            (vec_id, *reference_nearest_centroid(vector, centroids))
            for vec_id, vector in vectors
        ),
        centroids,
    )


def assert_matches_reference(clustering, rows: list[tuple], n_clusters: int) -> None:
    assignments, centroids = reference_clustering(rows, n_clusters)
    assert Counter(map(tuple, clustering.assignments.collect())) == assignments
    cluster_distances = [
        [d for _, label, d in assignments.elements() if label == cluster_id]
        for cluster_id in range(len(centroids))
    ]
    expected = [
        (i, centroid, len(distances), sum(distances))
        for i, (centroid, distances) in enumerate(zip(centroids, cluster_distances))
    ]
    assert clustering.clusters.sort("cluster").collect() == expected


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.integers(1, 3),
    st.integers(1, 40),
    st.integers(1, 6),
    st.sampled_from([1, 7, 123_456_789]),
    st.integers(0),
)
def test_tree_search_matches_brute_force_on_grids_with_ties(
    dimensions, n_centroids, leaf_size, step, seed
):
    rng = np.random.default_rng(seed)
    centroids = 2 * step * rng.integers(-3, 4, (n_centroids, dimensions), np.int32)
    vectors = (
        step * rng.integers(-7, 8, (60, dimensions), np.int32)
        + (np.arange(60) % 6 == 0)[:, None]
    )
    actual = zip(
        *(
            column.tolist()
            for column in VantagePointTree(centroids, leaf_size).nearest(vectors)
        )
    )
    assert list(actual) == [
        reference_nearest_centroid(vector, centroids.tolist())
        for vector in vectors.tolist()
    ]


def test_tree_search_prunes_most_distance_computations(monkeypatch):
    rng = np.random.default_rng(1)
    centroids, vectors = (rng.integers(-1000, 1000, (n, 4)) for n in (4096, 2000))
    tree = VantagePointTree(centroids, 4)
    distance_counts = []

    def squared_distances_spy(vectors, others):
        distance_counts.append(others[..., 0].size)
        return squared_distances(vectors, others)

    monkeypatch.setattr(vantage_tree, "squared_distances", squared_distances_spy)
    assert tree.nearest(vectors)[0].tolist() == [
        squared_distances(centroids, vector).argmin() for vector in vectors
    ]
    assert sum(distance_counts) < 0.02 * len(centroids) * len(vectors)


@pytest.mark.parametrize(("n_partitions", "leaf_size"), [(1, 2), (7, 5)])
def test_matches_reference_k_means_on_skewed_input(spark, n_partitions, leaf_size):
    points = np.random.default_rng(2).normal(0, 0.05, (300, 3)).tolist()
    rows = list(enumerate(points + [[-0.02, 0.0, 0.03]] * 200))
    clustering = cluster_vectors(
        frame(spark, rows, EMBEDDINGS_SCHEMA).repartition(n_partitions),
        20,
        3,
        leaf_size=leaf_size,
    )
    assert_matches_reference(clustering, rows, 20)


def test_edge_case_rows(spark):
    valid_rows = [(1, [0.5, -0.5])] * 3 + [
        (1, [0.25, 0.0]),
        (None, [-0.001, 1.0]),
        (2, [2e7, 0.0]),
        (3, [-2e7, 1.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e300, 0.0],
    ]
    df = frame(
        spark,
        valid_rows + list(enumerate(invalid_embeddings, start=10)),
        EMBEDDINGS_SCHEMA,
    )
    for n_clusters in (1, 50):
        clustering = cluster_vectors(
            with_conflicting_columns(df, "vector", "cluster", "distance", "draw"),
            n_clusters,
            2,
        )
        assert_matches_reference(clustering, valid_rows, n_clusters)
    assert sorted(row.vec_id for row in clustering.left_out.collect()) == list(
        range(10, 18)
    )


def test_empty_input_yields_no_clusters_and_too_many_centroids_raises(spark):
    clustering = cluster_vectors(frame(spark, [], EMBEDDINGS_SCHEMA), 4, 2)
    assert clustering.assignments.isEmpty() and clustering.clusters.isEmpty()
    with pytest.raises(ValueError, match="components in all"):
        cluster_vectors(frame(spark, [], EMBEDDINGS_SCHEMA), 100_000, 1024)
