import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from pricelens.llm.clustering import KMeansSettings, cluster_vectors
from pricelens.llm.orchard import OrchardIndex
from pricelens.llm.search import quantise_vector
from tests.builders import collect_multiset, collect_by_key
from tests.llm.corpus import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def nearest(point, centroids):
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, centroid)), cluster_id)
        for cluster_id, centroid in enumerate(centroids)
    )


def reference_clustering(rows, settings):
    def to_long_or_none(value):
        return value if value < 2**63 else None

    hashed_points = sorted(
        (hashlib.sha256(f"{settings.seed}:{i}".encode()).hexdigest(), point)
        for i, point in rows
    )
    centroids = [point for _, point in hashed_points[: settings.clusters]]
    for _ in range(settings.rounds):
        labels = [nearest(point, centroids)[1] for _, point in rows]
        for cluster_id in set(labels):
            members = [
                point for (_, point), label in zip(rows, labels) if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments = [(i, *nearest(point, centroids)) for i, point in rows]
    distances = [
        [distance for _, distance, label in assignments if label == cluster_id]
        for cluster_id in range(len(centroids))
    ]
    clusters = {
        cluster_id: (centroids[cluster_id], len(values), to_long_or_none(sum(values)))
        for cluster_id, values in enumerate(distances)
    }
    return (
        Counter(
            (i, label, to_long_or_none(distance)) for i, distance, label in assignments
        ),
        clusters,
    )


def assert_matches_reference(vectors, rows, settings):
    members, clusters = cluster_vectors(vectors, settings)
    actual = collect_multiset(members), collect_by_key(
        clusters, "cluster", "centroid", "size", "inertia"
    )
    assert actual == reference_clustering(rows, settings)


def spread_out(draw):
    return draw.integers(-300, 300, (400, 3))


def crowded_with_ties(draw):
    points = draw.integers(-2, 2, (400, 3))
    points[::2] = [1, -128, 128]
    return points


def too_large_for_machine_integers(draw):
    points = 2**62 + draw.integers(-9, 9, (60, 3))
    points[:2] = [[-(2**63), 0, 2**63 - 1], [5, 5, 5]]
    return points


@pytest.mark.parametrize(
    "make", [spread_out, crowded_with_ties, too_large_for_machine_integers]
)
def test_clusters_match_brute_force_kmeans(table, make):
    rows = list(enumerate(make(np.random.default_rng(4)).tolist()))
    n_clusters = 2 if make is too_large_for_machine_integers else 8
    assert_matches_reference(
        table(VECTORS_SCHEMA, rows).repartition(3),
        rows,
        KMeansSettings(3, n_clusters, rounds=4),
    )


def test_handles_invalid_vectors_and_fewer_vectors_than_clusters(table):
    valid_rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [0.0, 0.0]),
        (-3, [1e6, 1.0]),
    ]
    invalid_rows = [
        *enumerate([None, [1.0, None], [math.nan, 1.0], [1.0], [1.0, None, 1.0]], 5),
        (None, [1.0, 1.0]),
    ]
    df = table(
        "vec_id bigint, embedding array<float>, point int", valid_rows + invalid_rows
    )
    vectors = with_conflicting_columns(
        df.withColumn("vector", quantise_vector("embedding", 1024))
    )
    assert_matches_reference(
        vectors,
        [(i, [math.floor(1024 * x) for x in vector]) for i, vector in valid_rows],
        KMeansSettings(2),
    )


def test_search_is_exact_from_any_initial_guess_with_few_distance_computations():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (100, 4))
    points = centroids[rng.integers(100, size=500)] + rng.integers(-60, 60, (500, 4))
    expected = [nearest(point, centroids.tolist()) for point in points.tolist()]
    cold = OrchardIndex(centroids).nearest(points, rng.integers(100, size=500))
    warm = OrchardIndex(centroids).nearest(points, cold.clusters)
    assert (
        list(zip(cold.distances, cold.clusters))
        == list(zip(warm.distances, warm.clusters))
        == expected
    )
    assert cold.measured < 25 * len(points) and warm.measured < 2 * len(points)


def test_tie_at_pruning_bound_resolves_to_smaller_cluster_id():
    result = OrchardIndex(np.array([[4], [-4], [4]])).nearest(
        np.array([[0], [4]]), np.array([1, 2])
    )
    assert (result.clusters.tolist(), result.distances.tolist()) == ([0, 0], [16, 0])
