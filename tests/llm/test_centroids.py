import hashlib
import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lotwise.llm import centroids, queries
from lotwise.llm.centroids import (
    BLOCK_SIZE,
    NO_CLUSTER,
    SCANNED,
    Block,
    Centroids,
    cluster_from_centroids,
    cluster_vectors,
)
from tests.llm.corpus import to_multiset, read_sample_rows


def vectors(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    ).coalesce(3)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(rows, k, rounds=10, seed=0):
    """Run brute-force Lloyd's algorithm on Python integers. Return the centroids and `vec_id, cluster, distance` rows."""
    points = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows
    ]
    sorted_by_hash = sorted(
        points, key=lambda row: (row[0] is None, sha256(f"{seed}:{row[0]}"), row[1])
    )
    centres = [point for _, point in sorted_by_hash[:k]]

    def find_nearest(point):
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, centre)), n)
            for n, centre in enumerate(centres)
        )[::-1]

    for _ in range(rounds):
        labels = [find_nearest(point)[0] for _, point in points]
        for cluster in set(labels):
            members = [
                point for (_, point), label in zip(points, labels) if label == cluster
            ]
            centres[cluster] = [sum(values) // len(members) for values in zip(*members)]
    return centres, [(vec_id, *find_nearest(point)) for vec_id, point in points]


def test_sample_data_matches_reference_kmeans(spark, sample_dir):
    centres, assignments = reference_kmeans(
        read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding"), 8, seed=3
    )
    inertia = [
        sum(distance for _, label, distance in assignments if label == cluster)
        for cluster in range(8)
    ]
    expected = [
        (
            *row,
            inertia[row[1]],
            sum(inertia),
            sha256(",".join(map(str, centres[row[1]]))),
        )
        for row in assignments
    ]
    assert to_multiset(queries.centroid_clusters(spark, sample_dir)) == to_multiset(
        expected
    )


def test_ties_and_duplicate_rows_match_reference_kmeans(spark):
    grid = np.random.default_rng(0).integers(-3, 4, size=(400, 2)) / 1024
    grid[::3] = grid[0]
    rows = [
        *enumerate(grid.tolist()),
        *enumerate(grid[:50].tolist()),
        (None, [0.5, 0.5]),
    ]
    centres, assignments = reference_kmeans(rows, 7)
    clustering = cluster_vectors(vectors(spark, rows), 7, 2)
    assert clustering.centroids == centres and to_multiset(
        clustering.assignments
    ) == to_multiset(assignments)


def test_rescans_only_expired_vectors_and_tolerates_cache_eviction(spark, monkeypatch):
    def clear_cache_and_run_pass(*args):
        spark.catalog.clearCache()
        return original_next_pass(*args)

    original_next_pass = centroids._next_pass
    rng = np.random.default_rng(1)
    monkeypatch.setattr(centroids, "_next_pass", clear_cache_and_run_pass)
    monkeypatch.setattr(centroids, "CHECKPOINT_EVERY", 3)
    points = rng.normal(size=(5, 3))[rng.integers(5, size=1500)] + 0.4 * rng.normal(
        size=(1500, 3)
    )
    rows = list(enumerate(points.tolist()))
    clustering = cluster_vectors(vectors(spark, rows), 5, 3, rounds=40)
    assert to_multiset(clustering.assignments) == to_multiset(
        reference_kmeans(rows, 5, rounds=40)[1]
    )
    assert (
        clustering.rescanned[0] == 1500
        and 4 < len(clustering.rescanned) < 40
        and clustering.rescanned[-1] < 300
    )


def test_ignores_invalid_vectors_and_caps_k_at_vector_count(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(1, [0.0, 0.0]), (2, [0.0, -0.0]), (3, [-1e-9, 40.0])]
    df = vectors(spark, [*rows, *enumerate(invalid_vectors, 10)]).selectExpr(
        "*", "'clash' AS cluster", "'clash' AS ids"
    )
    assert to_multiset(cluster_vectors(df, 8, 2).assignments) == to_multiset(
        reference_kmeans(rows, 8)[1]
    )
    assert to_multiset(cluster_vectors(df, 1, 2).assignments) == to_multiset(
        reference_kmeans(rows, 1)[1]
    )
    assert cluster_vectors(df, 8, 5).with_inertia().count() == 0


def test_finds_initial_centroids_when_lowest_hashes_belong_to_invalid_vectors(spark):
    ids = sorted(range(3000), key=lambda vec_id: sha256(f"0:{vec_id}"))
    rows = [(vec_id, [float(vec_id)]) for vec_id in [ids[0], ids[300], *ids[-5:]]]
    df = vectors(spark, [*rows, *((vec_id, None) for vec_id in ids)])
    assert (
        cluster_vectors(df, 4, 1, rounds=0).centroids
        == reference_kmeans(rows, 4, rounds=0)[0]
    )


def test_rescan_with_large_k_uses_bounded_memory_and_reports_only_changed_clusters():
    points = np.random.default_rng(2).integers(-30_000, 30_000, size=(BLOCK_SIZE, 2))
    k = 4000
    centres = Centroids(points[:k].astype(object), np.zeros(k, object))
    block = Block(
        pa.array(range(BLOCK_SIZE)), points.astype(np.int16), [[] for _ in range(k)]
    )
    tracemalloc.start()
    block.rescan(centres, np.arange(BLOCK_SIZE), np.full(BLOCK_SIZE, NO_CLUSTER))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 64 * 1024 * 1024

    indices, labels = block.pop_expired(np.full(k, centroids.MAX_KEY, object))
    assert labels.tolist() == [
        ((points[:k] - point) ** 2).sum(axis=1).argmin() for point in points[indices]
    ]
    changes = block.rescan(centres, indices, np.where(indices == 0, 1, labels))[
        "changes"
    ][0].as_py()
    x, y = points[0].tolist()
    assert [tuple(entry.values()) for entry in changes] == [
        *enumerate([x, y, 1, -x, -y, -1]),
        (SCANNED, BLOCK_SIZE),
    ]


def test_large_components_stay_exact_and_bigint_overflow_returns_null(spark):
    rows = [(n, [1e12 + n * 1000.25, -3e5 * (n % 3)]) for n in range(20)] + [
        (20, [1e30, 0.0])
    ]
    centres, assignments = reference_kmeans(rows, 3)
    clustering = cluster_vectors(vectors(spark, rows), 3, 2)
    assert clustering.centroids == centres and to_multiset(
        clustering.assignments
    ) == to_multiset(assignments)
    assert to_multiset(
        cluster_vectors(vectors(spark, rows), 1, 2).with_inertia().drop("vec_id")
    ) == {(0, None, None, None): 21}


def test_resumed_run_matches_uninterrupted_run(spark):
    rows = list(enumerate(np.random.default_rng(5).normal(size=(300, 3)).tolist()))
    partial = cluster_vectors(vectors(spark, rows), 6, 3, rounds=2)
    resumed = cluster_from_centroids(vectors(spark, rows), partial.centroids, rounds=2)
    centres, assignments = reference_kmeans(rows, 6, rounds=4)
    assert partial.centroids != resumed.centroids == centres and to_multiset(
        resumed.assignments
    ) == to_multiset(assignments)


def test_assigns_new_vectors_to_fixed_centroids(spark):
    centres = [[0, 0], [1024, 0]]
    rows = [
        (1, [0.25, 0.0]),
        (2, [0.5, 0.0]),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (4, None),
        (5, [1.0]),
    ]
    clustering = cluster_from_centroids(vectors(spark, rows), centres, rounds=0)
    assert clustering.centroids == centres
    assert to_multiset(clustering.assignments) == to_multiset(
        [(1, 0, 256**2), (2, 0, 512**2), (3, 1, 1024**2), (3, 1, 1024**2)]
    )


def test_preserves_initial_centroids_when_no_vectors_are_valid(spark):
    clustering = cluster_from_centroids(vectors(spark, [(1, None)]), [[3, 4]])
    assert clustering.centroids == [[3, 4]] and clustering.with_inertia().isEmpty()


@pytest.mark.parametrize("centres", [[], [[]], [[1], [1, 2]]])
def test_rejects_empty_or_ragged_centroids(spark, centres):
    with pytest.raises(ValueError, match="one dimension"):
        cluster_from_centroids(vectors(spark, []), centres)
