import math

import numpy as np
import pytest

from lotwise.llm import neighbours, queries
from lotwise.llm.hnsw import Graph
from lotwise.llm.neighbours import build_index, measure_recall, search
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import read_sample_rows


def vectors(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id BIGINT, embedding ARRAY<DOUBLE>"
    ).coalesce(2)


def brute_force_neighbours(rows, query_stride, k=5):
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    for query in np.flatnonzero(ids % query_stride == 0):
        scores = (matrix * matrix[query]).sum(axis=1)
        nearest = [row for row in np.lexsort((ids, -scores)) if row != query][:k]
        yield from (
            (ids[query], rank, ids[row], round(scores[row], 9))
            for rank, row in enumerate(nearest, 1)
        )


def test_sample_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert collect_sorted_rows(queries.nearest_neighbours(spark, sample_dir)) == sorted(
        brute_force_neighbours(rows, 50)
    )


def test_loaded_sharded_index_has_high_recall_and_breaks_ties_by_lowest_id(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 40)
    matrix = np.random.default_rng(0).normal(size=(4500, 24))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    build_index(vectors(spark, rows), shard_size=1500).write.parquet(
        str(tmp_path / "index")
    )
    index = spark.read.parquet(str(tmp_path / "index"))
    query_vectors = vectors(spark, rows[::25])
    assert sorted(
        n for shard in index.select("ids").collect() for n in shard.ids
    ) == list(range(4500))

    expected = sorted(brute_force_neighbours(rows, 25))
    actual = collect_sorted_rows(search(index, query_vectors, width=24))
    assert collect_sorted_rows(search(index, query_vectors, width=None)) == expected
    assert [row[2] for row in actual if row[0] == 75] == [0, 3, 6, 9, 12]
    recall = len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)
    assert measure_recall(index, query_vectors, width=24) == recall >= 0.9


def test_invalid_vectors_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1e200, 0.0]),
        (1, [1e200, 0.0]),
        (2, [3e-200, 4e-200]),
        (3, [-1.0, 0.0]),
    ]
    rows += [(4, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    embeddings = vectors(spark, rows).selectExpr(
        "*", "'clash' AS shard", "'clash' AS dimension", "'clash' AS score"
    )
    assert collect_sorted_rows(search(build_index(embeddings), embeddings)) == [
        (1, 1, 2, 0.6),
        (1, 2, 3, -1.0),
        (2, 1, 1, 0.6),
        (2, 2, 3, -0.6),
        (3, 1, 2, -0.6),
        (3, 2, 1, -1.0),
    ]


@pytest.mark.parametrize("shard_size", [None, 4])
def test_results_are_deduplicated_by_id_keeping_nearest_vector(spark, shard_size):
    rows = [(1, [1.0, 0.0]), (2, [-1.0, 0.0]), (3, [3.0, 4.0]), (4, [0.0, 1.0])]
    rows += [(2, [1.0, n / 100]) for n in range(9)]
    result = search(
        build_index(vectors(spark, rows), shard_size), vectors(spark, rows[:1]), k=2
    )
    assert collect_sorted_rows(result) == [(1, 1, 2, 1.0), (1, 2, 3, 0.6)]


def test_cosine_computations_per_query_scale_sublinearly(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MIN_SHARD_SIZE", 500)
    matrix = np.random.default_rng(3).normal(size=(24_000, 16))
    cosine_counts = []
    for count in (3000, 24_000):
        embeddings = vectors(spark, enumerate(matrix[:count].tolist()))
        index = build_index(embeddings)
        cosine_counts.append(index.groupBy().sum("cosines").first()[0])
    assert (
        cosine_counts[1] < 3 * cosine_counts[0]
        and measure_recall(index, embeddings.filter("vec_id % 200 = 0")) >= 0.9
    )
    assert (
        build_index(embeddings.filter("vec_id < 400"), shard_bytes=10_000).count() == 11
    )


def test_hnsw_layers_shrink_and_search_navigates_between_clusters():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 16))[rng.integers(30, size=3000)] + 0.05 * rng.normal(
        size=(3000, 16)
    )
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    graph = Graph.from_flat(
        points, Graph.build(points, degree=8, width=40).flat_neighbours(), degree=8
    )
    assert [layer.shape for layer in graph.layers] == [
        (3000, 16),
        (375, 8),
        (46, 8),
        (5, 8),
    ]
    for layer in graph.layers:
        assert layer.max() < len(layer) and (layer.max(axis=1) >= 0).all()
        assert all(
            len({node, *row[row >= 0]}) == 1 + (row >= 0).sum()
            for node, row in enumerate(layer)
        )
    assert (
        graph.search(points[-500:], 20)[:, 0] == np.arange(2500, 3000)
    ).mean() == pytest.approx(1, abs=0.02)


def test_vectors_in_dense_cluster_remain_reachable():
    points = np.random.default_rng(2).normal(size=(3000, 32))
    points[3::3] = points[0] + 0.1 * points[3::3]
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    graph = Graph.build(
        points, neighbours.DEGREE, neighbours.BUILD_WIDTH, held_back=neighbours.PROBES
    )
    width = graph.tune(neighbours.RECALL).width
    graph.grow(len(points), neighbours.BUILD_WIDTH)
    approx_neighbours = graph.search(points[:450], width)
    exact_neighbours = np.argsort(-points[:450] @ points.T, axis=1)[:, :5]
    recalls = np.array(
        [
            np.isin(expected, actual).mean()
            for expected, actual in zip(
                exact_neighbours, approx_neighbours[:, :5], strict=True
            )
        ]
    )
    assert recalls[::3].mean() >= 0.9 and recalls.mean() >= 0.9


def test_finds_near_duplicates_that_graph_cannot_rank(spark):
    matrix = np.random.default_rng(4).normal(size=(1500, 16))
    matrix[::2] = matrix[0] + 1e-5 * matrix[::2]
    embeddings = vectors(spark, enumerate(matrix.tolist()))
    assert (
        measure_recall(build_index(embeddings), embeddings.filter("vec_id % 15 = 0"))
        >= 0.9
    )
