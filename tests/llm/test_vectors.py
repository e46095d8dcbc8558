"""Tests for multi-index search and HNSW-based near-duplicate detection against brute-force references."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthbook.llm.embedding_dedup import AuditedSearch, find_embedding_duplicates
from hearthbook.llm.hnsw import Hnsw
from hearthbook.llm.multi_index import MultiIndex, nearest_neighbours
from tests.llm.corpus import embeddings

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def units(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_cells_are_traversed_in_ascending_total_distance():
    rng = np.random.default_rng(1)
    index = MultiIndex.fit(rng.standard_normal((200, 7)), 6).with_sizes(
        np.arange(36), rng.integers(0, 3, 36)
    )
    query = rng.standard_normal(7)
    order = np.argsort(
        -np.add.outer(index.first @ query[:4], index.second @ query[4:]).ravel()
    )
    order = order[index.sizes[order] > 0]
    assert list(index.traverse(query)) == list(
        zip(order, np.cumsum(index.sizes[order]) - index.sizes[order])
    )


def test_duplicate_vectors_do_not_produce_duplicate_centroids():
    points = np.random.default_rng(6).standard_normal((600, 8))
    points[::3] = 20
    index = MultiIndex.fit(points, 12)
    assert [
        len(np.unique(codebook, axis=0)) for codebook in (index.first, index.second)
    ] == [12, 12]


def test_recall_scores_and_tie_breaking_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    points = (rng.standard_normal((1800, 24)) * rng.uniform(0.5, 2, (1800, 1))).astype(
        np.float32
    )
    points[::3] = 2 * points[0]
    vectors = embeddings(spark, enumerate(points.tolist()))
    rows = nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 5 == 0), 10, block_rows=256
    ).collect()

    points_f64 = points.astype(float)
    neighbours_by_query = {}
    for row in sorted(rows, key=lambda row: row.rank):
        neighbours_by_query.setdefault(row.query_id, []).append(
            (-row.score, row.vec_id)
        )
        assert (
            row.rank == len(neighbours_by_query[row.query_id])
            and row.vec_id != row.query_id
        )
        assert row.score == pytest.approx(
            points_f64[row.query_id] @ points_f64[row.vec_id], rel=1e-12
        )
    assert set(neighbours_by_query) == set(range(0, 1800, 5)) and len(rows) == 3600
    assert all(
        neighbours == sorted(neighbours) for neighbours in neighbours_by_query.values()
    )
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        order = np.argsort(
            -(points_f64 * points_f64[query_id]).sum(axis=1), kind="stable"
        )
        hits += len(
            {vec_id for _, vec_id in neighbours} & set(order[order != query_id][:10])
        )
    assert hits / 3600 >= 0.9 and rows[0].audit_recall == pytest.approx(
        hits / 3600, abs=0.04
    )


def test_search_handles_small_invalid_and_empty_inputs(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0]),
        (4, [-1.0, 0.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = embeddings(spark, [*rows, *enumerate(INVALID_VECTORS, 10)])
    actual = nearest_neighbours(
        vectors, vectors.filter("vec_id = 1 OR vec_id >= 10")
    ).collect()
    assert sorted(row[:4] for row in actual) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]
    assert nearest_neighbours(embeddings(spark, []), vectors).collect() == []
    single_vector_df = embeddings(spark, [(1, [3e38])])
    assert nearest_neighbours(single_vector_df, single_vector_df).collect() == []


def test_hnsw_finds_near_duplicates_and_is_exhaustive_at_full_beam_width():
    rng = np.random.default_rng(3)
    points = units(rng.standard_normal((1500, 32)))
    graph = Hnsw.build(points)
    assert [len(layer) for layer in graph.layers] == [1500, 125, 10]
    nearest = graph.search(
        units(points + 0.02 * rng.standard_normal(points.shape)), 32
    )[0][:, 0]
    assert np.mean(nearest == np.arange(1500)) > 0.99
    assert sorted(graph.search(points[:1], 1500)[0][0]) == list(range(1500))


def test_beam_width_increases_for_low_recall_graph():
    points = units(np.random.default_rng(4).standard_normal((1500, 48)))
    search = AuditedSearch(threshold=0.98, target_recall=0.99, first_beam=8)
    dense_graph_beam, sparse_graph_beam = (
        search.audited_beam(points, Hnsw.build(points, *params), points)
        for params in ((12, 32), (2, 2))
    )
    assert dense_graph_beam < sparse_graph_beam


def test_neighbour_counts_and_components_across_shards(spark):
    rng = np.random.default_rng(5)
    points = rng.standard_normal((700, 32))
    points[100:250] = points[100] + 0.13 * rng.standard_normal((150, 32))
    points[250:400] = points[101]
    for i in range(401, 440):
        points[i] = points[i - 1] + 0.12 * rng.standard_normal(32)
    points[600:] = points[450:550] + 0.1 * rng.standard_normal((100, 32))
    points = points.astype(np.float32)
    labels = (np.arange(700) >= 650).astype(int)
    rows = [
        *zip(range(700), points.tolist(), labels.tolist()),
        (5, points[5].tolist(), 0),
        (None, [1.0], 0),
    ]
    singletons = [
        *((vector, 0) for vector in INVALID_VECTORS * 2),
        *[(points[0].tolist(), None)] * 2,
        ([3.0], 7),
    ]
    vectors = embeddings(
        spark, rows + [(vec_id, *row) for vec_id, row in enumerate(singletons, 700)]
    )

    adjacency = (
        units(points.astype(float)) @ units(points.astype(float)).T >= 0.98
    ) & (labels[:, None] == labels)
    component_ids = np.arange(700)
    while (
        (min_neighbour_ids := np.where(adjacency, component_ids, 700).min(axis=1))
        != component_ids
    ).any():
        component_ids = min_neighbour_ids
    expected = list(
        zip(
            range(700),
            adjacency.sum(axis=1) - 1,
            component_ids,
            component_ids == np.arange(700),
        )
    )
    expected += [
        (vec_id, 0, vec_id, True) for vec_id in range(700, 700 + len(singletons))
    ]
    assert (
        sorted(map(tuple, find_embedding_duplicates(vectors, shard_rows=200).collect()))
        == expected
    )


def test_empty_input_returns_no_components(spark):
    assert find_embedding_duplicates(embeddings(spark, [])).collect() == []
