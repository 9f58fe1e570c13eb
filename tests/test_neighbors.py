"""Tests for each nearest-neighbor search strategy and PCA against brute-force results."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tarnflow.operators import cells, neighbors, vectors
from tarnflow.operators.neighbors import nearest_neighbors
from tarnflow.operators.pca import principal_components
from tarnflow.plans.inputs import read_users
from tarnflow.plans.similarity import isolation, lists, queries
from tarnflow.plans.similarity.lists import (
    APPROXIMATE_REACH,
    serve_neighbor_requests,
    with_nearest_neighbor,
)
from tarnflow.plans.similarity.report import analyze_similarity
from tests.brute_force import keys_and_points, neighbor_order
from tests.compare import assert_same_rows
from tests.metrics import collect_operator_metrics
from tests.shop import create_vectors
from tests.test_plans import get_plan_operators

# Threshold overrides that force each search strategy on a small table.
SEARCH_STRATEGIES = {
    "scan": {},
    "tiles": {"BROADCAST_QUERIES": 0, "TILE_ROWS": 150},
    "cells": {
        "BROADCAST_QUERIES": 0,
        "TILE_ROWS": 40,
        "UNPRUNED_COMPARISONS": 0,
        "CELL_ROWS": 32,
    },
}


def force_search_strategy(monkeypatch, strategy):
    for setting, value in SEARCH_STRATEGIES[strategy].items():
        monkeypatch.setattr(neighbors, setting, value)


@pytest.fixture(scope="module")
def crowd(spark):
    """Return duplicates (a third of the vectors), grid points with ties, Gaussian points, near duplicates and an outlier."""
    rng = np.random.default_rng(3)
    gaussian = rng.normal(size=(250, 5))
    groups = [
        np.ones((300, 5)),
        rng.integers(0, 3, (300, 5)),
        gaussian,
        gaussian[:49] + 1e-8,
        np.full((1, 5), 60.0),
    ]
    return create_vectors(spark, rng.permutation(np.vstack(groups)))


@pytest.mark.parametrize("route", SEARCH_STRATEGIES)
@pytest.mark.parametrize("k", [0, 5, 70])
def test_knn_matches_brute_force(monkeypatch, crowd, route, k):
    force_search_strategy(monkeypatch, route)
    keys, points = keys_and_points(crowd)
    indices, distances = neighbor_order(points)
    result = (
        nearest_neighbors(crowd, crowd, k)
        .toArrow()
        .sort_by([("user_id", "ascending"), ("rank", "ascending")])
    )
    assert result["neighbor"].to_pylist() == [
        keys[i] for i in indices[:, : k + 1].ravel()
    ]
    np.testing.assert_allclose(
        result["distance"], distances[:, : k + 1].ravel(), rtol=1e-12
    )


def test_oversized_cells_are_subdivided(spark, monkeypatch):
    monkeypatch.setattr(cells, "MAX_CELLS", 8)
    users = create_vectors(spark, np.random.default_rng(5).random((4000, 2)))
    grid = cells.partition_into_cells(users.rows, users.count, 64)
    assert grid.rows.groupBy("cell").count().agg(F.max("count")).first()[0] < 2 * 64
    assert (
        grid.nearby(users.rows.withColumn("radius", lit(0.05)), 1.0).count()
        < 2 * users.count
    )


def test_knn_is_exact_with_few_oversized_cells(monkeypatch, crowd):
    expected = nearest_neighbors(crowd, crowd, 3).toArrow()
    force_search_strategy(monkeypatch, "cells")
    monkeypatch.setattr(cells, "MAX_CELLS", 2)
    assert_same_rows(nearest_neighbors(crowd, crowd, 3), expected)


def test_queries_probing_all_cells_are_not_shuffled_per_cell(spark, monkeypatch):
    force_search_strategy(monkeypatch, "cells")
    high_dim_vectors = create_vectors(
        spark, np.random.default_rng(6).normal(size=(1200, 64))
    )
    keys, points = keys_and_points(high_dim_vectors)
    result_df = nearest_neighbors(high_dim_vectors, high_dim_vectors, 1)
    assert (
        sum(collect_operator_metrics(result_df, "Exchange", "dataSize")) < points.nbytes
    )
    nearest_pairs = sorted(
        (row.user_id, row.neighbor) for row in result_df.collect() if row.rank == 1
    )
    assert nearest_pairs == [
        (key, keys[i])
        for key, i in zip(keys, neighbor_order(points)[0][:, 1], strict=True)
    ]


@pytest.mark.parametrize(
    ("reach", "most_visits"), [(1.0, 0), (1.0, 3), (APPROXIMATE_REACH, 1)]
)
def test_batched_queries_match_replicated_queries(
    monkeypatch, crowd, reach, most_visits
):
    force_search_strategy(monkeypatch, "cells")
    monkeypatch.setattr(neighbors, "MOST_VISITS", crowd.count)
    expected = nearest_neighbors(crowd, crowd, 5, reach).toArrow()
    monkeypatch.setattr(neighbors, "MOST_VISITS", most_visits)
    monkeypatch.setattr(neighbors, "PACK_VALUES", 1000)
    assert_same_rows(nearest_neighbors(crowd, crowd, 5, reach), expected)


def test_identical_vectors_break_ties_by_lowest_id(spark, monkeypatch):
    force_search_strategy(monkeypatch, "cells")
    monkeypatch.setattr(neighbors, "CELL_ROWS", 10**6)
    users = create_vectors(spark, np.ones((200, 2)))
    neighbor_counts = (
        with_nearest_neighbor(users)
        .groupBy("nearest_neighbor_1", "nn_distance_1")
        .count()
    )
    assert sorted(neighbor_counts.collect()) == [
        ("u000000", 0.0, 199),
        ("u000001", 0.0, 1),
    ]


@pytest.mark.parametrize("route", SEARCH_STRATEGIES)
def test_empty_targets_return_only_self_matches(monkeypatch, crowd, route):
    force_search_strategy(monkeypatch, route)
    rank_counts = (
        nearest_neighbors(crowd, crowd.where(lit(False)), 2).groupBy("rank").count()
    )
    assert rank_counts.collect() == [(0, crowd.count)]


def test_large_k_request_is_complete_and_others_keep_limit_pushdown(spark, monkeypatch):
    users = create_vectors(spark, np.arange(6000.0)[:, None])
    search_results = []
    original_as_lists = lists.as_lists
    monkeypatch.setattr(
        lists, "as_lists", lambda df: search_results.append(df) or original_as_lists(df)
    )
    request_rows = [(1, "u000000", 5000), (2, "u005999", 3)]
    requests_df = spark.createDataFrame(
        request_rows, "request_id long, user_id string, k int"
    )
    result_rows = (
        serve_neighbor_requests(requests_df, users)
        .orderBy("request_id", "neighbor_rank")
        .collect()
    )
    assert [int(row.neighbor_user[1:]) for row in result_rows] == [
        *range(5000),
        5999,
        5998,
        5997,
    ]
    assert "WindowGroupLimit" in get_plan_operators(search_results[0])


def test_single_user_has_no_neighbor(spark):
    users = create_vectors(spark, np.array([[1.0, 2.0]]))
    assert with_nearest_neighbor(users).collect() == [("u000000", None, None)]
    assert isolation.explain_isolated(users).isEmpty()
    for summary in (
        isolation.summarize_scores(isolation.isolation_scores(users)),
        isolation.estimate_summary(users),
    ):
        assert summary.collect() == [(1, None, None, None, None, None)]


def test_isolation_summary_matches_hand_computed_values(spark):
    users = create_vectors(
        spark, np.array([[x, 9.0] for x in (0, 1, 3, 7, 15, 31, 63)])
    )
    summary = isolation.summarize_scores(isolation.isolation_scores(users))
    assert summary.collect() == [(7, "u000006", 2.4298, "u000002", 0.4615, 0.888)]


@pytest.fixture(scope="module")
def shop_users(spark, data_root):
    users = read_users(spark, data_root / "sf0.1")
    keys, points = keys_and_points(users)
    return users, keys, points, neighbor_order(points)[1][:, 1:6]


@pytest.mark.parametrize("cell_rows", [neighbors.CELL_ROWS, 256])
def test_approx_knn_returns_k_neighbors_with_high_recall(
    spark, monkeypatch, data_root, shop_users, cell_rows
):
    _, keys, points, exact_distances = shop_users
    monkeypatch.setattr(neighbors, "CELL_ROWS", cell_rows)
    result = (
        queries.approx_knn_self_join(spark, data_root / "sf0.1")
        .orderBy("user_id", "neighbor_rank")
        .toArrow()
    )
    distances = result["distance"].to_numpy().reshape(-1, 5)
    neighbor_indices = np.searchsorted(
        keys, result["neighbor_user"].to_pylist()
    ).reshape(-1, 5)
    np.testing.assert_allclose(
        distances, np.linalg.norm(points[neighbor_indices] - points[:, None], axis=2)
    )
    assert (distances <= exact_distances[:, -1:] + 1e-9).mean() >= 0.9
    assert (distances * APPROXIMATE_REACH <= exact_distances + 1e-9).all()


@pytest.mark.parametrize("cell_rows", [neighbors.CELL_ROWS, 256])
def test_approx_summary_is_within_tolerance(
    spark, monkeypatch, data_root, shop_users, cell_rows
):
    _, keys, _, exact_distances = shop_users
    monkeypatch.setattr(neighbors, "CELL_ROWS", cell_rows)
    scores = exact_distances.mean(axis=1)
    summary = queries.approx_similarity_summary(spark, data_root / "sf0.1").first()
    isolated_score, central_score = (
        scores[keys.index(user)]
        for user in (summary.most_isolated_user, summary.most_central_user)
    )
    assert (
        isolated_score >= 0.9 * scores.max() and (scores < central_score).mean() <= 0.01
    )
    assert (summary.most_isolated_distance, summary.most_central_distance) == (
        isolated_score.round(4),
        central_score.round(4),
    )
    assert (summary.user_count, summary.avg_neighbor_distance) == (
        len(keys),
        pytest.approx(scores.mean(), rel=0.01),
    )


def test_pca_matches_svd(spark, monkeypatch):
    monkeypatch.setattr(vectors, "COLLECTED_PARTIALS", 2)
    rng = np.random.default_rng(4)
    correlated = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))
    users = create_vectors(spark, np.column_stack([correlated, np.ones(400)]))
    points = keys_and_points(users)[1]
    _, singular_values, right_vectors = np.linalg.svd(points, full_matrices=False)
    expected_axes = np.array(
        [axis * np.sign(max(axis, key=abs)) for axis in right_vectors[:2]]
    )

    components = principal_components(users)
    coordinates = components.project(users).orderBy("user_id").drop("user_id").collect()
    np.testing.assert_allclose(coordinates, points @ expected_axes.T, atol=1e-9)
    np.testing.assert_allclose(
        components.variance_ratios,
        singular_values[:2] ** 2 / (singular_values**2).sum(),
    )


def test_shop_user_projection_matches_svd(spark, layers, data_root):
    data_dir = data_root / "sf0.01"
    users = read_users(spark, data_dir)
    left_vectors, singular_values, _ = np.linalg.svd(
        keys_and_points(users)[1], full_matrices=False
    )
    analyze_similarity(users, layers.user_map)
    for projection_df in (queries.pca_project(spark, data_dir), layers.user_map.read()):
        coordinates = projection_df.orderBy("user_id").drop("user_id").collect()
        np.testing.assert_allclose(
            np.abs(coordinates),
            np.abs(left_vectors[:, :2] * singular_values[:2]),
            atol=1e-8,
        )
    ratios = [
        ratio
        for _, ratio in sorted(
            queries.pca_explained_variance(spark, data_dir).collect()
        )
    ]
    np.testing.assert_allclose(
        ratios, singular_values[:2] ** 2 / (singular_values**2).sum()
    )


def test_identical_vectors_have_no_principal_components(spark):
    users = create_vectors(spark, np.full((7, 3), 0.1))
    components = principal_components(users)
    assert components.explained_variance(spark).collect() == [(1, None), (2, None)]
    assert components.project(users).drop("user_id").distinct().collect() == [
        (0.0, 0.0)
    ]
