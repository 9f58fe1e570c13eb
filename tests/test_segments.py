"""Tests for k-means and the segment reports against NumPy reference implementations."""

from collections import Counter

import numpy as np
import pytest

from tarnflow.definitions import get_sql_definition
from tarnflow.operators.kmeans import fit_kmeans, fit_kmeans_range, refit_kmeans
from tarnflow.plans.features import summaries
from tarnflow.plans.features.table import user_vectors
from tarnflow.plans.segments import queries
from tarnflow.plans.segments.clusters import fit_segments, members
from tarnflow.plans.segments.quality import (
    compare_cluster_counts,
    silhouettes,
    stability,
)
from tarnflow.plans.segments.upkeep import assign_segments, refit_segments
from tests.brute_force import (
    assert_near_optimal_inertia,
    pairwise_distances,
    inertia,
    keys_and_points,
    lloyd,
    means,
)
from tests.compare import assert_same_rows, run_sql_definition, run_sql
from tests.metrics import collect_operator_metrics
from tests.shop import make_timestamp, event, create_vectors, write_data_dir


def features(data_dir, definition):
    table = run_sql_definition(data_dir, definition).drop_null().sort_by("user_id")
    return table["user_id"].to_pylist(), table.drop_columns(
        "user_id"
    ).to_pandas().to_numpy(float)


def standardize_points(points, reference):
    stddevs = np.where(np.ptp(reference, axis=0) > 0, reference.std(axis=0), np.inf)
    return (points - reference.mean(axis=0)) / stddevs


def collect_sorted_by_key(df):
    return df.toArrow().sort_by(df.columns[0]).to_pandas()


def make_blobs(sizes):
    return np.random.default_rng(6).normal(
        20 * np.repeat(np.eye(len(sizes)), sizes, axis=0)
    )


@pytest.fixture(scope="module")
def shop(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def points(shop):
    return features(shop, "standardized_features")[1]


def test_kmeans_finds_blobs_and_outlier_regardless_of_partitioning(spark):
    # Only the last point has a nonzero fifth feature.
    samples = np.column_stack(
        [make_blobs([2000, 900, 500, 101]), np.arange(3501) == 3500]
    )
    results = []
    for num_partitions in (1, 6):
        vectors = create_vectors(spark, samples, num_partitions)
        model = fit_kmeans(vectors, 5)
        assert sorted(model.sizes) == [1, 100, 500, 900, 2000]
        results.append(members(vectors, model))
    assert_same_rows(*results)


@pytest.mark.parametrize("distinct", [1, 3])
def test_fewer_distinct_vectors_than_k_yields_one_cluster_per_vector(spark, distinct):
    vectors = create_vectors(spark, np.tile(np.arange(distinct)[:, None] / 10, (30, 2)))
    model = fit_kmeans(vectors, 5)
    assert model.sizes.tolist() == [30] * distinct
    assert {
        row.k for row in compare_cluster_counts(vectors, [2, 3, 4]).collect()
    } == set(range(2, distinct + 1))
    assert collect_sorted_by_key(
        silhouettes(vectors, model)
    ).silhouette.tolist() == pytest.approx([float(distinct > 1)] * 30 * distinct)


@pytest.mark.parametrize(
    ("kind", "allowances"),
    [("users", {5: 1.07, 2: 1.1, 10: 1.1}), ("noise", {5: 1.02})],
)
def test_kmeans_range_has_near_optimal_inertia_on_large_input(
    spark, points, kind, allowances
):
    rng = np.random.default_rng(8)
    samples = (
        rng.normal(rng.choice(points[:, :16], 20_000), 0.1)
        if kind == "users"
        else rng.random((20_000, 4))
    )
    vectors = create_vectors(spark, samples)
    for (k, max_inertia_ratio), model in zip(
        allowances.items(), fit_kmeans_range(vectors, list(allowances)), strict=True
    ):
        assert model.sizes.sum() == len(samples)
        assert_near_optimal_inertia(
            standardize_points(samples, samples),
            collect_sorted_by_key(members(vectors, model)).cluster.to_numpy(),
            k,
            max_inertia_ratio,
        )


def test_stability_is_scored_for_every_segment(spark, shop):
    scores = collect_sorted_by_key(queries.cluster_stability(spark, shop))
    assert (
        scores.users.tolist()
        == collect_sorted_by_key(queries.cluster_sizes(spark, shop)).users.tolist()
    )
    assert (
        (0 < scores.min_overlap) & (scores.min_overlap <= scores.mean_overlap + 1e-12)
    ).all()
    assert (
        scores.times_recovered + scores.times_dissolved <= scores.refits
    ).all() and set(scores.refits) == {8}


def test_rare_vector_between_two_large_clusters_forms_own_cluster(spark):
    vectors = create_vectors(
        spark, np.array([[-1.0]] * 3000 + [[0.0]] + [[1.0]] * 3000)
    )
    assert sorted(fit_kmeans(vectors, 3, starts=1).sizes) == [1, 3000, 3000]


def test_refit_preserves_center_of_empty_cluster(spark):
    vectors = create_vectors(spark, make_blobs([40, 40]))
    initial_centers = np.array([[50.0, 50.0], [1.0, 0.0], [0.0, 1.0]])
    model = refit_kmeans(vectors, initial_centers)
    assert (
        collect_sorted_by_key(members(vectors, model)).cluster.tolist()
        == lloyd(keys_and_points(vectors)[1], initial_centers).tolist()
    )
    assert model.centers[0].tolist() == [50.0, 50.0]


def test_well_separated_clusters_are_stable_and_noise_clusters_are_not(spark):
    sizes = [80, 60, 40]
    noise = np.random.default_rng(7).normal(size=(200, 8))
    blob_vectors = create_vectors(spark, make_blobs(sizes))
    noise_vectors = create_vectors(spark, noise)
    blob_scores = collect_sorted_by_key(
        stability(blob_vectors, fit_kmeans(blob_vectors, 3), refits=3)
    )
    assert blob_scores.to_numpy().tolist() == [
        [cluster, size, 3, 1, 1, 3, 0] for cluster, size in enumerate(sizes)
    ]
    assert (
        collect_sorted_by_key(
            stability(noise_vectors, fit_kmeans(noise_vectors, 3), refits=3)
        ).mean_overlap.max()
        < 0.75
    )


def test_kmeans_clusters_at_larger_scale_factor(spark, data_root):
    points = features(data_root / "sf0.1", "standardized_features")[1]
    result = collect_sorted_by_key(queries.kmeans_clusters(spark, data_root / "sf0.1"))
    labels = result.cluster.to_numpy()
    assert_near_optimal_inertia(points, labels, 5, 1.07)
    distances = np.linalg.norm(points - means(points, labels)[labels], axis=1)
    np.testing.assert_allclose(result.center_distance, distances, atol=1e-9)


def test_export_contains_clusters_and_nearest_neighbors(spark, shop, points):
    export_df = queries.cluster_neighbors_export(spark, shop)
    assert_near_optimal_inertia(
        points, collect_sorted_by_key(export_df).cluster.to_numpy(), 5, 1.07
    )
    assert_same_rows(
        export_df.drop("cluster"), run_sql_definition(shop, "nearest_neighbor")
    )


def test_embedding_clustering_excludes_wrong_dimension_and_non_finite_vectors(
    spark, shop, odd_folder
):
    for data_dir in (shop, odd_folder):
        valid_predicate = "len(embedding) = 64 AND len(list_filter(embedding, lambda value: isfinite(value))) = 64"
        table = run_sql(
            data_dir,
            f"SELECT vec_id, embedding FROM embeddings WHERE {valid_predicate} ORDER BY vec_id",
        )
        embeddings = np.array(table["embedding"].to_pylist())
        points = standardize_points(embeddings, embeddings)
        result = collect_sorted_by_key(
            queries.embedding_cluster_neighbors(spark, data_dir)
        )
        distances = pairwise_distances(points, points) + np.diag(
            np.full(len(points), np.inf)
        )
        assert_near_optimal_inertia(points, result.cluster.to_numpy(), 5, 1.02)
        assert (
            result.nearest_neighbor_1.tolist()
            == table["vec_id"].take(distances.round(9).argmin(axis=1)).to_pylist()
        )
        np.testing.assert_allclose(result.nn_distance_1, distances.min(axis=1))


def test_profiles_and_sizes_match_cluster_assignments(spark, shop, points):
    feature_names = run_sql_definition(shop, "user_features").column_names[1:]
    profiles = (
        queries.cluster_profiles(spark, shop)
        .toPandas()
        .pivot(index="cluster", columns="feature")
    )
    labels = pairwise_distances(
        points, profiles.mean_z[feature_names].to_numpy()
    ).argmin(axis=1)
    unscaled = features(shop, "user_features")[1]
    np.testing.assert_allclose(
        profiles.mean_value[feature_names], means(unscaled, labels), atol=1e-9
    )
    assert profiles.users.total_events.tolist() == np.bincount(labels).tolist()
    assert (
        collect_sorted_by_key(queries.cluster_sizes(spark, shop)).users.tolist()
        == np.bincount(labels).tolist()
    )


def test_choose_k_has_near_optimal_inertia_for_every_k(spark, shop, points):
    results = (
        queries.kmeans_choose_k(spark, shop).toPandas().sort_values(["k", "cluster"])
    )
    assert results.k.unique().tolist() == list(range(2, 11))
    for k, cluster_stats in results.groupby("k"):
        labels = pairwise_distances(points, np.vstack(cluster_stats.center)).argmin(
            axis=1
        )
        assert_near_optimal_inertia(points, labels, k, 1.1)
        assert cluster_stats.users.tolist() == np.bincount(labels).tolist()
        np.testing.assert_allclose(
            [cluster_stats.squared_error.sum(), *cluster_stats.inertia],
            inertia(points, labels),
        )


def test_silhouettes_match_pairwise_computation(spark, shop, points):
    result = collect_sorted_by_key(queries.cluster_silhouette(spark, shop))
    membership = np.eye(5, dtype=bool)[result.cluster]
    other_counts = membership.sum(axis=0) - membership
    mean_sq_distances = (
        pairwise_distances(points, points) ** 2
        @ membership
        / np.maximum(other_counts, 1)
    )
    intra_dist = mean_sq_distances[membership]
    inter_dist = np.where(membership, np.inf, mean_sq_distances)
    expected = (
        (inter_dist.min(axis=1) - intra_dist)
        / np.maximum(intra_dist, inter_dist.min(axis=1))
        * (other_counts[membership] > 0)
    )
    assert result.next_cluster.tolist() == inter_dist.argmin(axis=1).tolist()
    np.testing.assert_allclose(result.silhouette, expected, atol=1e-9)


def test_business_metrics_aggregate_events_by_segment(spark, shop):
    user_ids, points = features(shop, "standardized_features")
    result = queries.cluster_business_metrics(spark, shop)
    labels = pairwise_distances(
        points, np.vstack(collect_sorted_by_key(result).center)
    ).argmin(axis=1)
    expected_sql = f"""
        SELECT
            {labels.tolist()}[position] AS cluster,
            count(DISTINCT user_id) AS users,
            count(*) AS total_events,
            count(DISTINCT metadata_session_id) AS unique_sessions,
            count(*) FILTER (event_type = 'purchase') AS purchase_events,
            coalesce(sum(payload_value), 0) AS total_value,
            avg(payload_duration_ms) AS avg_duration_ms
        FROM (SELECT *, dense_rank() OVER (ORDER BY user_id) AS position FROM ({get_sql_definition("gold_events")}))
        WHERE position <= {len(user_ids)}
        GROUP BY cluster
    """
    assert_same_rows(result.drop("center"), run_sql(shop, expected_sql))


def test_refit_persists_model_and_preserves_non_contiguous_cluster_ids(spark, layers):
    features_df = spark.createDataFrame(
        [(f"u{x:02}", x) for x in (0, 1, 2, 10, 11, 12)], "user_id string, x int"
    )
    layers.segments.replace(
        spark.createDataFrame(
            [("u00", 4), ("u02", 1), ("u12", 1)], "user_id string, cluster int"
        )
    )
    segment_tables = layers.segment_model, layers.segments
    assert collect_sorted_by_key(
        refit_segments(features_df, *segment_tables)
    ).cluster.tolist() == [4, 4, 4, 1, 1, 1]
    assignments = collect_sorted_by_key(assign_segments(features_df, *segment_tables))
    assert (
        assignments.cluster.tolist()
        == assignments.previous_cluster.tolist()
        == [4, 4, 4, 1, 1, 1]
    )


def test_segment_transitions_track_users_across_run_dates(spark, shop):
    history = (
        run_sql_definition(shop, "user_features_backfill")
        .drop_null()
        .sort_by("run_date")
        .to_pandas()
    )
    unscaled = history.drop(columns=["run_date", "user_id"]).to_numpy(float)
    is_latest = history.run_date == history.run_date.max()
    centers = fit_segments(
        user_vectors(spark.createDataFrame(history[is_latest]).drop("run_date"))
    ).centers
    labels = pairwise_distances(
        standardize_points(unscaled, unscaled[is_latest]), centers
    ).argmin(axis=1)
    previous_clusters, expected = {}, Counter()
    for run_date, user_id, cluster in zip(
        history.run_date, history.user_id, labels, strict=True
    ):
        expected[run_date, previous_clusters.get(user_id), cluster] += 1
        previous_clusters[user_id] = cluster
    assert {
        tuple(transition): user_count
        for *transition, user_count in queries.segment_moves(spark, shop).collect()
    } == expected


def test_segment_transitions_are_independent_of_history_partitioning(
    spark, monkeypatch, odd_folder
):
    expected = queries.segment_moves(spark, odd_folder).toArrow()
    history_dfs = []
    original_checkpoint = queries.checkpoint
    monkeypatch.setattr(summaries, "TASK_FACTS", 100, raising=False)
    monkeypatch.setattr(
        queries,
        "checkpoint",
        lambda df: history_dfs.append(df.alias("copy")) or original_checkpoint(df),
    )
    assert_same_rows(queries.segment_moves(spark, odd_folder), expected)
    assert (
        max(collect_operator_metrics(history_dfs[0], "Exchange", "numPartitions"))
        > spark.sparkContext.defaultParallelism
    )


def test_no_segments_without_existing_users(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, {"source_events": [event(1, make_timestamp(days=1))]}
    )
    assert queries.cluster_assign_after_sync(spark, data_dir).collect() == [
        ("ann", None, None, None)
    ]
    assert queries.kmeans_warm_refresh(spark, data_dir).collect() == [
        ("ann", None, None)
    ]
    for query in (
        queries.kmeans_clusters,
        queries.kmeans_choose_k,
        queries.cluster_profiles,
        queries.cluster_silhouette,
        queries.cluster_stability,
        queries.segment_moves,
        queries.cluster_business_metrics,
        queries.cluster_neighbors_export,
        queries.embedding_cluster_neighbors,
    ):
        assert query(spark, data_dir).collect() == []
