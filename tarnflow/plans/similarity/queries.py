"""Entry points for nearest-neighbor searches and PCA projections on the users in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.operators.pca import principal_components
from tarnflow.plans.inputs import read_requests, read_users
from tarnflow.plans.layers import Layers
from tarnflow.plans.similarity import isolation, lists, tiers
from tarnflow.plans.similarity.report import analyze_similarity, sample_neighbor_lists


def user_similarity_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full similarity report and return its summary of the most isolated and most central users."""
    return analyze_similarity(
        read_users(spark, data_dir), Layers.scratch(spark).user_map
    )


def similarity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most isolated and most central users and the mean neighbor distance, without running the full report."""
    return isolation.summarize_scores(knn_mean_distance(spark, data_dir))


def sample_user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbor lists of the three sample users in the similarity report."""
    return sample_neighbor_lists(read_users(spark, data_dir))


def knn_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five exact nearest neighbors, including the self-match."""
    return lists.neighbor_lists(read_users(spark, data_dir))


def nearest_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's nearest neighbor, excluding the self-match."""
    return lists.with_nearest_neighbor(read_users(spark, data_dir))


def knn_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest neighbors for each request in ``neighbor_requests``."""
    return lists.serve_neighbor_requests(
        read_requests(spark, data_dir), read_users(spark, data_dir)
    )


def knn_mean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's isolation score: the mean distance to their five nearest neighbors."""
    return isolation.isolation_scores(read_users(spark, data_dir))


def isolated_users_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most isolated users, each with their top contributing feature."""
    return isolation.explain_isolated(read_users(spark, data_dir))


def neighbor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities and lookalike accounts as connected components of the mutual kNN graph."""
    return lists.neighbor_groups(knn_self_join(spark, data_dir))


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank free users by their similarity to a pro or enterprise user."""
    return tiers.lookalike_audience(read_users(spark, data_dir))


def knn_tier_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's tier from their five nearest neighbors."""
    return tiers.predict_tiers(read_users(spark, data_dir))


def approx_knn_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate neighbors per user, excluding self, probing fewer cells than the exact search."""
    return lists.approximate_neighbor_lists(read_users(spark, data_dir))


def approx_similarity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the similarity summary without running an exact search for every user."""
    return isolation.estimate_summary(read_users(spark, data_dir))


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each user onto the first two principal components to visualize the user base."""
    users = read_users(spark, data_dir)
    return principal_components(users).project(users)


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance ratio of each of the first two principal components."""
    return principal_components(read_users(spark, data_dir)).explained_variance(spark)
