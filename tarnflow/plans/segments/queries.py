"""Entry points for the clustering jobs and reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.plans.features.summaries import FEATURE_INPUTS
from tarnflow.plans.features.table import features_as_of, user_features, user_vectors
from tarnflow.plans.inputs import (
    BACKFILL_DATES,
    SNAPSHOT_DATE,
    read_features_around_sync,
    read_gold,
    read_users,
    create_gold_lake,
)
from tarnflow.plans.layers import Layers
from tarnflow.plans.segments import clusters, quality, upkeep
from tarnflow.session import checkpoint, create_small_dataframe
from tarnflow.sources.files import publish_parquet, read_table
from tarnflow.sources.lake import Lake

EMBEDDING_DIM = 64


def cluster_neighbors_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's cluster and nearest neighbor as Parquet and return the exported rows."""
    export_table = Layers.scratch(spark).cluster_neighbors
    clusters.export_clusters(read_users(spark, data_dir), export_table)
    return export_table.read()


def export_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish clusters and neighbors to the same path before and after a sync, then read back the final output."""
    path = f"{Lake.scratch(spark).root}/cluster_neighbors"
    for features in read_features_around_sync(spark, data_dir, SNAPSHOT_DATE):
        publish_parquet(clusters.clusters_with_neighbors(user_vectors(features)), path)
    return spark.read.parquet(path)


def embedding_cluster_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster and nearest neighbor of each valid row in ``embeddings``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return clusters.clusters_with_neighbors(
        clusters.embedding_vectors(embeddings, "vec_id", "embedding", EMBEDDING_DIM)
    )


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five segments and return each user's segment and distance to its center."""
    users = read_users(spark, data_dir)
    return clusters.members(users, clusters.fit_segments(users))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each segment."""
    sizes = clusters.fit_segments(read_users(spark, data_dir)).sizes
    return create_small_dataframe(
        spark, list(enumerate(sizes.tolist())), "cluster int, users bigint"
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size and feature means."""
    users = read_users(spark, data_dir)
    return clusters.profiles(users, clusters.fit_segments(users))


def cluster_business_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, sessions, purchases and value by user segment."""
    gold = create_gold_lake(spark, data_dir, *FEATURE_INPUTS).gold.read()
    users = user_vectors(user_features(gold, SNAPSHOT_DATE))
    return clusters.business_metrics(gold, users, clusters.fit_segments(users))


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for k from 2 to 10 to evaluate the choice of five segments."""
    return quality.compare_cluster_counts(read_users(spark, data_dir))


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's silhouette score and next-best segment."""
    users = read_users(spark, data_dir)
    return quality.silhouettes(users, clusters.fit_segments(users))


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each segment's stability across different seeds and user subsamples."""
    users = read_users(spark, data_dir)
    return quality.stability(users, clusters.fit_segments(users))


def cluster_assign_after_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the current segments, then assign users to them after the next sync without refitting."""
    layers, features = _segments_before_sync(spark, data_dir)
    return upkeep.assign_segments(features, layers.segment_model, layers.segments)


def kmeans_warm_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's segment before the next sync and after a warm-start refit."""
    layers, features = _segments_before_sync(spark, data_dir)
    return upkeep.refit_segments(features, layers.segment_model, layers.segments)


def segment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month segment transitions, using a model fitted on the current snapshot."""
    layers = Layers.scratch(spark)
    feature_history = checkpoint(
        features_as_of(read_gold(spark, data_dir, *FEATURE_INPUTS), BACKFILL_DATES)
    )
    current_features = feature_history.where(
        feature_history.run_date == SNAPSHOT_DATE
    ).drop("run_date")
    upkeep.store_segments(current_features, layers.segment_model, layers.segments)
    return upkeep.segment_transitions(feature_history, layers.segment_model)


def _segments_before_sync(
    spark: SparkSession, data_dir: str
) -> tuple[Layers, DataFrame]:
    """Return a scratch lake with segments fitted on the users in bronze, along with the post-sync features."""
    layers, (features_before, features_after) = Layers.scratch(
        spark
    ), read_features_around_sync(spark, data_dir, SNAPSHOT_DATE)
    upkeep.store_segments(features_before, layers.segment_model, layers.segments)
    return layers, features_after
