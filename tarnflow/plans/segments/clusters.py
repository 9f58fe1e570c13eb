"""Cluster users into segments and profile each segment."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, forall, try_divide

from tarnflow.functions.literals import constant_array
from tarnflow.functions.numbers import coalesce_zero
from tarnflow.operators.joins import LookupTable
from tarnflow.operators.kmeans import (
    Clustering,
    center_distances,
    fit_kmeans,
    nearest_center,
)
from tarnflow.operators.vectors import Vectors, standardize_vectors
from tarnflow.plans.metrics.measures import (
    VISITOR_COLUMNS,
    additive_measures,
    purchase_events,
    unique_sessions,
)
from tarnflow.plans.similarity.lists import with_nearest_neighbor
from tarnflow.session import checkpoint, create_small_dataframe
from tarnflow.sources.lake import Table

log = logging.getLogger(__name__)

NUM_SEGMENTS = 5


def fit_segments(users: Vectors) -> Clustering:
    """Fit k-means with five clusters, keeping the best of ten initializations."""
    segments = fit_kmeans(users, NUM_SEGMENTS)
    log.info("clustered %d rows by %d features", users.count, len(users.features))
    log.info("rows per cluster: %s", dict(enumerate(segments.sizes.tolist())))
    return segments


def members(users: Vectors, segments: Clustering) -> DataFrame:
    """Return each user's assigned ``cluster`` and distance to its center."""
    assignments = users.rows.withColumn("cluster", segments.cluster_of())
    distance = center_distances(segments.centers)[col("cluster")]
    return assignments.select(users.key, "cluster", distance.alias("center_distance"))


def clusters_with_neighbors(vectors: Vectors) -> DataFrame:
    """Return each row's cluster and its nearest neighbor, which may belong to another cluster."""
    return with_nearest_neighbor(
        vectors.with_column("cluster", fit_segments(vectors).cluster_of())
    )


def export_clusters(users: Vectors, export_table: Table) -> None:
    """Write :func:`clusters_with_neighbors` to a new Parquet directory that replaces the previous export."""
    export_table.replace(clusters_with_neighbors(users))
    log.info("exported %s to %s", export_table.name, export_table.folder())


def embedding_vectors(df: DataFrame, key: str, column: str, dim: int) -> Vectors:
    """Standardize embeddings with exactly ``dim`` values, all finite, and drop the other rows."""
    embeddings = df.select(key, col(column).cast("array<double>").alias("vector"))
    is_valid = (F.size("vector") == dim) & forall(
        "vector", lambda value: F.abs(value) < float("inf")
    )
    return standardize_vectors(
        embeddings.where(is_valid), key, [f"{column}_{index}" for index in range(dim)]
    )


def profiles(users: Vectors, segments: Clustering) -> DataFrame:
    """Return each segment's size and feature means, in both original and standardized units."""
    records = [
        (cluster, feature, int(size), float(mean_value), float(mean_z))
        for cluster, (size, center) in enumerate(
            zip(segments.sizes, segments.centers, strict=True)
        )
        for feature, mean_value, mean_z in zip(
            users.features, users.scaling.restore(center), center, strict=True
        )
    ]
    schema = (
        "cluster int, feature string, users bigint, mean_value double, mean_z double"
    )
    return create_small_dataframe(users.spark, records, schema)


def business_metrics(
    gold: DataFrame, users: Vectors, segments: Clustering
) -> DataFrame:
    """Aggregate events, sessions, purchases and value by segment, assigning each user to the nearest center."""
    cluster_lookup = LookupTable(
        users.rows.select("user_id", nearest_center(segments.centers).alias("cluster")),
        "user_id",
    )
    session_totals = (
        gold.where("user_id IS NOT NULL")
        .groupBy(*VISITOR_COLUMNS)
        .agg(*additive_measures(), purchase_events())
    )
    return (
        cluster_lookup.join(checkpoint(session_totals))
        .groupBy("cluster")
        .agg(
            constant_array(segments.centers, "array<double>")[col("cluster")].alias(
                "center"
            ),
            count_distinct("user_id").alias("users"),
            F.sum("total_events").alias("total_events"),
            unique_sessions(),
            F.sum("purchase_events").alias("purchase_events"),
            coalesce_zero(F.sum("total_value")).alias("total_value"),
            try_divide(F.sum("total_duration_ms"), F.sum("timed_events")).alias(
                "avg_duration_ms"
            ),
        )
    )
