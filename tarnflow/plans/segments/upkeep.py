"""Keep segments consistent across syncs by assigning users with a saved model or refitting with a warm start."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_min,
    avg,
    count,
    lag,
    lit,
    posexplode,
    struct,
    zip_with,
)

from tarnflow.functions.literals import constant_array
from tarnflow.functions.numbers import rounded_sort_key
from tarnflow.operators.kmeans import center_distances, nearest_center, refit_kmeans
from tarnflow.operators.neighbors import TIE_DECIMALS
from tarnflow.operators.vectors import Scaling, assemble_vectors
from tarnflow.plans.features.table import user_vectors
from tarnflow.plans.segments.clusters import fit_segments
from tarnflow.session import checkpoint, create_small_dataframe
from tarnflow.sources.lake import Table

_MODEL_SCHEMA = (
    "features array<string>, means array<double>, deviations array<double>, users bigint, "
    "clusters array<int>, centers array<array<double>>"
)


def store_segments(
    features: DataFrame, model_table: Table, membership_table: Table
) -> None:
    """Fit the segments, then save the assignments and a single model row with the feature order, scaling and centers."""
    users = user_vectors(features)
    segments = fit_segments(users)
    membership_table.replace(
        users.rows.select("user_id", segments.cluster_of().alias("cluster"))
    )
    _store_model(
        model_table, users.scaling, range(len(segments.centers)), segments.centers
    )


def assign_segments(
    features: DataFrame, model_table: Table, membership_table: Table
) -> DataFrame:
    """Assign users to the nearest saved center using the saved scaling, and include their ``previous_cluster``."""
    scaling, cluster_ids, centers = load_model(model_table)
    users = user_vectors(features, scaling)
    distances = (
        center_distances(centers) if cluster_ids else constant_array([], "double")
    )
    candidates = zip_with(
        "gaps",
        constant_array(cluster_ids, "int"),
        lambda dist, cluster_id: struct(
            rounded_sort_key(dist, TIE_DECIMALS),
            cluster_id.alias("cluster"),
            dist.alias("center_distance"),
        ),
    )
    assignments = users.rows.withColumn("gaps", distances).select(
        "user_id", array_min(candidates).alias("nearest")
    )
    return _with_previous_cluster(assignments, membership_table).select(
        "user_id", "previous_cluster", "nearest.cluster", "nearest.center_distance"
    )


def refit_segments(
    features: DataFrame, model_table: Table, membership_table: Table
) -> DataFrame:
    """Warm-start k-means from the current mean vector of each segment's saved members, keeping cluster IDs stable.

    Saves the new model and assignments, and returns each user's ``previous_cluster`` and ``cluster``.
    """
    users = user_vectors(features)
    previous_assignments = _with_previous_cluster(users.rows, membership_table)
    feature_means = sorted(
        previous_assignments.where("previous_cluster IS NOT NULL")
        .select("previous_cluster", posexplode("vector"))
        .groupBy("previous_cluster", "pos")
        .agg(avg("col").alias("mean"))
        .collect()
    )
    if not feature_means:
        return previous_assignments.selectExpr(
            "user_id", "previous_cluster", "previous_cluster AS cluster"
        )
    cluster_ids = sorted({row.previous_cluster for row in feature_means})
    segments = refit_kmeans(
        users,
        np.array([row.mean for row in feature_means]).reshape(len(cluster_ids), -1),
    )
    cluster = constant_array(cluster_ids, "int")[segments.cluster_of()]
    assignments = checkpoint(
        previous_assignments.select(
            "user_id", "previous_cluster", cluster.alias("cluster")
        )
    )
    membership_table.replace(assignments.drop("previous_cluster"))
    _store_model(model_table, users.scaling, cluster_ids, segments.centers)
    return assignments


def segment_transitions(feature_history: DataFrame, model_table: Table) -> DataFrame:
    """Count users per segment transition and ``run_date``. New users have a null ``from_cluster``.

    Every date is scored with the same saved model, so a segment change reflects a change in the user's features.
    """
    scaling, cluster_ids, centers = load_model(model_table)
    snapshots = feature_history.where("user_id IS NOT NULL").withColumn(
        "state", struct("user_id", "run_date")
    )
    cluster = (
        constant_array(cluster_ids, "int")[nearest_center(centers)]
        if cluster_ids
        else lit(None).cast("int")
    )
    assignments = scaling.apply(
        assemble_vectors(snapshots, "state", scaling.features)
    ).select("state.*", cluster.alias("to_cluster"))
    previous_cluster = lag("to_cluster").over(
        Window.partitionBy("user_id").orderBy("run_date")
    )
    transitions = assignments.withColumn("from_cluster", previous_cluster).groupBy(
        "run_date", "from_cluster", "to_cluster"
    )
    return transitions.agg(count("*").alias("users"))


def load_model(model_table: Table) -> tuple[Scaling, list[int], np.ndarray]:
    """Load the saved scaling, cluster IDs and cluster centers."""
    *scaling_params, cluster_ids, centers = model_table.read().first()
    return Scaling(*scaling_params), cluster_ids, np.array(centers)


def _store_model(
    model_table: Table,
    scaling: Scaling,
    cluster_ids: Sequence[int],
    centers: np.ndarray,
) -> None:
    record = (
        scaling.features,
        scaling.means,
        scaling.deviations,
        scaling.count,
        list(cluster_ids),
        centers.tolist(),
    )
    model_table.replace(
        create_small_dataframe(model_table.spark, [record], _MODEL_SCHEMA)
    )


def _with_previous_cluster(df: DataFrame, membership_table: Table) -> DataFrame:
    return df.join(
        membership_table.read().withColumnRenamed("cluster", "previous_cluster"),
        "user_id",
        "left",
    )
