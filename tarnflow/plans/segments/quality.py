"""Evaluate clustering quality: choice of k, cluster separation and stability."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tarnflow.functions.hashing import hash_fraction
from tarnflow.functions.literals import constant_array
from tarnflow.operators.kmeans import (
    SEED,
    Clustering,
    center_distances,
    fit_kmeans,
    fit_kmeans_range,
)
from tarnflow.operators.vectors import Vectors
from tarnflow.session import run_concurrently, create_small_dataframe

CLUSTER_COUNTS = range(2, 11)
NUM_REFITS = 8
# Jaccard thresholds for counting a cluster as recovered (>=) or dissolved (<=) (Hennig, 2007).
RECOVERED_OVERLAP_THRESHOLD = 0.75
DISSOLVED_OVERLAP_THRESHOLD = 0.5


def compare_cluster_counts(
    users: Vectors, ks: Sequence[int] = CLUSTER_COUNTS
) -> DataFrame:
    """Return the fitted clusters and ``inertia`` for each k, skipping any k with too few distinct vectors."""
    records = [
        (
            k,
            cluster,
            int(model.sizes[cluster]),
            model.centers[cluster].tolist(),
            model.squared_errors[cluster],
            model.inertia,
        )
        for k, model in zip(ks, fit_kmeans_range(users, ks), strict=True)
        if len(model.centers) == k
        for cluster in range(k)
    ]
    schema = "k int, cluster int, users bigint, center array<double>, squared_error double, inertia double"
    return create_small_dataframe(users.spark, records, schema)


def silhouettes(users: Vectors, segments: Clustering) -> DataFrame:
    """Compute each user's silhouette score (-1 to 1) and next-best segment.

    The mean squared distance to a cluster's members equals the squared distance to its center plus
    the within-cluster variance, so no pairwise distances between users are needed.
    """
    variances = constant_array(segments.squared_errors / segments.sizes, "double")
    costs = zip_with(
        center_distances(segments.centers),
        variances,
        lambda distance, variance: distance**2 + variance,
    )
    assignments = users.rows.select(
        users.key, segments.cluster_of().alias("cluster"), costs.alias("costs")
    )

    cluster = col("cluster")
    cluster_size = constant_array(segments.sizes, "bigint")[cluster]
    intra_cost = try_divide(col("costs")[cluster] * cluster_size, cluster_size - 1)
    next_best = array_min(
        transform(
            "costs",
            lambda cost, index: when(
                index != cluster, struct(cost.alias("cost"), index.alias("cluster"))
            ),
        )
    )
    score = coalesce(
        try_divide(
            next_best["cost"] - intra_cost, greatest(intra_cost, next_best["cost"])
        ),
        lit(0.0),
    )
    return assignments.select(
        users.key,
        cluster,
        next_best["cluster"].alias("next_cluster"),
        score.alias("silhouette"),
    )


def stability(
    users: Vectors, segments: Clustering, refits: int = NUM_REFITS
) -> DataFrame:
    """Measure each segment's stability by refitting k-means on random 50% subsamples of the users.

    Each refit uses its own subsample and seed, then assigns all users to clusters. A segment's score
    is its Jaccard similarity to the refit's best-matching cluster, where 1 means identical membership.
    """

    def fit_subsample(refit_index: int) -> Clustering:
        subsample = users.where(
            hash_fraction(users.key, lit(f"refit {refit_index}")) < 0.5
        )
        return fit_kmeans(
            subsample if subsample.count else users,
            len(segments.centers),
            seed=SEED + 1 + refit_index,
        )

    refit_labels = array(
        *[
            model.cluster_of()
            for model in run_concurrently(users.spark, fit_subsample, range(refits))
        ]
    )
    overlap_counts = (
        users.rows.select(
            segments.cluster_of().alias("cluster"),
            posexplode(refit_labels).alias("refit", "match"),
        )
        .groupBy("refit", "cluster", "match")
        .agg(count("*").alias("shared"))
    )
    size, match_size = (
        F.sum("shared").over(Window.partitionBy("refit", column))
        for column in ("cluster", "match")
    )
    best_overlaps = (
        overlap_counts.withColumns(
            {
                "users": size,
                "overlap": col("shared") / (size + match_size - col("shared")),
            }
        )
        .groupBy("cluster", "users", "refit")
        .agg(F.max("overlap").alias("overlap"))
    )
    return best_overlaps.groupBy("cluster", "users").agg(
        count("*").alias("refits"),
        avg("overlap").alias("mean_overlap"),
        F.min("overlap").alias("min_overlap"),
        count_if(col("overlap") >= RECOVERED_OVERLAP_THRESHOLD).alias(
            "times_recovered"
        ),
        count_if(col("overlap") <= DISSOLVED_OVERLAP_THRESHOLD).alias(
            "times_dissolved"
        ),
    )
