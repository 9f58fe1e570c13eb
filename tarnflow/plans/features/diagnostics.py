"""Feature diagnostics: one-hot coverage, drift and correlation."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, try_divide, when

from tarnflow.operators.pca import covariance
from tarnflow.operators.vectors import Scaling, Vectors
from tarnflow.plans.features.summaries import CATEGORIES
from tarnflow.plans.features.table import FLAG_COLUMNS
from tarnflow.session import checkpoint_with_metrics, create_small_dataframe


def flag_coverage(modal_categories: DataFrame) -> DataFrame:
    """Count users by the modal value of each categorical feature, with the matching one-hot flag, if any."""
    family_cols = [
        col(name).alias(category.family) for name, category in CATEGORIES.items()
    ]
    counts = (
        modal_categories.where("user_id IS NOT NULL")
        .unpivot([], family_cols, "family", "category")
        .groupBy("family", "category")
        .agg(count("*").alias("users"))
    )
    counts, metrics = checkpoint_with_metrics(
        counts, all_users=F.sum("users") / len(family_cols)
    )
    flags = [
        when((col("family") == family) & (col("category") == value), flag)
        for (family, value), flag in FLAG_COLUMNS.items()
    ]
    return counts.withColumns(
        {"user_share": col("users") / metrics["all_users"], "flag": coalesce(*flags)}
    )


def feature_drift(baseline: Scaling, current: Vectors) -> DataFrame:
    """Compare each feature's statistics with a baseline. ``shift`` is the change in mean, in baseline standard deviations."""

    def get_stats(scaling: Scaling, feature: str) -> tuple[float | None, float | None]:
        index = scaling.features.index(feature)
        return (
            (scaling.means[index], scaling.deviations[index])
            if scaling.count
            else (None, None)
        )

    drift = create_small_dataframe(
        current.spark,
        [
            (
                feature,
                *get_stats(baseline, feature),
                *get_stats(current.scaling, feature),
            )
            for feature in current.features
        ],
        "feature string, mean_before double, deviation_before double, mean_after double, deviation_after double",
    )
    return drift.withColumn(
        "shift", try_divide(col("mean_after") - col("mean_before"), "deviation_before")
    )


def feature_correlations(users: Vectors) -> DataFrame:
    """Compute pairwise Pearson correlations, rounded to six decimal places; null if either feature is constant."""
    # The covariance of standardized features is their correlation.
    corr_matrix = covariance(users)
    sorted_features = sorted(
        (feature, index) for index, feature in enumerate(users.features)
    )
    correlations = [
        (
            name_a,
            name_b,
            (
                round(float(corr_matrix[i, j]), 6)
                if corr_matrix[i, i] and corr_matrix[j, j]
                else None
            ),
        )
        for (name_a, i), (name_b, j) in combinations(sorted_features, 2)
    ]
    return create_small_dataframe(
        users.spark,
        correlations,
        "feature_a string, feature_b string, correlation double",
    )
