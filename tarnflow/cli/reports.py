"""Commands that run a named report or query against lake tables or a data directory."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tarnflow.catalog import all_queries
from tarnflow.plans.features import diagnostics
from tarnflow.plans.features.summaries import modal_categories
from tarnflow.plans.features.table import user_vectors
from tarnflow.plans.gold.quality import field_agreement, field_quality, key_inventory
from tarnflow.plans.layers import Layers
from tarnflow.plans.metrics import (
    cohorts,
    engagement,
    estimates,
    experiments,
    purchases,
    revenue,
)
from tarnflow.plans.segments import clusters, quality
from tarnflow.plans.similarity import isolation, lists, tiers

MAX_DISPLAY_ROWS = 50

BRONZE_REPORTS = {
    "json_field_quality": field_quality,
    "json_key_inventory": key_inventory,
}
GOLD_REPORTS = {
    "current_mrr_by_tier": revenue.current_mrr_by_tier,
    "tier_changes": revenue.tier_changes,
    "purchase_funnel": purchases.purchase_funnel,
    "purchase_attribution": purchases.purchase_attribution,
    "duplicate_field_agreement": field_agreement,
    "session_engagement_by_device": engagement.session_engagement_by_device,
    "rolling_active_users": engagement.rolling_active_users,
    "metrics_cube": engagement.metrics_cube,
    "ab_conversion_test": experiments.conversion_test,
    "signup_cohort_retention": cohorts.signup_cohort_retention,
    "top_pages_by_cohort": cohorts.top_pages_by_cohort,
    "approx_page_performance": estimates.estimated_page_performance,
    "approx_duration_percentiles": estimates.duration_percentiles,
    "user_modal_categories": modal_categories,
    "one_hot_coverage": lambda gold_df: diagnostics.flag_coverage(
        modal_categories(gold_df)
    ),
}
USER_REPORTS = {
    "feature_correlations": diagnostics.feature_correlations,
    "knn_self_join": lists.neighbor_lists,
    "approx_knn_self_join": lists.approximate_neighbor_lists,
    "neighbor_groups": lambda users: lists.neighbor_groups(lists.neighbor_lists(users)),
    "knn_mean_distance": isolation.isolation_scores,
    "isolated_users_explained": isolation.explain_isolated,
    "approx_similarity_summary": isolation.estimate_summary,
    "lookalike_audience": tiers.lookalike_audience,
    "knn_tier_prediction": tiers.predict_tiers,
    "kmeans_choose_k": quality.compare_cluster_counts,
}
SEGMENT_REPORTS = {
    "cluster_profiles": clusters.profiles,
    "cluster_silhouette": quality.silhouettes,
    "cluster_stability": quality.stability,
}


def report(layers: Layers, name: str, output: str | None) -> None:
    """Compute a report from the lake's bronze, gold or feature table."""
    report_fn = _resolve_choice(
        name, BRONZE_REPORTS | GOLD_REPORTS | USER_REPORTS | SEGMENT_REPORTS
    )
    if name in BRONZE_REPORTS:
        report_df = report_fn(layers.bronze.read())
    elif name in GOLD_REPORTS:
        report_df = report_fn(layers.gold.read())
    else:
        users = user_vectors(layers.features.read())
        report_df = (
            report_fn(users)
            if name in USER_REPORTS
            else report_fn(users, clusters.fit_segments(users))
        )
    write_or_show(report_df, output)


def query(layers: Layers, name: str, source: str, output: str | None) -> None:
    """Run a query on a directory of Parquet tables. Does not require or modify a lake."""
    write_or_show(_resolve_choice(name, all_queries())(layers.spark, source), output)


def write_or_show(df: DataFrame, output: str | None = None) -> None:
    """Write the whole result to a folder that does not exist yet, or else show its first rows."""
    if output:
        df.write.parquet(output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=80)


def _resolve_choice(
    name: str, choices: Mapping[str, Callable[..., DataFrame]]
) -> Callable[..., DataFrame]:
    if name not in choices:
        raise SystemExit(f"{name!r} is not one of: {', '.join(sorted(choices))}")
    return choices[name]
