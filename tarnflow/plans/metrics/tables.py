"""The five business metric tables and the job that writes them.

Null grouping keys form their own group, and events are not deduplicated. Each table's ``sort_rank``
defines its report order, since stored rows are unordered.
"""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, lit

from tarnflow.events import COHORT_LABELS
from tarnflow.functions.categories import label_position
from tarnflow.operators.ordering import SINGLE_WINDOW_ROWS, rank_descending, sort_report
from tarnflow.plans.layers import Layers
from tarnflow.plans.metrics import groups
from tarnflow.plans.metrics.groups import SharedMeasures, aggregate_measures
from tarnflow.session import run_concurrently, show_report


def revenue_by_tier(gold: DataFrame | SharedMeasures) -> DataFrame:
    """Aggregate users, MRR and events by tier. MRR is summed and averaged over events, not users."""
    metrics = aggregate_measures(gold, groups.BY_TIER).withColumnRenamed(
        "user_attributes_tier", "tier"
    )
    return rank_descending(metrics, "total_mrr", "sort_rank")


def engagement_by_device(gold: DataFrame | SharedMeasures) -> DataFrame:
    """Aggregate sessions, users, duration and value by device. Duration is averaged over events, not sessions."""
    column_mapping = {
        "payload_device_type": "device",
        "avg_duration_ms": "avg_session_duration_ms",
        "total_value": "total_event_value",
    }
    metrics = aggregate_measures(gold, groups.BY_DEVICE).withColumnsRenamed(
        column_mapping
    )
    return rank_descending(metrics, "unique_sessions", "sort_rank")


def ab_variant_performance(gold: DataFrame | SharedMeasures) -> DataFrame:
    """Aggregate events, reach, value and duration by experiment variant and event type, ranked within each variant."""
    column_mapping = {"metadata_ab_variant": "variant", "total_events": "event_count"}
    metrics = aggregate_measures(gold, groups.BY_VARIANT).withColumnsRenamed(
        column_mapping
    )
    return rank_descending(metrics, "event_count", "sort_rank", within=["variant"])


def page_performance(gold: DataFrame) -> DataFrame:
    """Aggregate traffic, reach, duration and value by page."""
    column_mapping = {"payload_page": "page", "total_value": "total_value_generated"}
    metrics = aggregate_measures(gold, groups.BY_PAGE).withColumnsRenamed(
        column_mapping
    )
    return rank_descending(metrics, "unique_users", "sort_rank")


def user_lifecycle(gold: DataFrame | SharedMeasures) -> DataFrame:
    """Aggregate users, MRR and engagement by account-age cohort. Users count in every cohort they have events in."""
    metrics = aggregate_measures(gold, groups.BY_COHORT).withColumnRenamed(
        "unique_sessions", "total_sessions"
    )
    return metrics.withColumn(
        "sort_rank", label_position(col("user_age_cohort"), COHORT_LABELS)
    )


class MetricTable(NamedTuple):
    build: Callable[..., DataFrame]
    report_order: tuple[str, ...]
    # Maps this table's column names to the common schema used to union all tables.
    stacked_names: dict[str, str]
    # Row limit for the report; None shows all rows.
    shown_rows: int | None = None
    # Whether the table can be built from SharedMeasures.
    shares_scans: bool = True


METRIC_TABLES = {
    "revenue_by_tier": MetricTable(
        revenue_by_tier,
        ("sort_rank", "tier"),
        {"tier": "group_value", "avg_mrr_per_user": "avg_mrr"},
    ),
    "engagement_by_device": MetricTable(
        engagement_by_device,
        ("sort_rank", "device"),
        {
            "device": "group_value",
            "avg_session_duration_ms": "avg_duration_ms",
            "total_event_value": "total_value",
        },
    ),
    "ab_variant_performance": MetricTable(
        ab_variant_performance,
        ("variant", "sort_rank", "event_type"),
        {"variant": "group_value", "event_count": "total_events"},
        shown_rows=10,
    ),
    "page_performance": MetricTable(
        page_performance,
        ("sort_rank", "page"),
        {"page": "group_value", "total_value_generated": "total_value"},
        shares_scans=False,
    ),
    "user_lifecycle": MetricTable(
        user_lifecycle,
        ("sort_rank",),
        {"user_age_cohort": "group_value", "total_sessions": "unique_sessions"},
    ),
}
STACKED_COLUMNS = (
    "metric_table",
    "group_value",
    "event_type",
    "total_events",
    "unique_users",
    "unique_sessions",
    "avg_event_value",
    "avg_duration_ms",
    "total_value",
    "total_mrr",
    "avg_mrr",
)


def refresh_metrics(layers: Layers) -> None:
    """Rebuild all five tables from the same gold snapshot and display each in report order."""
    gold = layers.gold.read(until=layers.gold.last_load())
    shared_measures = SharedMeasures(gold)

    def rebuild_table(name: str) -> int:
        spec = METRIC_TABLES[name]
        observation = Observation()
        metrics = spec.build(shared_measures if spec.shares_scans else gold)
        layers.metric(name).replace(
            metrics.observe(observation, count("*").alias("rows"))
        )
        return observation.get["rows"]

    row_counts = run_concurrently(gold.sparkSession, rebuild_table, METRIC_TABLES)
    for (name, spec), row_count in zip(METRIC_TABLES.items(), row_counts, strict=True):
        stored_df = layers.metric(name).read()
        # A multi-partition sort scans the table twice, first to sample the range partition boundaries.
        report = sort_report(
            stored_df.coalesce(1) if row_count <= SINGLE_WINDOW_ROWS else stored_df,
            *spec.report_order
        )
        show_report(name, report.limit(spec.shown_rows) if spec.shown_rows else report)


def stacked_metrics(layers: Layers) -> DataFrame:
    """Union all five stored tables under a common schema, filling missing measures with null."""
    metric_dfs = [
        layers.metric(name)
        .read()
        .withColumnsRenamed(spec.stacked_names)
        .withColumn("metric_table", lit(name))
        for name, spec in METRIC_TABLES.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    ).select(*STACKED_COLUMNS)
