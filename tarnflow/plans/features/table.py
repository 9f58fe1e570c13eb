"""The user feature table (20 numeric features and 23 one-hot flags) and the jobs that maintain it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tarnflow.functions.categories import flag_name, one_hot_flags
from tarnflow.operators.joins import LookupTable
from tarnflow.operators.ordering import preview
from tarnflow.operators.vectors import Scaling, Vectors, standardize
from tarnflow.plans.features.summaries import (
    CATEGORIES,
    DISTINCT_COUNTS,
    snapshot_summaries,
    user_summaries,
)
from tarnflow.session import show_report
from tarnflow.sources.lake import LoadTable, PartitionedTable, Table

PREVIEW_ROWS = 10

# Numeric features as SQL expressions over the user summary columns. Durations and revenue are averaged over events.
_LIFESPAN_EXPR = "bigint(datediff(last_day, first_day) + 1)"
NUMERIC_FEATURES = {
    "total_events": "events",
    "unique_event_types": "unique_event_types",
    "days_active": "days_active",
    "user_lifespan_days": _LIFESPAN_EXPR,
    "purchase_events": "purchase_events",
    "wishlist_events": "wishlist_events",
    "rating_events": "rating_events",
    "total_sessions": "total_sessions",
    "avg_session_duration_ms": "try_divide(duration_sum, duration_count)",
    "max_session_duration_ms": "duration_max",
    "total_value": "(value_cents * 0.01)::decimal(38,2)",
    "avg_event_value": "try_divide(value_cents, value_count * 100)",
    "revenue_per_event": "value_cents / (events * 100)",
    "device_types_used": "device_types_used",
    "days_since_last_event": "bigint(datediff(today, last_day))",
    "account_age_days": "account_age_max",
    "prev_purchase_count": "earlier_purchases_max",
    "mrr_value": "try_divide(mrr_cents, mrr_count * 100)",
    "events_per_day": f"events / {_LIFESPAN_EXPR}",
    "sessions_per_day": f"total_sessions / {_LIFESPAN_EXPR}",
}
# Maps each (family, value) pair to its one-hot flag column.
FLAG_COLUMNS = {
    (category.family, value): flag_name(category.family, value)
    for category in CATEGORIES.values()
    for value in category.flagged_values
}


def user_features(gold: DataFrame, run_date: date | None = None) -> DataFrame:
    """Compute one feature row per user, grouping anonymous visitors under a null ``user_id``.

    Recency is relative to ``run_date``, which defaults to today.
    """
    return derive_features(user_summaries(gold), lit(run_date or date.today()))


def derive_features(summaries: DataFrame, run_date: Column) -> DataFrame:
    """Derive features from user summaries. Features with no input data default to 0."""
    key_columns = summaries.drop("totals", *DISTINCT_COUNTS, *CATEGORIES).columns
    mode_exprs = [f"{name}.value AS {name}" for name in CATEGORIES]
    flattened_df = summaries.withColumn("today", run_date).selectExpr(
        *key_columns, "today", "totals.*", *DISTINCT_COUNTS, *mode_exprs
    )
    numeric_columns = [
        expr(f"{expression} AS {name}") for name, expression in NUMERIC_FEATURES.items()
    ]
    return flattened_df.select(
        *key_columns, *numeric_columns, *category_flags()
    ).fillna(0, list(NUMERIC_FEATURES))


def category_flags() -> list[Column]:
    """Build the 23 one-hot flags from columns holding a user's most frequent value per category."""
    return [
        flag
        for name, category in CATEGORIES.items()
        for flag in one_hot_flags(name, category.family, category.flagged_values)
    ]


def user_vectors(features: DataFrame, scaling: Scaling | None = None) -> Vectors:
    """Build standardized feature vectors for non-anonymous users. Every column except ``user_id`` is a feature."""
    return standardize(features.where("user_id IS NOT NULL"), "user_id", scaling)


def rebuild_features(
    gold: DataFrame, table: Table, run_date: date | None = None, **bookmark: object
) -> None:
    """Recompute and overwrite the feature table, then show a preview."""
    run_date = run_date or date.today()
    table.replace(user_features(gold, run_date), run_date=run_date, **bookmark)
    show_report("user_features", preview(table.read(), "user_id", count=PREVIEW_ROWS))


def update_features(
    gold: LoadTable, table: Table, run_date: date | None = None
) -> None:
    """Recompute features for users with events in new gold loads, and advance other users' recency to ``run_date``."""
    run_date = run_date or date.today()
    backlog = gold.backlog(table)
    events_df = gold.read(until=backlog.until)
    if backlog.needs_rebuild:
        rebuild_features(events_df, table, run_date, **backlog.bookmark)
        return
    active_users = LookupTable(backlog.read().select("user_id").distinct(), "user_id")
    elapsed_days = (run_date - date.fromisoformat(table.properties()["run_date"])).days
    recency = col("days_since_last_event") + when(
        col("days_active") > 0, elapsed_days
    ).otherwise(0)
    inactive_df = active_users.join(table.read(), "anti").withColumn(
        "days_since_last_event", recency
    )
    recomputed_df = user_features(active_users.join(events_df, "semi"), run_date)
    table.replace(
        inactive_df.unionByName(recomputed_df), run_date=run_date, **backlog.bookmark
    )


def features_as_of(gold: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Compute point-in-time features as of the start of each run date, in a single pass over the events."""
    run_dates = sorted(set(run_dates))
    first_run_date = coalesce(
        *[when(col("ts").cast("date") < run_date, run_date) for run_date in run_dates]
    )
    events_df = gold.withColumn("run_date", first_run_date).where(
        "run_date IS NOT NULL"
    )
    return derive_features(
        snapshot_summaries(events_df, "run_date", run_dates), col("run_date")
    )


def backfill_features(
    gold: DataFrame, history: PartitionedTable, run_dates: Sequence[date]
) -> None:
    """Backfill features for past run dates, leaving the other partitions of ``history`` unchanged."""
    history.replace_partitions(features_as_of(gold, run_dates), run_dates)
