"""Run the feature jobs and diagnostics on a data directory as of its snapshot date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tarnflow.operators.ordering import preview
from tarnflow.operators.vectors import assemble_vectors
from tarnflow.plans.features import diagnostics, table
from tarnflow.plans.features.families import required_gold_columns, build_feature_family
from tarnflow.plans.features.summaries import (
    CATEGORY_COLUMNS,
    FEATURE_INPUTS,
    modal_categories,
)
from tarnflow.plans.inputs import (
    BACKFILL_DATES,
    LAST_SYNC_DATE,
    SNAPSHOT_DATE,
    append_new_gold,
    read_features,
    read_features_around_sync,
    read_gold,
    read_users,
    create_gold_lake,
)
from tarnflow.plans.layers import Layers


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table, with 20 numeric features and 23 one-hot flags per user."""
    features = Layers.scratch(spark).features
    table.rebuild_features(
        read_gold(spark, data_dir, *FEATURE_INPUTS), features, SNAPSHOT_DATE
    )
    return features.read()


def user_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table as of the last sync date, then update it by recomputing only users with new events."""
    layers = create_gold_lake(spark, data_dir, *FEATURE_INPUTS)
    table.update_features(layers.gold, layers.features, LAST_SYNC_DATE)
    append_new_gold(layers, data_dir)
    table.update_features(layers.gold, layers.features, SNAPSHOT_DATE)
    return layers.features.read()


def user_features_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return point-in-time feature snapshots for the first day of each month."""
    history = Layers.scratch(spark).feature_history
    table.backfill_features(
        read_gold(spark, data_dir, *FEATURE_INPUTS), history, BACKFILL_DATES
    )
    return history.read().selectExpr("run_date", "* EXCEPT (run_date)")


def user_modal_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most frequent tier, country, variant, device and source, before one-hot encoding."""
    return modal_categories(read_gold(spark, data_dir, "user_id", *CATEGORY_COLUMNS))


def user_category_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most frequent categories as 23 one-hot flags."""
    return user_modal_categories(spark, data_dir).select(
        "user_id", *table.category_flags()
    )


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's event count, distinct event type count, active days and lifespan."""
    names = ("total_events", "unique_event_types", "days_active", "user_lifespan_days")
    return _read_feature_family(spark, data_dir, *names)


def user_event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's purchase, wishlist and rating event counts."""
    return _read_feature_family(
        spark, data_dir, "purchase_events", "wishlist_events", "rating_events"
    )


def user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's session count, mean and maximum event duration, and number of device types."""
    names = (
        "total_sessions",
        "avg_session_duration_ms",
        "max_session_duration_ms",
        "device_types_used",
    )
    return _read_feature_family(spark, data_dir, *names)


def user_monetary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's total value, mean over events with a non-null value, and mean over all events."""
    return _read_feature_family(
        spark, data_dir, "total_value", "avg_event_value", "revenue_per_event"
    )


def user_recency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's days since last event, account age, previous purchase count and monthly recurring revenue."""
    names = (
        "days_since_last_event",
        "account_age_days",
        "prev_purchase_count",
        "mrr_value",
    )
    return _read_feature_family(spark, data_dir, *names)


def user_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's events and sessions per day, averaged over their lifespan."""
    return _read_feature_family(spark, data_dir, "events_per_day", "sessions_per_day")


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the feature table, ordered by ``user_id``."""
    return preview(read_features(spark, data_dir), "user_id")


def feature_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table's row count and feature count."""
    users = read_gold(spark, data_dir, "user_id").distinct()
    num_features = len(table.NUMERIC_FEATURES) + len(table.FLAG_COLUMNS)
    return users.agg(
        count("*").alias("user_count"), lit(num_features).alias("feature_count")
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each user's unscaled features into one vector."""
    features = read_features(spark, data_dir)
    return assemble_vectors(features, "user_id", features.columns[1:])


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 43 features for each non-null ``user_id``, scaled to zero mean and unit variance."""
    return read_users(spark, data_dir).as_columns()


def one_hot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per category, showing which categories have no one-hot flag."""
    return diagnostics.flag_coverage(user_modal_categories(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's scaling statistics on the last sync date with those after the next sync."""
    baseline, current = read_features_around_sync(spark, data_dir, LAST_SYNC_DATE)
    return diagnostics.feature_drift(
        table.user_vectors(baseline).scaling, table.user_vectors(current)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations to find redundant features that are double-counted in distances."""
    return diagnostics.feature_correlations(read_users(spark, data_dir))


def _read_feature_family(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return build_feature_family(
        read_gold(spark, data_dir, *required_gold_columns(names)), names, SNAPSHOT_DATE
    )
