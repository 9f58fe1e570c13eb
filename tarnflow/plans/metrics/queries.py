"""Entry points for the metric tables and reports on a data directory. Each flattens only the JSON fields it needs."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.plans.inputs import append_new_gold, read_gold, create_gold_lake
from tarnflow.plans.metrics import (
    cohorts,
    engagement,
    estimates,
    purchases,
    revenue,
    tables,
)
from tarnflow.plans.metrics.experiments import conversion_test
from tarnflow.plans.metrics.incremental import page_metrics, update_page_metrics
from tarnflow.plans.metrics.measures import (
    MEASURE_COLUMNS,
    VISITOR_COLUMNS,
    with_age_cohort,
)

_TIER = "user_attributes_tier"
_MRR = "user_attributes_mrr_value"
_AGE = "user_attributes_signup_days_ago"
_PAGE = "payload_page"
_DEVICE = "payload_device_type"
_VARIANT = "metadata_ab_variant"


def business_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five metric tables and return their union under a common schema."""
    layers = create_gold_lake(
        spark,
        data_dir,
        *MEASURE_COLUMNS,
        "event_type",
        _TIER,
        _MRR,
        _AGE,
        _PAGE,
        _DEVICE,
        _VARIANT
    )
    tables.refresh_metrics(layers)
    return tables.stacked_metrics(layers)


def revenue_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, monthly recurring revenue (MRR) and events by subscription tier."""
    return tables.revenue_by_tier(read_gold(spark, data_dir, "user_id", _TIER, _MRR))


def engagement_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, users, duration and value by device type."""
    return tables.engagement_by_device(
        read_gold(spark, data_dir, *MEASURE_COLUMNS, _DEVICE)
    )


def ab_variant_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, reach, value and duration by experiment variant and event type."""
    return tables.ab_variant_performance(
        read_gold(spark, data_dir, *MEASURE_COLUMNS, _VARIANT, "event_type")
    )


def page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, reach, duration and value by page."""
    return tables.page_performance(read_gold(spark, data_dir, *MEASURE_COLUMNS, _PAGE))


def user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, MRR and engagement by account-age cohort."""
    return tables.user_lifecycle(
        read_gold(spark, data_dir, *VISITOR_COLUMNS, "payload_value", _MRR, _AGE)
    )


def bucket_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an account-age cohort to every event with a known account age."""
    return with_age_cohort(read_gold(spark, data_dir, "id", "user_id", _AGE))


def page_performance_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored page metrics after incrementally merging the next sync's events."""
    layers = create_gold_lake(spark, data_dir, *MEASURE_COLUMNS, _PAGE)
    update_page_metrics(layers.gold, layers.page_totals, layers.page_visitors)
    append_new_gold(layers, data_dir)
    update_page_metrics(layers.gold, layers.page_totals, layers.page_visitors)
    return page_metrics(layers.page_totals.read())


def current_mrr_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate MRR by tier, using only each user's latest subscription state."""
    return revenue.current_mrr_by_tier(
        read_gold(spark, data_dir, *revenue.SUBSCRIPTION_COLUMNS)
    )


def tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upgrades and downgrades per month, with the resulting change in MRR."""
    return revenue.tier_changes(
        read_gold(spark, data_dir, *revenue.SUBSCRIPTION_COLUMNS)
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session drop-off per variant across the page view, cart and purchase stages."""
    return purchases.purchase_funnel(
        read_gold(spark, data_dir, *purchases.FUNNEL_COLUMNS)
    )


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases and their value to first-touch and last-touch referrers in a 30-day lookback window."""
    return purchases.purchase_attribution(
        read_gold(spark, data_dir, *purchases.ATTRIBUTION_COLUMNS)
    )


def session_engagement_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session-level engagement per device."""
    return engagement.session_engagement_by_device(
        read_gold(spark, data_dir, *MEASURE_COLUMNS, _DEVICE, "event_type")
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily events, new users, and exact rolling 1-, 7- and 30-day active users."""
    return engagement.rolling_active_users(read_gold(spark, data_dir, "user_id", "ts"))


def metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the business measures by tier, device and variant, with all subtotals."""
    return engagement.metrics_cube(
        read_gold(spark, data_dir, *MEASURE_COLUMNS, *engagement.CUBE_DIMENSIONS)
    )


def ab_conversion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the user conversion rate for each event type differs between variants A and B."""
    return conversion_test(
        read_gold(spark, data_dir, "user_id", "event_type", _VARIANT)
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention rates for each signup-week cohort."""
    return cohorts.signup_cohort_retention(
        read_gold(spark, data_dir, "user_id", "ts", _AGE)
    )


def top_pages_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages by distinct users in each account-age cohort."""
    return cohorts.top_pages_by_cohort(
        read_gold(spark, data_dir, "user_id", _PAGE, _AGE)
    )


def approx_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page traffic with approximate distinct user and session counts."""
    return estimates.estimated_page_performance(
        read_gold(spark, data_dir, *VISITOR_COLUMNS, "payload_value", _PAGE)
    )


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of event duration per page."""
    return estimates.duration_percentiles(
        read_gold(spark, data_dir, _PAGE, "payload_duration_ms")
    )


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compact daily summaries and roll them up into daily, weekly, monthly and overall reach estimates."""
    layers = create_gold_lake(spark, data_dir, *VISITOR_COLUMNS, "ts")
    estimates.update_daily_reach(layers.gold, layers.daily_reach)
    return estimates.reach_by_period(layers.daily_reach.read())
