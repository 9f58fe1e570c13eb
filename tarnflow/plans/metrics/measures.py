"""Measures and groupings over gold events, shared across reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from tarnflow.events import COHORT_LABELS, COHORT_UPPER_BOUND_DAYS
from tarnflow.functions.categories import bucket_label
from tarnflow.functions.numbers import money_sum

# Gold input columns for the reach, value and duration measures.
VISITOR_COLUMNS = ("user_id", "metadata_session_id")
MEASURE_COLUMNS = (*VISITOR_COLUMNS, "payload_value", "payload_duration_ms")

ADDITIVE_COLUMNS = (
    "total_events",
    "total_value",
    "valued_events",
    "total_duration_ms",
    "timed_events",
)


def total_events() -> Column:
    return count("*").alias("total_events")


def unique_users() -> Column:
    """Count distinct users. Spark shuffles on both the grouping key and the value, which spreads out skewed groups."""
    return count_distinct("user_id").alias("unique_users")


def unique_sessions(alias: str = "unique_sessions") -> Column:
    return count_distinct("metadata_session_id").alias(alias)


def purchase_events() -> Column:
    return count_if(col("event_type") == "purchase").alias("purchase_events")


def additive_measures() -> list[Column]:
    """Return counts and sums that can be rolled up to a coarser grain, named as in ``ADDITIVE_COLUMNS``."""
    return [
        total_events(),
        money_sum("payload_value").alias("total_value"),
        count("payload_value").alias("valued_events"),
        F.sum("payload_duration_ms").alias("total_duration_ms"),
        count("payload_duration_ms").alias("timed_events"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def with_age_cohort(gold: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Add the account-age cohort at event time. Null ages are dropped, or get a null cohort if ``keep_unknown``."""
    account_age = col("user_attributes_signup_days_ago")
    events = gold if keep_unknown else gold.where(account_age.isNotNull())
    return events.withColumn(
        "user_age_cohort",
        bucket_label(account_age, COHORT_UPPER_BOUND_DAYS, COHORT_LABELS),
    )


def explode_visitors(gold: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot each event's non-null user and session IDs into ``kind`` and ``visitor`` columns, keeping ``keys``."""
    return gold.unpivot(list(keys), list(VISITOR_COLUMNS), "kind", "visitor").where(
        "visitor IS NOT NULL"
    )


def visitor_counts() -> list[Column]:
    """Return aggregates that count unique users and sessions in deduplicated :func:`explode_visitors` output."""
    user_count, session_count = (
        count(when(col("kind") == column, col("visitor"))) for column in VISITOR_COLUMNS
    )
    return [user_count.alias("unique_users"), session_count.alias("unique_sessions")]
