"""Aggregate events into one summary row per user in a single, skew-resistant pass.

The features need four distinct counts and five modes. Collecting the values per user would send
all of a hot user's values to one task. Instead, every event is exploded into *facts*, one per
attribute, and counted by user, attribute and value, which partitions evenly. Summaries of these
counts are fixed-size and mergeable, so each task can partially aggregate before the shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, posexplode

from tarnflow.events import COUNTRIES, DEVICES, SOURCES, TIERS, VARIANTS
from tarnflow.operators.versions import frequency_sort_key, most_frequent
from tarnflow.session import checkpoint_with_metrics

USER_KEY = ("user_id",)
# Approximate maximum number of facts per task after they are replicated across snapshots.
TASK_FACTS = 2**19


class CategoricalFeature(NamedTuple):
    """An attribute whose most frequent value is one-hot encoded as a family of 0/1 flags."""

    family: str
    gold_column: str
    flagged_values: tuple[str, ...]


CATEGORIES = {
    "user_tier": CategoricalFeature("tier", "user_attributes_tier", TIERS),
    "user_country": CategoricalFeature("country", "user_attributes_country", COUNTRIES),
    "ab_variant": CategoricalFeature("variant", "metadata_ab_variant", VARIANTS),
    "primary_device": CategoricalFeature("device", "payload_device_type", DEVICES),
    "primary_source": CategoricalFeature("source", "metadata_source", SOURCES),
}
CATEGORY_COLUMNS = tuple(category.gold_column for category in CATEGORIES.values())

# Maps each distinct-count feature to the attribute it counts.
DISTINCT_COUNTS = {
    "unique_event_types": "event_type",
    "days_active": "day",
    "total_sessions": "metadata_session_id",
    "device_types_used": "payload_device_type",
}

# Sums, minimums and maximums need no grouping by value, so they share one extra synthetic fact per event.
_ANY_EVENT = "any_event"
# Facts identify their attribute by its index in this tuple. Persisted streaming state depends on this order.
_ATTRIBUTES = tuple(
    dict.fromkeys([*CATEGORY_COLUMNS, *DISTINCT_COUNTS.values(), _ANY_EVENT])
)

# Maps each total to its per-event expression and aggregate function. Monetary values are summed as
# integer cents, which is exact and much faster than high-precision decimals.
TOTALS = {
    "purchase_events": ("int(event_type = 'purchase')", "sum"),
    "wishlist_events": (
        "int(event_type IN ('wishlist_add', 'wishlist_remove'))",
        "sum",
    ),
    "rating_events": ("int(event_type = 'rating')", "sum"),
    "first_day": ("date(ts)", "min"),
    "last_day": ("date(ts)", "max"),
    "duration_sum": ("payload_duration_ms", "sum"),
    "duration_count": ("int(payload_duration_ms IS NOT NULL)", "sum"),
    "duration_max": ("payload_duration_ms", "max"),
    "value_cents": ("bigint(payload_value * 100)", "sum"),
    "value_count": ("int(payload_value IS NOT NULL)", "sum"),
    "mrr_cents": ("bigint(user_attributes_mrr_value * 100)", "sum"),
    "mrr_count": ("int(user_attributes_mrr_value IS NOT NULL)", "sum"),
    "account_age_max": ("user_attributes_signup_days_ago", "max"),
    "earlier_purchases_max": ("payload_previous_purchase_count", "max"),
}

# Every gold column that the features depend on.
FEATURE_INPUTS = (
    "user_id",
    "event_type",
    "ts",
    "metadata_session_id",
    "payload_duration_ms",
    "payload_value",
    "payload_previous_purchase_count",
    "user_attributes_mrr_value",
    "user_attributes_signup_days_ago",
    *CATEGORY_COLUMNS,
)


def user_summaries(gold: DataFrame) -> DataFrame:
    """Build one summary per user with ``totals``, the distinct counts and each category's most frequent value."""
    return merge_summaries(facts_to_summaries(aggregate_facts(explode_facts(gold))))


def snapshot_summaries(gold: DataFrame, name: str, snapshots: Sequence) -> DataFrame:
    """Build user summaries for each of several cumulative snapshots of the events.

    The column ``name`` holds the earliest of the ``snapshots`` that includes the event. Facts are
    aggregated before being replicated to later snapshots, so each event is processed only once.

    Spark sizes partitions by their input, not their exploded output, so the aggregated facts are
    counted and explicitly range-partitioned. This co-locates all copies of a fact and, for most users,
    all of their facts; a hot user spans several partitions.
    """
    keys = (name, *USER_KEY)
    increments = aggregate_facts(explode_facts(gold, keys), keys).withColumnRenamed(
        name, "since"
    )
    increments, metrics = checkpoint_with_metrics(increments, facts=count("*"))
    num_partitions = max(
        metrics["facts"] * len(snapshots) // TASK_FACTS + 1,
        gold.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = increments.repartitionByRange(
        num_partitions, *USER_KEY, "attribute", "value"
    )
    cumulative = partitioned.withColumn(name, explode(lit(list(snapshots)))).where(
        col("since") <= col(name)
    )
    return merge_summaries(
        facts_to_summaries(aggregate_facts(cumulative, keys), keys), keys
    )


def explode_facts(gold: DataFrame, keys: Sequence[str] = USER_KEY) -> DataFrame:
    """Explode each event into one row per ``attribute`` with a non-null ``value``."""
    events = gold.selectExpr(
        "*", "string(unix_date(date(ts))) AS day", f"'' AS {_ANY_EVENT}"
    )
    facts = events.select(
        "*", posexplode(array(*_ATTRIBUTES)).alias("attribute", "value")
    )
    total_exprs = [
        f"if({_attribute_predicate(_ANY_EVENT)}, {expr}, NULL) AS {name}"
        for name, (expr, _) in TOTALS.items()
    ]
    return facts.where("value IS NOT NULL").selectExpr(
        *keys, "attribute", "value", "1 AS events", *total_exprs
    )


def aggregate_facts(
    facts: DataFrame, keys: Sequence[str] = USER_KEY, more: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate ``events`` and the totals by key, attribute and value, for batch or streaming input."""
    total_exprs = [
        F.expr(f"{agg_fn}({name}) AS {name}") for name, (_, agg_fn) in TOTALS.items()
    ]
    return facts.groupBy(*keys, "attribute", "value").agg(
        F.sum("events").alias("events"), *total_exprs, *more
    )


def facts_to_summaries(
    facts: DataFrame, keys: Sequence[str] = USER_KEY, is_new: str = "true"
) -> DataFrame:
    """Convert each aggregated fact to a partial summary. Only facts matching ``is_new`` increment a distinct count."""
    return facts.withColumn(
        "standing", frequency_sort_key(col("value"), col("events"))
    ).selectExpr(
        *keys,
        f"if({_attribute_predicate(_ANY_EVENT)}, struct(events, {', '.join(TOTALS)}), NULL) AS totals",
        *[
            f"bigint({_attribute_predicate(attribute)} AND {is_new}) AS {name}"
            for name, attribute in DISTINCT_COUNTS.items()
        ],
        *[
            f"if({_attribute_predicate(category.gold_column)}, standing, NULL) AS {name}"
            for name, category in CATEGORIES.items()
        ],
    )


def merge_summaries(summaries: DataFrame, keys: Sequence[str] = USER_KEY) -> DataFrame:
    """Merge each user's partial summaries. An updated fact with a higher event count supersedes its earlier version."""
    return summaries.groupBy(*keys).agg(
        F.max("totals").alias("totals"),
        *[F.sum(name).alias(name) for name in DISTINCT_COUNTS],
        *[F.min(name).alias(name) for name in CATEGORIES],
    )


def modal_categories(gold: DataFrame) -> DataFrame:
    """Return each user's most frequent tier, country, variant, device and source; ties go to the smallest value."""
    counts = (
        gold.select(
            "user_id", posexplode(array(*CATEGORY_COLUMNS)).alias("attribute", "value")
        )
        .groupBy("user_id", "attribute", "value")
        .agg(count("*").alias("events"))
    )
    return counts.groupBy("user_id").agg(
        *[
            most_frequent(
                F.expr(
                    f"if({_attribute_predicate(category.gold_column)}, value, NULL)"
                ),
                col("events"),
            ).alias(name)
            for name, category in CATEGORIES.items()
        ]
    )


def _attribute_predicate(attribute: str) -> str:
    return f"attribute = {_ATTRIBUTES.index(attribute)}"
