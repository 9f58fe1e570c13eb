"""User-level monthly recurring revenue (MRR), as opposed to the event-weighted MRR in the metric table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, trunc

from tarnflow.events import TIERS
from tarnflow.functions.numbers import money_mean, money_sum
from tarnflow.operators.ordering import detect_value_changes
from tarnflow.operators.versions import latest_per_key

SUBSCRIPTION_COLUMNS = (
    "user_id",
    "ts",
    "id",
    "user_attributes_tier",
    "user_attributes_mrr_value",
)
_HISTORY_ORDER = ("ts", "id", "tier", "mrr")


def current_mrr_by_tier(gold: DataFrame) -> DataFrame:
    """Aggregate users and MRR by tier, using only each user's latest subscription event."""
    return (
        latest_per_key(_subscription_events(gold), "user_id", _HISTORY_ORDER)
        .groupBy("tier")
        .agg(
            count("*").alias("users"),
            count_if(col("mrr") > 0).alias("paying_users"),
            money_sum("mrr").alias("total_mrr"),
            money_mean("mrr").alias("avg_mrr_per_user"),
        )
    )


def tier_changes(gold: DataFrame) -> DataFrame:
    """Count monthly transitions between the four tiers, with the resulting change in MRR.

    Events with an unrecognized tier are filtered out, so a misspelled tier does not count as a change.
    """
    changes = detect_value_changes(
        _subscription_events(gold).where(col("tier").isin(*TIERS)),
        "user_id",
        _HISTORY_ORDER,
        "tier",
    )
    return (
        changes.withColumn("mrr_change", col("mrr") - col("previous.mrr"))
        .groupBy(
            trunc(col("ts").cast("date"), "month").alias("change_month"),
            col("previous.tier").alias("from_tier"),
            col("tier").alias("to_tier"),
        )
        .agg(
            count("*").alias("changes"),
            count_distinct("user_id").alias("users"),
            money_sum("mrr_change").alias("mrr_change"),
        )
    )


def _subscription_events(gold: DataFrame) -> DataFrame:
    """Select and rename the subscription columns, dropping events with a null in any of them."""
    return gold.select(*SUBSCRIPTION_COLUMNS).toDF("user_id", *_HISTORY_ORDER).dropna()
