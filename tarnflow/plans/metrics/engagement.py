"""Engagement metrics by session, by day, and across tier, device and variant."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from tarnflow.functions.numbers import money_ratio, coalesce_zero
from tarnflow.operators.versions import most_frequent
from tarnflow.plans.metrics.measures import (
    ADDITIVE_COLUMNS,
    VISITOR_COLUMNS,
    additive_measures,
    purchase_events,
    sum_columns,
    visitor_counts,
)

ACTIVITY_WINDOWS = (1, 7, 30)
CUBE_DIMENSIONS = {
    "user_attributes_tier": "tier",
    "payload_device_type": "device",
    "metadata_ab_variant": "variant",
}


def session_engagement_by_device(gold: DataFrame) -> DataFrame:
    """Aggregate session event counts, duration and value by each session's most frequent device."""
    session_devices = (
        gold.where("metadata_session_id IS NOT NULL")
        .groupBy("metadata_session_id", "payload_device_type")
        .agg(*additive_measures(), purchase_events())
    )
    sessions = session_devices.groupBy("metadata_session_id").agg(
        most_frequent(col("payload_device_type"), col("total_events")).alias("device"),
        *sum_columns(*ADDITIVE_COLUMNS, "purchase_events"),
    )
    session_count = count("*")
    return sessions.groupBy("device").agg(
        session_count.alias("sessions"),
        count_if(col("total_events") == 1).alias("single_event_sessions"),
        count_if(col("purchase_events") > 0).alias("purchase_sessions"),
        (F.sum("total_events") / session_count).alias("avg_events"),
        (coalesce_zero(F.sum("total_duration_ms")) / session_count).alias(
            "avg_duration_ms"
        ),
        money_ratio(coalesce_zero(F.sum("total_value")), session_count).alias(
            "avg_value"
        ),
    )


def rolling_active_users(gold: DataFrame) -> DataFrame:
    """Compute event counts, new users and rolling 1-, 7- and 30-day active users for each day with events.

    Each active day starts an interval that ends by the user's next active day, so a user counts once per date.
    Intervals with the same start and length are pre-aggregated, and only those counts are exploded
    across the dates they cover.
    """
    day = col("day")
    max_window_days = max(ACTIVITY_WINDOWS)
    user_days = (
        gold.where("ts IS NOT NULL")
        .groupBy("user_id", col("ts").cast("date").alias("day"))
        .count()
    )
    # Window partitions hold at most one row per day, regardless of the user's event volume.
    user_window = Window.partitionBy("user_id").orderBy(day)
    interval_days = least(
        datediff(lead(day).over(user_window), day), lit(max_window_days)
    )
    intervals = (
        user_days.withColumns(
            {"stands": interval_days, "is_first": lag(day).over(user_window).isNull()}
        )
        .groupBy(day, "stands")
        .agg(
            F.sum("count").alias("events"),
            count("user_id").alias("users"),
            count_if(isnotnull("user_id") & col("is_first")).alias("newcomers"),
        )
    )

    def sum_trailing_days(days: int, column: str) -> Column:
        return F.sum(when(col("days_ago") < days, col(column)))

    return (
        intervals.withColumn("days_ago", explode(sequence(lit(0), col("stands") - 1)))
        .groupBy(date_add(day, col("days_ago")).alias("event_date"))
        .agg(
            sum_trailing_days(1, "events").alias("total_events"),
            sum_trailing_days(1, "newcomers").alias("new_users"),
            *[
                sum_trailing_days(days, "users").alias(f"active_{days}d")
                for days in ACTIVITY_WINDOWS
            ],
        )
        .where("total_events > 0")
    )


def metrics_cube(gold: DataFrame) -> DataFrame:
    """Compute a cube of business measures over tier, device and variant.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (tier = 4, device = 2, variant = 1), which
    distinguishes subtotal nulls from null values. Events are pre-aggregated to one row per user and
    one per session in each cell before the grouping sets expand them.
    """
    dimensions = list(CUBE_DIMENSIONS.values())
    visitor_keys = ["kind", "visitor"]
    cells = (
        gold.withColumnsRenamed(CUBE_DIMENSIONS)
        .unpivot(
            [*dimensions, "payload_value", "payload_duration_ms"],
            list(VISITOR_COLUMNS),
            *visitor_keys,
        )
        .groupBy(*visitor_keys, *dimensions)
        .agg(*additive_measures())
    )
    grouping_sets = [
        [*visitor_keys, *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    cube = cells.groupingSets(grouping_sets, *visitor_keys, *dimensions).agg(
        grouping_id, *sum_columns(*ADDITIVE_COLUMNS)
    )
    # Each event is in both a user row (even for a null user) and a session row. Sum user rows to count it once.
    totals = {
        name: F.sum(when(col("kind") == "user_id", col(name)))
        for name in ADDITIVE_COLUMNS
    }
    return cube.groupBy("rolled_up", *dimensions).agg(
        totals["total_events"].alias("total_events"),
        *visitor_counts(),
        totals["total_value"].alias("total_value"),
        try_divide(totals["total_duration_ms"], totals["timed_events"]).alias(
            "avg_duration_ms"
        ),
    )
