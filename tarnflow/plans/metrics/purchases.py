"""Purchase funnel analysis and referrer attribution."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from tarnflow.functions.numbers import money_sum, coalesce_zero
from tarnflow.operators.joins import LookupTable, null_safe_join
from tarnflow.operators.ordering import max_before, median_per_group, min_before
from tarnflow.session import checkpoint

FUNNEL_COLUMNS = (
    "metadata_session_id",
    "ts",
    "id",
    "event_type",
    "metadata_ab_variant",
)
FUNNEL_STEPS = ("page_view", "add_to_cart", "purchase")
ATTRIBUTION_COLUMNS = (
    "user_id",
    "ts",
    "id",
    "event_type",
    "payload_referrer",
    "payload_value",
)
ATTRIBUTION_WINDOW = timedelta(days=30)


def purchase_funnel(gold: DataFrame) -> DataFrame:
    """Compute session counts per variant and step, with the conversion rate and median time from the previous step.

    A session reaches a step at its first matching event after the previous step, ordered by timestamp and then id. Its
    variant comes from its first page view. Each step is an aggregation, so events are never collected per session.
    """
    events = gold.select(*FUNNEL_COLUMNS).toDF(
        "session", "ts", "id", "event_type", "variant"
    )
    events = checkpoint(
        events.where(col("event_type").isin(*FUNNEL_STEPS)).dropna(
            subset=["session", "ts"]
        )
    )
    first_event = F.min(struct("ts", "id", isnull("variant"), "variant"))
    first_views = (
        events.where(col("event_type") == FUNNEL_STEPS[0])
        .groupBy("session")
        .agg(first_event.alias("at"))
    )
    steps = [
        LookupTable(
            first_views.selectExpr(
                "session", "at.variant", "1 AS step", "struct(at.ts, at.id) AS at"
            ),
            "session",
        )
    ]
    for step_number, event_type in enumerate(FUNNEL_STEPS[1:], 2):
        candidates = events.where(col("event_type") == event_type).selectExpr(
            "session", "struct(ts, id) AS next"
        )
        by_session = (
            steps[-1].join(candidates).where("next > at").groupBy("session", "variant")
        )
        seconds = (
            (F.min("next.ts") - F.min("at.ts")).cast("decimal(20,6)").alias("seconds")
        )
        steps.append(
            LookupTable(
                by_session.agg(
                    lit(step_number).alias("step"), F.min("next").alias("at"), seconds
                ),
                "session",
            )
        )

    step_dfs = [step.rows for step in steps]
    session_steps = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), step_dfs
    )
    session_counts = [
        lit(None),
        *(
            count_if(col("step") == step_number)
            for step_number in range(1, len(steps) + 1)
        ),
    ]
    step_metrics = [
        struct(
            lit(step_number).alias("step"),
            lit(event_type).alias("event_type"),
            session_counts[step_number].alias("sessions"),
            try_divide(
                session_counts[step_number], session_counts[step_number - 1]
            ).alias("conversion"),
        )
        for step_number, event_type in enumerate(FUNNEL_STEPS, 1)
    ]
    funnel = (
        session_steps.groupBy("variant")
        .agg(array(*step_metrics).alias("steps"))
        .select("variant", inline("steps"))
    )
    keys = ("variant", "step")
    return null_safe_join(
        funnel,
        median_per_group(session_steps, keys, "seconds", "median_seconds"),
        keys,
        "left",
    )


def purchase_attribution(
    gold: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute purchases, buyers and value to the first- and last-touch referrers within the lookback ``window``.

    A touch is an event with a referrer other than ``direct``. Purchases with no touch get a null referrer.
    """
    is_purchase = col("event_type") == "purchase"
    is_touch = col("payload_referrer") != "direct"
    touch = when(
        is_touch & isnotnull("ts"), struct("user_id", "ts", "id", "payload_referrer")
    )
    events = gold.where(is_purchase | is_touch).withColumn(
        "paid", when(is_purchase, col("payload_value"))
    )
    user_activity = checkpoint(
        events.groupBy("user_id", "ts").agg(
            F.min(touch).alias("first_touch"),
            F.max(touch).alias("last_touch"),
            count_if(is_purchase).alias("purchases"),
            money_sum("paid").alias("paid"),
        )
    )
    attributed_df = _credit(user_activity, "first_touch", window).unionByName(
        _credit(user_activity, "last_touch", window)
    )
    return attributed_df.groupBy("model", "referrer").agg(
        F.sum("purchases").alias("purchases"),
        count_distinct("user_id").alias("buyers"),
        coalesce_zero(F.sum("paid")).alias("total_value"),
    )


def _credit(user_activity: DataFrame, model: str, window: timedelta) -> DataFrame:
    """As-of join purchases to touches using a global running min or max, range-partitioned to avoid user skew."""
    touches = user_activity.select(
        "user_id", col("ts").alias("at"), col(model).alias("touch")
    ).dropna()
    window_start = col("ts") - window
    purchases = user_activity.where("purchases > 0").select(
        "user_id", "ts", "purchases", "paid"
    )
    purchases = purchases.withColumn(
        "at", window_start if model == "first_touch" else col("ts")
    )

    # Find the first touch by scanning in reverse chronological order back to the window start.
    running_agg, direction = (
        (min_before, desc) if model == "first_touch" else (max_before, asc)
    )
    sort_keys = [direction("user_id"), direction("at"), isnull("touch")]
    matched_df = running_agg(
        touches.unionByName(purchases, allowMissingColumns=True),
        sort_keys,
        col("touch"),
        "found",
    )
    is_valid_touch = (col("found.user_id") == col("user_id")) & col("found.ts").between(
        window_start, col("ts")
    )
    referrer = when(is_valid_touch, col("found.payload_referrer")).alias("referrer")
    return matched_df.where("purchases > 0").select(
        lit(model).alias("model"), referrer, "user_id", "purchases", "paid"
    )
