"""Approximate distinct counts and percentiles using sketches, whose size is bounded regardless of event volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from tarnflow.functions.numbers import money_sum
from tarnflow.plans.metrics.measures import total_events
from tarnflow.sources.lake import LoadTable, Table

# 2**14 HyperLogLog registers give a standard error of 0.8%. Small sets use far less space and are nearly exact.
SKETCH_BITS = 14
# The relative rank error is at most about 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
PERCENTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def estimated_page_performance(gold: DataFrame) -> DataFrame:
    """Compute each page's exact event count and total value, with approximate unique users and sessions."""
    return gold.groupBy(col("payload_page").alias("page")).agg(
        total_events(),
        money_sum("payload_value").alias("total_value_generated"),
        hll_sketch_estimate(_hll_sketch("user_id")).alias("unique_users"),
        hll_sketch_estimate(_hll_sketch("metadata_session_id")).alias(
            "unique_sessions"
        ),
    )


def duration_percentiles(gold: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 event durations per page."""
    estimates = percentile_approx(
        "payload_duration_ms", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        gold.where("payload_duration_ms IS NOT NULL")
        .groupBy(col("payload_page").alias("page"))
        .agg(
            count("*").alias("timed_events"),
            *[estimates[i].alias(name) for i, name in enumerate(PERCENTILES)]
        )
    )


def update_daily_reach(gold: LoadTable, summary_table: Table) -> None:
    """Update the daily event counts and user and session sketches, reading only new gold loads."""
    backlog = gold.backlog(summary_table)
    daily_summaries = (
        backlog.read()
        .where("ts IS NOT NULL")
        .groupBy(col("ts").cast("date").alias("day"))
        .agg(
            total_events(),
            _hll_sketch("user_id").alias("users"),
            _hll_sketch("metadata_session_id").alias("sessions"),
        )
    )
    if not backlog.needs_rebuild:
        daily_summaries = _merge_summaries(
            daily_summaries.unionByName(summary_table.read()), "day"
        )
    summary_table.replace(daily_summaries, **backlog.bookmark)


def reach_by_period(daily_summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries into event counts and approximate reach by day, week, month and overall."""
    periods = daily_summaries.selectExpr(
        "*",
        "stack(4, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'), 'all', NULL) "
        "AS (grain, period_start)",
    )
    return _merge_summaries(periods, "grain", "period_start").select(
        "grain",
        "period_start",
        "total_events",
        hll_sketch_estimate("users").alias("unique_users"),
        hll_sketch_estimate("sessions").alias("unique_sessions"),
    )


def _merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("total_events").alias("total_events"),
        hll_union_agg("users").alias("users"),
        hll_union_agg("sessions").alias("sessions"),
    )


def _hll_sketch(column: str) -> Column:
    """Build an HLL sketch of the non-null values, hashing them first because the sketch ignores empty strings."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS)
