"""Metric tables updated incrementally from a stream of bronze rows.

No watermark is used, so late events are never dropped and each table always matches the batch
result for the rows received so far.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, struct, when

from tarnflow.functions.numbers import (
    money_sum,
    coalesce_zero,
    rounded_mean,
    rounded_money_mean,
)
from tarnflow.functions.timestamps import hour_start
from tarnflow.operators.joins import null_safe_join
from tarnflow.plans.gold.build import flatten_events
from tarnflow.plans.metrics.measures import (
    VISITOR_COLUMNS,
    purchase_events,
    total_events,
    visitor_counts,
)
from tarnflow.streaming.sinks import KeyedTable, run_stream, upsert_stream

_MEASURE_INPUT_COLUMNS = ("event_type", "payload_value", "payload_duration_ms")


def track_variants(
    bronze: DataFrame, table: KeyedTable, every: str | None = None
) -> None:
    """Maintain event count, exact reach, and mean value and duration per experiment variant and event type.

    Structured Streaming does not support exact distinct counts. Instead, each group's state has one
    entry per user, one per session, and one for all its events. Each micro-batch adds its new user
    and session entries to the stored counts.
    """
    keys = ("variant", "event_type")
    distinct_count_columns = ("unique_users", "unique_sessions")
    events_df = flatten_events(
        bronze, ["metadata_ab_variant", *VISITOR_COLUMNS, *_MEASURE_INPUT_COLUMNS]
    )
    events_df = events_df.selectExpr(
        "*",
        "metadata_ab_variant AS variant",
        "'' AS anyone",
        "current_timestamp() AS seen",
    )
    unpivoted_df = events_df.unpivot(
        ["variant", *_MEASURE_INPUT_COLUMNS, "seen"],
        [*VISITOR_COLUMNS, "anyone"],
        "kind",
        "visitor",
    )
    state_df = (
        unpivoted_df.where("visitor IS NOT NULL")
        .groupBy(*keys, "kind", "visitor")
        .agg(
            # All rows in a micro-batch share one timestamp, so an entry is new if its min and max are equal.
            (F.min("seen") == F.max("seen")).alias("is_new"),
            count("*").alias("event_count"),
            rounded_money_mean("payload_value").alias("avg_event_value"),
            rounded_mean("payload_duration_ms").alias("avg_duration_ms"),
        )
    )
    event_count, *means = (
        F.max(when(col("kind") == "anyone", col(name))).alias(name)
        for name in state_df.columns[-3:]
    )

    def aggregate_by_group(updates_df: DataFrame) -> DataFrame:
        return (
            updates_df.where("is_new OR kind = 'anyone'")
            .groupBy(*keys)
            .agg(event_count, *visitor_counts(), *means)
        )

    def upsert_batch(batch_df: DataFrame, load_id: int) -> None:
        previous_df = table.read().select(
            *keys, struct(*distinct_count_columns).alias("earlier")
        )
        joined_df = null_safe_join(
            aggregate_by_group(batch_df), previous_df, keys, "left"
        )
        totals = {
            name: col(name) + coalesce_zero(col("earlier")[name])
            for name in distinct_count_columns
        }
        table.upsert(joined_df.withColumns(totals).drop("earlier"), load_id)

    table.create(aggregate_by_group(state_df).schema)
    run_stream(state_df, table, upsert_batch, every)


def track_hours(bronze: DataFrame, table: KeyedTable, every: str | None = None) -> None:
    """Maintain event and purchase counts, total value and mean duration per hour and device."""
    hourly_df = (
        flatten_events(
            bronze.where("ts IS NOT NULL"),
            ["ts", "payload_device_type", *_MEASURE_INPUT_COLUMNS],
        )
        .groupBy(
            hour_start(col("ts")).alias("hour_start"),
            col("payload_device_type").alias("device"),
        )
        .agg(
            total_events(),
            purchase_events(),
            money_sum("payload_value").alias("total_value"),
            avg("payload_duration_ms").alias("avg_duration_ms"),
        )
    )
    upsert_stream(hourly_df, table, every)


def track_sessions(
    bronze: DataFrame, table: KeyedTable, every: str | None = None
) -> None:
    """Maintain start and end times, event and purchase counts, total duration and value, and entry page per session."""
    page_visit = when(
        isnotnull("ts") & isnotnull("payload_page"), struct("ts", "id", "payload_page")
    )
    sessions_df = (
        flatten_events(
            bronze,
            [
                "id",
                "ts",
                "metadata_session_id",
                "payload_page",
                *_MEASURE_INPUT_COLUMNS,
            ],
        )
        .where("metadata_session_id IS NOT NULL")
        .groupBy(col("metadata_session_id").alias("session_id"))
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            total_events(),
            purchase_events(),
            coalesce_zero(F.sum("payload_duration_ms")).alias("total_duration_ms"),
            coalesce_zero(money_sum("payload_value")).alias("total_value"),
            F.min(page_visit)["payload_page"].alias("entry_page"),
        )
    )
    upsert_stream(sessions_df, table, every)
