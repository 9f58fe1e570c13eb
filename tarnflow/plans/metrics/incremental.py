"""Incrementally update page metrics from new gold loads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tarnflow.functions.hashing import row_digest
from tarnflow.functions.numbers import rounded_ratio
from tarnflow.plans.metrics.measures import (
    ADDITIVE_COLUMNS,
    additive_measures,
    sum_columns,
    visitor_counts,
    explode_visitors,
)
from tarnflow.sources.lake import BucketedTable, LoadTable, Table


def update_page_metrics(
    gold: LoadTable, totals: Table, known_visitors: BucketedTable
) -> None:
    """Merge unprocessed gold loads into ``totals`` without rereading earlier events.

    ``totals`` holds each page's counts and sums; ``known_visitors`` tracks the visitors already counted per page.
    The totals and their bookmark are committed together, so no load is double-counted after an interrupted run.
    """
    backlog = gold.backlog(totals)
    if backlog.is_empty:
        return
    events = backlog.read().withColumnRenamed("payload_page", "page")
    batch_visitors = explode_visitors(events, ["page"]).distinct()
    batch_visitors = batch_visitors.withColumn(
        known_visitors.column, row_digest(batch_visitors.columns)
    )
    if backlog.needs_rebuild:
        known_visitors.replace(batch_visitors, backlog.until)
    elif known_visitors.last_load() < backlog.until:
        known_visitors.append(
            find_new_visitors(batch_visitors, known_visitors), backlog.until
        )

    new_visitor_counts = (
        known_visitors.read(backlog.after).groupBy("page").agg(*visitor_counts())
    )
    partial_totals = (
        events.groupBy("page")
        .agg(*additive_measures())
        .unionByName(new_visitor_counts, allowMissingColumns=True)
    )
    if not backlog.needs_rebuild:
        partial_totals = partial_totals.unionByName(totals.read())
    merged_totals = partial_totals.groupBy("page").agg(
        *sum_columns(*ADDITIVE_COLUMNS, "unique_users", "unique_sessions")
    )
    totals.replace(
        merged_totals.fillna(0, ["unique_users", "unique_sessions"]), **backlog.bookmark
    )


def page_metrics(totals: DataFrame) -> DataFrame:
    """Build the page report from the stored counts and sums."""
    return totals.select(
        "page",
        "total_events",
        "unique_users",
        "unique_sessions",
        rounded_ratio(col("total_value"), col("valued_events")).alias(
            "avg_event_value"
        ),
        rounded_ratio(col("total_duration_ms"), col("timed_events")).alias(
            "avg_duration_ms"
        ),
        col("total_value").alias("total_value_generated"),
    )


def find_new_visitors(batch_df: DataFrame, known_visitors: BucketedTable) -> DataFrame:
    """Return the batch rows not in ``known_visitors``. That table is bucketed, so only the batch is shuffled."""
    return batch_df.join(
        known_visitors.read().select(known_visitors.column),
        known_visitors.column,
        "anti",
    ).select(batch_df.columns)
