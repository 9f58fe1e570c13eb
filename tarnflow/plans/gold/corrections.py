"""Build the date-partitioned gold table and apply corrections by rewriting only the affected partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from tarnflow.functions.numbers import money_sum, coalesce_zero
from tarnflow.operators.joins import LookupTable
from tarnflow.plans.gold.build import flatten_events
from tarnflow.plans.ingest.repair import get_latest_corrections
from tarnflow.session import checkpoint
from tarnflow.sources.lake import PartitionedTable


def rebuild_daily_gold(bronze: DataFrame, gold: PartitionedTable) -> None:
    """Rebuild the table from all bronze rows. Rows without a timestamp go to the null date partition."""
    gold.replace(_rebalance_by_date(_flatten_with_event_date(bronze)))


def restate_daily_partitions(
    corrections: DataFrame, gold: PartitionedTable
) -> DataFrame:
    """Upsert corrections into gold by id, and report row counts and total value for each affected partition.

    An event whose date changes affects both its old and new partitions. Partitions are swapped one at a
    time; if the job is interrupted, rerunning it with the same corrections completes the update.
    """
    inserted_df = checkpoint(
        _flatten_with_event_date(get_latest_corrections(corrections))
    )
    existing_df = LookupTable(
        inserted_df.select("id", lit(True).alias("corrected")), "id"
    ).join(gold.read(), "left")
    changes_df = existing_df.select(
        "event_date", "payload_value", "corrected"
    ).unionByName(
        inserted_df.select("event_date", lit(True).alias("inserted")),
        allowMissingColumns=True,
    )
    stats_before_df = checkpoint(
        changes_df.groupBy("event_date")
        .agg(
            count_if(col("inserted").isNull()).alias("rows_before"),
            count("corrected").alias("rows_deleted"),
            count("inserted").alias("rows_inserted"),
            coalesce_zero(money_sum("payload_value")).alias("value_before"),
        )
        .where("rows_deleted + rows_inserted > 0")
    )

    affected_dates = [
        event_date
        for (event_date,) in stats_before_df.select(
            col("event_date").cast("string")
        ).collect()
    ]
    is_affected = coalesce(
        col("event_date").cast("string").isin(list(filter(None, affected_dates))),
        lit(None in affected_dates),
    )
    unchanged_df = existing_df.where(is_affected & col("corrected").isNull()).drop(
        "corrected"
    )
    gold.replace_partitions(
        _rebalance_by_date(unchanged_df.unionByName(inserted_df)), affected_dates
    )

    stats_after_df = (
        gold.read()
        .where(is_affected)
        .groupBy(col("event_date").alias("day"))
        .agg(count("*").alias("rows"), money_sum("payload_value").alias("value"))
    )
    return stats_before_df.join(
        stats_after_df, expr("event_date <=> day"), "left"
    ).select(
        "event_date",
        "rows_before",
        "rows_deleted",
        "rows_inserted",
        coalesce_zero("rows").alias("rows_after"),
        "value_before",
        coalesce_zero("value").alias("value_after"),
    )


def _flatten_with_event_date(bronze: DataFrame) -> DataFrame:
    return flatten_events(bronze).withColumn("event_date", col("ts").cast("date"))


def _rebalance_by_date(df: DataFrame) -> DataFrame:
    """Rebalance by event date to avoid small files. Skewed dates are split across tasks."""
    return df.hint("rebalance", "event_date")
