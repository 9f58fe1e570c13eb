"""Sync audits: source reconciliation, lookback coverage and late-arriving events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tarnflow.functions.hashing import row_digest
from tarnflow.functions.numbers import coalesce_zero
from tarnflow.operators.ordering import preceding_rows_window, max_before
from tarnflow.plans.ingest.sync import compute_watermark

LATENESS_THRESHOLDS = {
    "over_one_minute": timedelta(minutes=1),
    "over_one_hour": timedelta(hours=1),
    "over_three_days": timedelta(hours=72),
}
LOOKBACK_HOURS = (0, 1, 6, 24, 72, 168, 720)
# The id range is partitioned into blocks. Ids are unique, so a block's width bounds its row count.
_ID_BLOCKS = 4096
_MAX_BLOCK_WIDTH = 2**20


def find_mismatches(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the ids whose rows in ``target`` are missing, extra, duplicated or different from the source.

    The result has ``in_source``, ``source_ts``, ``copies`` and whether any of the id's rows ``differ``. Row
    digests are shuffled instead of full rows, and each task partially aggregates by id first.
    """
    digest = row_digest(source.columns).alias("digest")
    combined_df = source.select(
        "id", digest, lit(True).alias("in_source"), "ts"
    ).unionByName(
        target.select("id", digest, lit(False).alias("in_source")),
        allowMissingColumns=True,
    )
    return (
        combined_df.groupBy("id")
        .agg(
            bool_or("in_source").alias("in_source"),
            F.max("ts").alias("source_ts"),
            count_if(~col("in_source")).alias("copies"),
            (F.min("digest") != F.max("digest")).alias("differ"),
        )
        .where("NOT in_source OR copies != 1 OR differ")
    )


def reconcile(source: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return each id that differs between bronze and the source, with its status and bronze row count.

    An event missing from bronze is ``pending`` if the next sync will copy it, otherwise ``missed``. An event
    present in bronze was ``deleted`` or ``changed`` in the source, or is unchanged but ``duplicated``.
    """
    is_new = col("source_ts") > lit(compute_watermark(bronze)).cast(
        bronze.schema["ts"].dataType
    )
    status = (
        when(col("copies") == 0, when(is_new, "pending").otherwise("missed"))
        .when(~col("in_source"), "deleted")
        .when(col("differ"), "changed")
        .otherwise("duplicated")
    )
    return find_mismatches(source, bronze).select(
        "id", status.alias("status"), col("copies").alias("bronze_rows")
    )


def lookback_coverage(
    source: DataFrame, bronze: DataFrame, hours: Sequence[int] = LOOKBACK_HOURS
) -> DataFrame:
    """For each lookback window, count the rows that a sync run now would fetch, append and still miss."""
    watermark = lit(compute_watermark(bronze)).cast(bronze.schema["ts"].dataType)
    synced_ids_df = bronze.select("id", lit(True).alias("synced")).distinct()
    is_missing = isnull("synced")
    report_structs = []
    for lookback_hours in hours:
        is_fetched = coalesce(
            col("ts") > watermark - timedelta(hours=lookback_hours), lit(False)
        )
        report_structs.append(
            struct(
                lit(lookback_hours).alias("lookback_hours"),
                count_if(is_fetched).alias("rows_fetched"),
                count_if(is_fetched & is_missing).alias("rows_appended"),
                count_if(~is_fetched & is_missing).alias("rows_missed"),
            )
        )
    totals_df = (
        source.select("id", "ts")
        .join(synced_ids_df, "id", "left")
        .agg(array(*report_structs).alias("outcomes"))
    )
    return totals_df.select(inline("outcomes"))


def lateness_by_day(source: DataFrame) -> DataFrame:
    """Report, per day, how far events lagged behind the latest timestamp inserted before them.

    This lateness is the lookback a sync would have needed to capture them. ``id`` gives the insertion order.
    """
    min_id, max_id = source.agg(
        coalesce_zero(F.min("id")), coalesce_zero(F.max("id"))
    ).first()
    block_width = min((max_id - min_id) // _ID_BLOCKS + 1, _MAX_BLOCK_WIDTH)
    events_df = source.where("ts IS NOT NULL").selectExpr(
        "id", "ts", f"id DIV {block_width} AS block"
    )
    block_max_df = events_df.groupBy("block").agg(F.max("ts").alias("latest"))
    # Seed each block's running max with a null-id row holding the latest timestamp of all preceding blocks.
    block_seeds_df = max_before(block_max_df, ["block"], col("latest"), "ts").select(
        "block", "ts"
    )
    running_max_ts = greatest(
        F.max("ts").over(preceding_rows_window(["block"], ["id"])), "ts"
    )
    lateness_df = events_df.unionByName(
        block_seeds_df, allowMissingColumns=True
    ).withColumn("lateness", running_max_ts - col("ts"))
    return (
        lateness_df.where("id IS NOT NULL")
        .groupBy(col("ts").cast("date").alias("event_date"))
        .agg(
            count("*").alias("events"),
            *[
                count_if(col("lateness") > threshold).alias(name)
                for name, threshold in LATENESS_THRESHOLDS.items()
            ],
            F.max("lateness").cast("bigint").alias("max_lateness_seconds"),
        )
    )
