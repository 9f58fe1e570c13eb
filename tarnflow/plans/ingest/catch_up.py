"""Process a sync backlog in the same batches that the missed daily runs would have loaded."""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, lit, unix_date, when
from pyspark.sql.types import StructType

from tarnflow.functions.numbers import coalesce_zero
from tarnflow.operators.ordering import preceding_rows_window
from tarnflow.plans.ingest.sync import (
    INITIAL_WATERMARK,
    Source,
    validate_watermark_column,
    prepare_target,
    read_rows_after,
    get_stored_watermark,
)
from tarnflow.sources.lake import LOAD, LoadTable

log = logging.getLogger(__name__)

DAILY_RUN_TIME = timedelta(hours=6)
_ONE_MICROSECOND = timedelta(microseconds=1)
_BATCH_LOG_SCHEMA = (
    "batch_end timestamp_ntz, batch_rows bigint, mark_before timestamp_ntz, mark_after timestamp_ntz, "
    "target_rows bigint"
)


def catch_up(
    source: Source,
    target: LoadTable,
    batch_log: LoadTable,
    watermark_column: str = "ts",
) -> None:
    """Append rows newer than the watermark in daily batches, oldest first, and log each batch.

    The backlog is read once and staged by day, regardless of its size. If the job is interrupted, the next run
    resumes from the first batch that is not in the target.
    """
    validate_watermark_column(source.schema, watermark_column)
    prepare_target(source.schema, target)
    batch_log.create(StructType.fromDDL(_BATCH_LOG_SCHEMA))
    last_load = target.last_load()

    backlog_df = read_rows_after(
        source,
        watermark_column,
        get_stored_watermark(target, watermark_column, last_load),
    )
    partitioned_df = backlog_df.withColumn(
        "batch_day", unix_date(_batch_day(col(watermark_column)))
    ).hint("rebalance", "batch_day")
    paths_by_day = target.stage_partitions(partitioned_df, "batch_day")
    paths_by_load = dict(
        enumerate(
            (paths_by_day[day] for day in sorted(paths_by_day, key=int)), last_load + 1
        )
    )

    # If a run was interrupted between appending a batch and logging it, "appending" holds that batch's load number.
    unlogged_loads = {int(batch_log.properties().get("appending", 0))} - set(
        batch_log.loads()
    )
    log_entries_df = _build_log_entries(
        target, last_load, list(paths_by_load.values()), watermark_column
    )
    log_entry_paths = batch_log.stage_partitions(
        log_entries_df.where((col(LOAD) > last_load) | col(LOAD).isin(*unlogged_loads))
    )
    for load in sorted(map(int, log_entry_paths)):
        if load in paths_by_load:
            batch_log.set_properties(appending=load)
            target.attach(paths_by_load[load], load)
        batch_log.attach(log_entry_paths[str(load)], load)
        log.info("finished load %d of %s", load, target.name)


def _batch_day(timestamp: Column) -> Column:
    """Return the date of the first daily run at or after ``timestamp``."""
    return date_add((timestamp - (DAILY_RUN_TIME + _ONE_MICROSECOND)).cast("date"), 1)


def _build_log_entries(
    target: LoadTable, last_load: int, staged_paths: list[str], watermark_column: str
) -> DataFrame:
    """Build a log entry for each stored load, and for each staged batch under the load number it will be assigned."""
    timestamp = col(watermark_column).cast("timestamp_ntz").alias("timestamp")
    timestamps_df = target.read_with_loads(until=last_load).select(LOAD, timestamp)
    if staged_paths:
        staged_df = target.spark.read.schema(target.read().schema).parquet(
            *staged_paths
        )
        timestamps_df = timestamps_df.unionByName(
            staged_df.select(timestamp), allowMissingColumns=True
        )
    staged_day = when(col(LOAD).isNull(), _batch_day(col("timestamp"))).alias(
        "waiting_day"
    )
    batch_stats_df = timestamps_df.groupBy(LOAD, staged_day).agg(
        count("*").alias("rows"), F.max("timestamp").alias("latest")
    )
    # There is only one row per load or day, so an unpartitioned window is safe.
    preceding_window = preceding_rows_window([], ["waiting_day", LOAD])
    return batch_stats_df.select(
        (_batch_day(col("latest")).cast("timestamp_ntz") + DAILY_RUN_TIME).alias(
            "batch_end"
        ),
        col("rows").alias("batch_rows"),
        coalesce(
            F.max("latest").over(preceding_window),
            lit(INITIAL_WATERMARK).cast("timestamp_ntz"),
        ).alias("mark_before"),
        col("latest").alias("mark_after"),
        (coalesce_zero(F.sum("rows").over(preceding_window)) + col("rows")).alias(
            "target_rows"
        ),
        coalesce(
            LOAD, count("waiting_day").over(preceding_window) + last_load + 1
        ).alias(LOAD),
    )
