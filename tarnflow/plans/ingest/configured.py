"""Run one incremental sync per row of a configuration table."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tarnflow.plans.ingest.sync import (
    Source,
    SyncValidationError,
    get_stored_watermark,
    sync_table,
)
from tarnflow.session import run_concurrently, create_small_dataframe
from tarnflow.sources.lake import Lake, LoadTable, encode_catalog_name

log = logging.getLogger(__name__)

# Resolves a source table by namespace and name, returning None if it does not exist.
SourceFinder = Callable[[str, str], Source | None]


def sync_configured(
    configs: DataFrame, find_source: SourceFinder, lake: Lake
) -> DataFrame:
    """Run each configured sync, and report its status, batch size and new watermark.

    ``configs`` is a manually maintained table with ``config_id``, ``source_schema``, ``source_table`` and
    ``watermark_column`` (null means ``ts``). An invalid config creates nothing and does not block the other syncs.
    """

    def run_sync(config: Row) -> tuple:
        watermark_column = (
            "ts" if config.watermark_column is None else config.watermark_column
        )
        source = find_source(config.source_schema, config.source_table)
        try:
            if source is None:
                raise SyncValidationError(
                    "unknown_table", f"there is no source table {config.source_table!r}"
                )
            target = configured_target(lake, config)
            row_count = sync_table(source, target, watermark_column)
        except SyncValidationError as error:
            log.info("refused config %d: %s", config.config_id, error)
            return config.config_id, error.reason, None, None
        return (
            config.config_id,
            "synced",
            row_count,
            get_stored_watermark(target, watermark_column, target.last_load()),
        )

    results = run_concurrently(lake.spark, run_sync, configs.collect())
    report_df = create_small_dataframe(
        lake.spark,
        results,
        "config_id bigint, status string, batch_rows bigint, mark string",
    )
    return report_df.withColumn(
        "high_water_mark", col("mark").cast("timestamp_ntz")
    ).drop("mark")


def configured_target(lake: Lake, config: Row) -> LoadTable:
    """Return a config's target table, in the same namespace as its source.

    Each config has its own target because two configs may sync one table using different watermark columns.
    """
    table_name = encode_catalog_name(f"{config.source_table}_{config.config_id}")
    return LoadTable(lake, f"{encode_catalog_name(config.source_schema)}.{table_name}")
