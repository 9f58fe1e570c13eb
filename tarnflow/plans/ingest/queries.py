"""Entry points that run the sync, repair and audit jobs against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.operators.versions import upsert
from tarnflow.plans.ingest import audit, sync
from tarnflow.plans.ingest.catch_up import catch_up
from tarnflow.plans.ingest.compaction import compact
from tarnflow.plans.ingest.configured import sync_configured
from tarnflow.plans.ingest.exports import load_export
from tarnflow.plans.ingest.repair import (
    apply_corrections,
    get_latest_corrections,
    merge_source,
    remove_repeats,
)
from tarnflow.plans.inputs import (
    read_bronze,
    read_corrections,
    read_new_events,
    read_source,
    create_bronze_lake,
)
from tarnflow.plans.layers import Layers
from tarnflow.session import show_report
from tarnflow.sources.files import read_table
from tarnflow.sources.lake import Lake

# Tables in the data directory that come from the source database.
SOURCE_TABLES = (
    "source_events",
    "event_corrections",
    "migrated_events",
    "exported_events",
)


def incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily sync, appending source events newer than the watermark, and return bronze."""
    bronze = create_bronze_lake(spark, data_dir).bronze
    sync.sync_table(read_source(spark, data_dir), bronze)
    return bronze.read()


def first_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create bronze in an empty lake, run the initial historical load, and return the table."""
    bronze = Layers.scratch(spark).bronze
    sync.sync_table(read_source(spark, data_dir), bronze)
    return bronze.read()


def full_refresh_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh and return bronze, repairing any rows that earlier syncs missed or duplicated."""
    bronze = create_bronze_lake(spark, data_dir).bronze
    sync.refresh_table(read_source(spark, data_dir), bronze)
    return bronze.read()


def lookback_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync with a three-day lookback window for late-arriving events, and return bronze."""
    bronze = create_bronze_lake(spark, data_dir).bronze
    sync.sync_with_lookback(read_source(spark, data_dir), bronze)
    return bronze.read()


def schema_evolution_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync from the migrated source, which has new columns and a different column order, and return bronze."""
    bronze = create_bronze_lake(spark, data_dir).bronze
    sync.sync_table(
        read_table(spark, data_dir, "migrated_events"), bronze, add_columns=True
    )
    return bronze.read()


def configured_table_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sync for each row of ``sync_configs``, and report what it loaded or why it failed validation."""

    def find_source(_namespace: str, table_name: str) -> DataFrame | None:
        return (
            read_table(spark, data_dir, table_name)
            if table_name in SOURCE_TABLES
            else None
        )

    return sync_configured(
        read_table(spark, data_dir, "sync_configs"), find_source, Lake.scratch(spark)
    )


def daily_catch_up_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the backlog to bronze in daily batches, and return the log of batch sizes and watermarks."""
    layers = create_bronze_lake(spark, data_dir)
    catch_up(read_source(spark, data_dir), layers.bronze, layers.batch_log)
    return layers.batch_log.read()


def typed_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text exports, quarantine invalid rows, and return each row's status."""
    layers = Layers.scratch(spark)
    return load_export(
        read_table(spark, data_dir, "exported_events"),
        layers.exported_events,
        layers.quarantine,
    )


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest correction for each event, and return bronze."""
    bronze = create_bronze_lake(spark, data_dir).bronze
    apply_corrections(read_corrections(spark, data_dir), bronze)
    return bronze.read()


def upsert_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze with the corrections upserted, without writing anything."""
    corrections_df = get_latest_corrections(read_corrections(spark, data_dir)).drop(
        "correction_id"
    )
    return upsert(read_bronze(spark, data_dir), corrections_df, "id")


def source_mirror_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the source into bronze on id, and return bronze with the merge action for each row."""
    return merge_source(
        read_source(spark, data_dir), create_bronze_lake(spark, data_dir).bronze
    )


def bronze_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze, and return the latest row for each id with the id's original row count."""
    return remove_repeats(create_bronze_lake(spark, data_dir).bronze)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply daily batches and corrections, compact the resulting small files, and return bronze."""
    layers = create_bronze_lake(spark, data_dir)
    catch_up(read_source(spark, data_dir), layers.bronze, layers.batch_log)
    apply_corrections(read_corrections(spark, data_dir), layers.bronze)
    show_report("bronze files", compact(layers.bronze))
    return layers.bronze.read()


def sync_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze with the source, and report every pending, missed, deleted, changed or duplicated event."""
    return audit.reconcile(read_source(spark, data_dir), read_bronze(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late each day's events reached the source, to help choose a lookback window."""
    return audit.lateness_by_day(read_source(spark, data_dir))


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the next sync would fetch, append and still miss for lookback windows of 0 to 30 days."""
    return audit.lookback_coverage(
        read_source(spark, data_dir), read_bronze(spark, data_dir)
    )


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp up to which bronze is synced."""
    return sync.high_water_mark(read_bronze(spark, data_dir))


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch that the next sync would append."""
    return read_new_events(spark, data_dir)
