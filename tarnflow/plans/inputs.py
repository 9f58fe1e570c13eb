"""Read query inputs from a data directory.

A data directory is a read-only snapshot of the source and the lake's bronze table.
Queries whose jobs write tables run those jobs in their own scratch lake.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tarnflow.events import CORRECTION_SCHEMA, EVENT_SCHEMA, REQUEST_SCHEMA
from tarnflow.operators.vectors import Vectors
from tarnflow.plans.features.summaries import FEATURE_INPUTS, snapshot_summaries
from tarnflow.plans.features.table import derive_features, user_features, user_vectors
from tarnflow.plans.gold.build import GOLD_COLUMNS, flatten_events
from tarnflow.plans.ingest.sync import compute_watermark, read_rows_after
from tarnflow.plans.layers import Layers
from tarnflow.session import checkpoint
from tarnflow.sources.files import read_table

# The snapshot date, the last sync date of its bronze table, and the month-start dates to backfill.
SNAPSHOT_DATE = date(2024, 2, 1)
LAST_SYNC_DATE = date(2024, 1, 25)
BACKFILL_DATES = (date(2023, 11, 1), date(2023, 12, 1), date(2024, 1, 1), SNAPSHOT_DATE)


def read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read source events with their stored schema, so a sync can detect schema drift."""
    return read_table(spark, data_dir, "source_events")


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_events", EVENT_SCHEMA)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_corrections", CORRECTION_SCHEMA)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "neighbor_requests", REQUEST_SCHEMA)


def read_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read source events newer than the bronze watermark."""
    return read_rows_after(
        read_source(spark, data_dir),
        "ts",
        compute_watermark(read_bronze(spark, data_dir)),
    )


def read_gold(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read bronze events and flatten them into the given gold columns (all by default)."""
    return flatten_events(read_bronze(spark, data_dir), columns or GOLD_COLUMNS)


def read_new_gold(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read unsynced source events and flatten them into the given gold columns (all by default)."""
    return flatten_events(read_new_events(spark, data_dir), columns or GOLD_COLUMNS)


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user features from bronze as of the snapshot date."""
    return user_features(read_gold(spark, data_dir, *FEATURE_INPUTS), SNAPSHOT_DATE)


def read_users(spark: SparkSession, data_dir: str) -> Vectors:
    """Return standardized feature vectors for the identified users in bronze."""
    return user_vectors(read_features(spark, data_dir))


def read_features_around_sync(
    spark: SparkSession, data_dir: str, pre_sync_date: date
) -> tuple[DataFrame, DataFrame]:
    """Compute features before the next sync (as of ``pre_sync_date``) and after it, in one pass over bronze."""
    existing_df = read_gold(spark, data_dir, *FEATURE_INPUTS).withColumn(
        "synced", lit(False)
    )
    new_df = read_new_gold(spark, data_dir, *FEATURE_INPUTS).withColumn(
        "synced", lit(True)
    )
    summaries = snapshot_summaries(
        existing_df.unionByName(new_df), "synced", [False, True]
    )
    features = checkpoint(
        derive_features(
            summaries, when(col("synced"), SNAPSHOT_DATE).otherwise(pre_sync_date)
        )
    )
    return features.where("NOT synced").drop("synced"), features.where("synced").drop(
        "synced"
    )


def create_bronze_lake(spark: SparkSession, data_dir: str) -> Layers:
    """Create a scratch lake with a copy of the data directory's bronze table."""
    layers = Layers.scratch(spark)
    layers.bronze.replace(read_bronze(spark, data_dir))
    return layers


def create_gold_lake(spark: SparkSession, data_dir: str, *columns: str) -> Layers:
    """Create a scratch lake with a gold table of the given columns (all by default), built from bronze."""
    layers = Layers.scratch(spark)
    layers.gold.replace(read_gold(spark, data_dir, *columns))
    return layers


def append_new_gold(layers: Layers, data_dir: str) -> None:
    """Append unsynced source events to the gold table created by :func:`create_gold_lake`."""
    gold = layers.gold
    gold.append(
        read_new_gold(gold.spark, data_dir, *gold.read().columns), gold.last_load() + 1
    )
