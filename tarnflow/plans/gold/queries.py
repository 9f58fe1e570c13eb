"""Entry points that run the gold jobs and reports against a data directory."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tarnflow.events import CORE_TYPES
from tarnflow.plans.gold.build import DOCUMENT_COLUMNS, extend_gold, rebuild_gold
from tarnflow.plans.gold.corrections import rebuild_daily_gold, restate_daily_partitions
from tarnflow.plans.gold.quality import (
    DUPLICATE_FIELDS,
    field_agreement,
    field_quality,
    key_inventory,
)
from tarnflow.plans.ingest.sync import sync_table
from tarnflow.plans.inputs import (
    read_bronze,
    read_corrections,
    read_gold,
    read_source,
    create_bronze_lake,
    create_gold_lake,
)
from tarnflow.plans.layers import Layers


def gold_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the gold table, with 21 typed columns per bronze row."""
    return create_gold_lake(spark, data_dir).gold.read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync bronze, then incrementally refresh and return gold, flattening only the new batch."""
    layers = create_bronze_lake(spark, data_dir)
    rebuild_gold(layers.bronze, layers.gold)
    sync_table(read_source(spark, data_dir), layers.bronze)
    extend_gold(layers.bronze, layers.gold)
    return layers.gold.read()


def gold_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections to the date-partitioned gold table, and report the changes to each affected partition."""
    gold = Layers.scratch(spark).gold_by_day
    rebuild_daily_gold(read_bronze(spark, data_dir), gold)
    return restate_daily_partitions(read_corrections(spark, data_dir), gold)


def json_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each gold JSON field by cause: null document, malformed document, missing key or invalid value."""
    return field_quality(read_bronze(spark, data_dir))


def json_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every top-level JSON key in use, to detect schema drift."""
    return key_inventory(read_bronze(spark, data_dir))


def duplicate_field_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often an event's metadata and user attributes disagree on tier, country and account age."""
    return field_agreement(
        read_gold(spark, data_dir, "user_id", *chain(*DUPLICATE_FIELDS.values()))
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four core columns of every event, strictly cast to their gold types."""
    return read_gold(spark, data_dir, *CORE_TYPES)


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's id and its seven typed payload fields."""
    return read_gold(spark, data_dir, "id", *DOCUMENT_COLUMNS["payload"])


def flatten_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's id and its six typed metadata fields."""
    return read_gold(spark, data_dir, "id", *DOCUMENT_COLUMNS["metadata"])


def flatten_user_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's id and its four typed user attributes."""
    return read_gold(spark, data_dir, "id", *DOCUMENT_COLUMNS["user_attributes"])
