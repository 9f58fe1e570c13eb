"""Streaming queries. Each processes all available files in a data directory and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.events import CORRECTION_SCHEMA, EVENT_SCHEMA, REQUEST_SCHEMA
from tarnflow.plans.inputs import SNAPSHOT_DATE, read_bronze, read_features
from tarnflow.sources.files import stream_table
from tarnflow.streaming.events import (
    apply_corrections_stream,
    deduplicate_stream,
    flatten_stream,
    sync_stream,
)
from tarnflow.streaming.layers import LiveLayers
from tarnflow.streaming.metrics import track_hours, track_sessions, track_variants
from tarnflow.streaming.users import (
    serve_neighbor_requests_stream,
    update_features_stream,
)


def stream_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source rows that are newer than the bronze high-water mark."""
    table = LiveLayers.scratch(spark).new_events
    sync_stream(
        stream_table(spark, data_dir, "source_events", EVENT_SCHEMA),
        read_bronze(spark, data_dir),
        table,
    )
    return table.read()


def stream_gold_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table incrementally by flattening incoming bronze rows."""
    table = LiveLayers.scratch(spark).gold
    flatten_stream(_read_bronze_stream(spark, data_dir), table)
    return table.read()


def stream_deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze rows, which overlapping syncs can deliver more than once."""
    table = LiveLayers.scratch(spark).distinct_events
    deduplicate_stream(_read_bronze_stream(spark, data_dir), table)
    return table.read()


def stream_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming corrections into a copy of bronze, recording the ID of the latest one applied."""
    table = LiveLayers.scratch(spark).corrected_events
    corrections = stream_table(spark, data_dir, "event_corrections", CORRECTION_SCHEMA)
    apply_corrections_stream(corrections, read_bronze(spark, data_dir), table)
    return table.read()


def stream_ab_variant_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the A/B variant metrics as events arrive."""
    table = LiveLayers.scratch(spark).variants
    track_variants(_read_bronze_stream(spark, data_dir), table)
    return table.read()


def stream_hourly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traffic, purchases and value per device. Late events update past hours."""
    table = LiveLayers.scratch(spark).hours
    track_hours(_read_bronze_stream(spark, data_dir), table)
    return table.read()


def stream_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one summary row per session as events arrive."""
    table = LiveLayers.scratch(spark).sessions
    track_sessions(_read_bronze_stream(spark, data_dir), table)
    return table.read()


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each user's 43 features as events arrive."""
    layers = LiveLayers.scratch(spark)
    update_features_stream(
        _read_bronze_stream(spark, data_dir),
        layers.user_summaries,
        layers.features,
        SNAPSHOT_DATE,
    )
    return layers.features.read()


def stream_knn_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve nearest-neighbor requests for similar users as they arrive."""
    layers = LiveLayers.scratch(spark)
    requests = stream_table(spark, data_dir, "neighbor_requests", REQUEST_SCHEMA)
    serve_neighbor_requests_stream(
        requests,
        read_features(spark, data_dir),
        layers.searched_features,
        layers.answers,
    )
    return layers.answers.read()


def _read_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "bronze_events", EVENT_SCHEMA)
