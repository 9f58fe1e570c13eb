"""Streaming job commands. Each processes the files that have arrived since its last run."""

from datetime import date

from tarnflow.events import CORRECTION_SCHEMA, EVENT_SCHEMA, REQUEST_SCHEMA
from tarnflow.plans.layers import Layers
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


def stream_sync(
    layers: Layers, source: str, table: str, batch_files: int | None, every: str | None
) -> None:
    """Append incoming source rows newer than the bronze high-water mark."""
    events = stream_table(layers.spark, source, table, EVENT_SCHEMA, batch_files)
    sync_stream(events, layers.bronze.read(), LiveLayers(layers.lake).new_events, every)


def stream_gold(
    layers: Layers, source: str, table: str, batch_files: int | None, every: str | None
) -> None:
    """Flatten incoming events into gold rows."""
    events = stream_table(layers.spark, source, table, EVENT_SCHEMA, batch_files)
    flatten_stream(events, LiveLayers(layers.lake).gold, every)


def stream_distinct(
    layers: Layers, source: str, table: str, batch_files: int | None, every: str | None
) -> None:
    """Deduplicate incoming events, keeping the first occurrence."""
    events = stream_table(layers.spark, source, table, EVENT_SCHEMA, batch_files)
    deduplicate_stream(events, LiveLayers(layers.lake).distinct_events, every)


def stream_corrections(
    layers: Layers, source: str, table: str, batch_files: int | None, every: str | None
) -> None:
    """Apply incoming corrections to a copy of bronze."""
    corrections = stream_table(
        layers.spark, source, table, CORRECTION_SCHEMA, batch_files
    )
    apply_corrections_stream(
        corrections,
        layers.bronze.read(),
        LiveLayers(layers.lake).corrected_events,
        every,
    )


def stream_variants(
    layers: Layers, source: str, table: str, batch_files: int | None, every: str | None
) -> None:
    """Update the live A/B table with incoming events."""
    events = stream_table(layers.spark, source, table, EVENT_SCHEMA, batch_files)
    track_variants(events, LiveLayers(layers.lake).variants, every)


def stream_hours(
    layers: Layers, source: str, table: str, batch_files: int | None, every: str | None
) -> None:
    """Update the hourly engagement table with incoming events."""
    events = stream_table(layers.spark, source, table, EVENT_SCHEMA, batch_files)
    track_hours(events, LiveLayers(layers.lake).hours, every)


def stream_sessions(
    layers: Layers, source: str, table: str, batch_files: int | None, every: str | None
) -> None:
    """Update the session summaries with incoming events."""
    events = stream_table(layers.spark, source, table, EVENT_SCHEMA, batch_files)
    track_sessions(events, LiveLayers(layers.lake).sessions, every)


def stream_features(
    layers: Layers,
    source: str,
    table: str,
    batch_files: int | None,
    every: str | None,
    run_date: date | None,
) -> None:
    """Update features for users with new events."""
    events = stream_table(layers.spark, source, table, EVENT_SCHEMA, batch_files)
    live_layers = LiveLayers(layers.lake)
    update_features_stream(
        events, live_layers.user_summaries, live_layers.features, run_date, every
    )


def stream_lookup(
    layers: Layers, source: str, table: str, batch_files: int | None, every: str | None
) -> None:
    """Look up the nearest-neighbor users for incoming requests."""
    requests = stream_table(layers.spark, source, table, REQUEST_SCHEMA, batch_files)
    live_layers = LiveLayers(layers.lake)
    serve_neighbor_requests_stream(
        requests,
        layers.features.read(),
        live_layers.searched_features,
        live_layers.answers,
        every,
    )
