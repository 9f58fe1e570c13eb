"""Batch job commands. Each function's parameters become CLI options and its docstring becomes the help text."""

from datetime import date, timedelta
from functools import partial

from tarnflow.cli.options import find_source, open_source
from tarnflow.cli.reports import write_or_show
from tarnflow.plans.daily import layer_totals, refresh_lake
from tarnflow.plans.features.diagnostics import feature_drift
from tarnflow.plans.features.table import (
    backfill_features,
    rebuild_features,
    update_features,
    user_vectors,
)
from tarnflow.plans.gold.build import extend_gold, rebuild_gold
from tarnflow.plans.gold.corrections import rebuild_daily_gold, restate_daily_partitions
from tarnflow.plans.ingest import (
    audit,
    catch_up,
    compaction,
    configured,
    exports,
    live,
    repair,
)
from tarnflow.plans.ingest.sync import (
    read_all_rows,
    refresh_table,
    snapshot_source,
    sync_table,
    sync_with_lookback,
)
from tarnflow.plans.layers import Layers
from tarnflow.plans.metrics.estimates import reach_by_period, update_daily_reach
from tarnflow.plans.metrics.incremental import page_metrics, update_page_metrics
from tarnflow.plans.metrics.tables import METRIC_TABLES, refresh_metrics
from tarnflow.plans.segments import clusters, upkeep
from tarnflow.plans.similarity.lists import serve_neighbor_requests
from tarnflow.plans.similarity.report import analyze_similarity
from tarnflow.sources.files import publish_parquet
from tarnflow.streaming.layers import LiveLayers


def daily(
    layers: Layers,
    source: str,
    schema: str,
    table: str,
    run_date: date | None,
    incremental: bool,
) -> None:
    """Run the daily pipeline: sync, gold, metrics and features."""
    refresh_lake(
        open_source(layers.spark, source, schema, table), layers, run_date, incremental
    )
    write_or_show(layer_totals(layers))


def sync(
    layers: Layers, source: str, schema: str, table: str, column: str, add_columns: bool
) -> None:
    """Append source rows newer than the bronze high-water mark."""
    sync_table(
        open_source(layers.spark, source, schema, table),
        layers.bronze,
        column,
        add_columns,
    )


def sync_lookback(
    layers: Layers, source: str, schema: str, table: str, column: str, hours: float
) -> None:
    """Sync with a lookback window to capture late-arriving events."""
    source_table = open_source(layers.spark, source, schema, table)
    sync_with_lookback(
        source_table, layers.bronze, column, lookback=timedelta(hours=hours)
    )


def sync_live(layers: Layers, source: str, schema: str, table: str) -> None:
    """Sync by id from a database with concurrent writes, without skipping rows."""
    live.sync_live(open_source(layers.spark, source, schema, table), layers.bronze)


def sync_backlog(
    layers: Layers, source: str, schema: str, table: str, column: str
) -> None:
    """Ingest a backlog in daily batches, recording each in the batch log."""
    catch_up.catch_up(
        open_source(layers.spark, source, schema, table),
        layers.bronze,
        layers.batch_log,
        column,
    )
    write_or_show(layers.batch_log.read().orderBy("batch_end", ascending=False))


def sync_configured(layers: Layers, source: str, configs: str) -> None:
    """Sync each table listed in a config table to its own lake table."""
    configs_df = layers.spark.read.parquet(configs)
    write_or_show(
        configured.sync_configured(
            configs_df, partial(find_source, layers.spark, source), layers.lake
        )
    )


def full_refresh(layers: Layers, source: str, schema: str, table: str) -> None:
    """Overwrite bronze with a full load of the source."""
    refresh_table(open_source(layers.spark, source, schema, table), layers.bronze)


def reconcile(
    layers: Layers, source: str, schema: str, table: str, output: str | None
) -> None:
    """List events that differ between bronze and the source."""
    write_or_show(
        audit.reconcile(
            read_all_rows(open_source(layers.spark, source, schema, table)),
            layers.bronze.read(),
        ),
        output,
    )


def lateness(
    layers: Layers, source: str, schema: str, table: str, output: str | None
) -> None:
    """Report event arrival delay at the source by day."""
    write_or_show(
        audit.lateness_by_day(
            snapshot_source(open_source(layers.spark, source, schema, table))
        ),
        output,
    )


def lookback_coverage(
    layers: Layers, source: str, schema: str, table: str, output: str | None
) -> None:
    """Compare lookback windows by the rows a sync would fetch, append and still miss."""
    source_df = read_all_rows(open_source(layers.spark, source, schema, table))
    write_or_show(audit.lookback_coverage(source_df, layers.bronze.read()), output)


def merge(layers: Layers, source: str, schema: str, table: str) -> None:
    """Upsert and delete bronze rows to match the source."""
    repair.merge_source(open_source(layers.spark, source, schema, table), layers.bronze)


def deduplicate(layers: Layers) -> None:
    """Deduplicate bronze, keeping the latest row per id."""
    repair.remove_repeats(layers.bronze)


def correct(layers: Layers, source: str, schema: str, table: str) -> None:
    """Apply a table of corrections to bronze."""
    repair.apply_corrections(
        snapshot_source(open_source(layers.spark, source, schema, table)), layers.bronze
    )


def compact(layers: Layers, file_mb: float) -> None:
    """Compact small bronze files and report the file count and total size before and after."""
    write_or_show(compaction.compact(layers.bronze, int(file_mb * 2**20)))


def load_export(layers: Layers, source: str, schema: str, table: str) -> None:
    """Load a text export with strict type validation and quarantine invalid records."""
    raw_df = read_all_rows(open_source(layers.spark, source, schema, table))
    write_or_show(
        exports.load_export(raw_df, layers.exported_events, layers.quarantine)
        .groupBy("status")
        .count()
    )


def gold(layers: Layers, incremental: bool) -> None:
    """Flatten the bronze JSON columns into the gold table."""
    (extend_gold if incremental else rebuild_gold)(layers.bronze, layers.gold)


def gold_by_day(layers: Layers) -> None:
    """Rebuild the date-partitioned copy of the gold table."""
    rebuild_daily_gold(layers.bronze.read(), layers.gold_by_day)


def correct_gold(
    layers: Layers, source: str, schema: str, table: str, output: str | None
) -> None:
    """Apply corrections to the date-partitioned gold table, rewriting only the affected partitions."""
    write_or_show(
        restate_daily_partitions(
            read_all_rows(open_source(layers.spark, source, schema, table)),
            layers.gold_by_day,
        ),
        output,
    )


def metrics(layers: Layers) -> None:
    """Rebuild and show the five metric tables."""
    refresh_metrics(layers)


def pages(layers: Layers, output: str | None) -> None:
    """Merge new gold loads into the page metrics."""
    update_page_metrics(layers.gold, layers.page_totals, layers.page_visitors)
    write_or_show(page_metrics(layers.page_totals.read()), output)


def reach(layers: Layers, output: str | None) -> None:
    """Merge new gold loads into the daily sketches and estimate reach per period."""
    update_daily_reach(layers.gold, layers.daily_reach)
    write_or_show(reach_by_period(layers.daily_reach.read()), output)


def features(layers: Layers, run_date: date | None, incremental: bool) -> None:
    """Build the feature table from gold."""
    if incremental:
        update_features(layers.gold, layers.features, run_date)
    else:
        rebuild_features(layers.gold.read(), layers.features, run_date)


def backfill(layers: Layers, run_dates: list[date]) -> None:
    """Backfill point-in-time feature snapshots for past dates."""
    backfill_features(layers.gold.read(), layers.feature_history, run_dates)


def similarity(layers: Layers) -> None:
    """Report the most isolated and most central users and save a similarity map of all users."""
    write_or_show(
        analyze_similarity(user_vectors(layers.features.read()), layers.user_map)
    )


def lookup(
    layers: Layers, source: str, schema: str, table: str, output: str | None
) -> None:
    """Look up the nearest-neighbor users for a table of requests."""
    requests_df = snapshot_source(open_source(layers.spark, source, schema, table))
    write_or_show(
        serve_neighbor_requests(requests_df, user_vectors(layers.features.read())),
        output,
    )


def export_clusters(layers: Layers, path: str | None) -> None:
    """Export each user's cluster and nearest neighbor as Parquet."""
    clusters.export_clusters(
        user_vectors(layers.features.read()), layers.cluster_neighbors
    )
    if path:
        publish_parquet(layers.cluster_neighbors.read(), path)


def fit_segments(layers: Layers) -> None:
    """Fit the user segmentation model and save it along with the segment assignments."""
    upkeep.store_segments(layers.features.read(), layers.segment_model, layers.segments)


def drift(layers: Layers, output: str | None) -> None:
    """Report feature drift relative to the saved segmentation model's training data."""
    scaling, _, _ = upkeep.load_model(layers.segment_model)
    write_or_show(feature_drift(scaling, user_vectors(layers.features.read())), output)


def segment_metrics(layers: Layers, output: str | None) -> None:
    """Segment users and aggregate events, sessions, purchases and value per segment."""
    users = user_vectors(layers.features.read())
    write_or_show(
        clusters.business_metrics(
            layers.gold.read(), users, clusters.fit_segments(users)
        ),
        output,
    )


def segment_moves(layers: Layers, output: str | None) -> None:
    """Count transitions between the saved segments across consecutive backfilled dates."""
    write_or_show(
        upkeep.segment_transitions(layers.feature_history.read(), layers.segment_model),
        output,
    )


def assign_segments(layers: Layers, output: str | None) -> None:
    """Assign current users to segments using the saved model."""
    write_or_show(
        upkeep.assign_segments(
            layers.features.read(), layers.segment_model, layers.segments
        ),
        output,
    )


def refit_segments(layers: Layers, output: str | None) -> None:
    """Refit segments with a warm start from the saved model, save them, and report reassignments."""
    write_or_show(
        upkeep.refit_segments(
            layers.features.read(), layers.segment_model, layers.segments
        ),
        output,
    )


def unused_folders(layers: Layers) -> None:
    """List orphaned directories that the lake's tables no longer reference. No job deletes them."""
    for table in (
        *layers.tables(),
        *map(layers.metric, METRIC_TABLES),
        *LiveLayers(layers.lake).tables(),
    ):
        for folder in table.unused_folders() if table.exists() else []:
            print(folder)
