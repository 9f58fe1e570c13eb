"""The daily pipeline, from the source to the metric and feature tables."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tarnflow.functions.numbers import coalesce_zero
from tarnflow.plans.features.table import update_features
from tarnflow.plans.gold.build import extend_gold, rebuild_gold
from tarnflow.plans.ingest.sync import Source, sync_table
from tarnflow.plans.layers import Layers
from tarnflow.plans.metrics.tables import METRIC_TABLES, refresh_metrics


def refresh_lake(
    source: Source,
    layers: Layers,
    run_date: date | None = None,
    incremental: bool = False,
) -> None:
    """Sync bronze, then rebuild gold, the metrics and the features, each from its persisted upstream layer.

    A failed stage aborts the run. Every stage is atomic, so the pipeline is safe to rerun from the start.
    With ``incremental``, gold and the features process only new data and produce the same result.
    """
    sync_table(source, layers.bronze)
    (extend_gold if incremental else rebuild_gold)(layers.bronze, layers.gold)
    refresh_metrics(layers)
    update_features(layers.gold, layers.features, run_date)


def layer_totals(layers: Layers) -> DataFrame:
    """Return each stored table's row count, event count and total value, for reconciliation across layers."""
    totals = [
        _table_totals("bronze", layers.bronze.read(), lit(1)),
        _table_totals(
            "gold",
            layers.gold.read().withColumnRenamed("payload_value", "total_value"),
            lit(1),
        ),
        *[
            _table_totals(
                name,
                layers.metric(name).read().withColumnsRenamed(table.stacked_names),
                col("total_events"),
            )
            for name, table in METRIC_TABLES.items()
        ],
        _table_totals("user_features", layers.features.read(), col("total_events")),
    ]
    return reduce(DataFrame.unionByName, totals)


def _table_totals(
    table_name: str, rows: DataFrame, events_per_row: Column
) -> DataFrame:
    value = col("total_value") if "total_value" in rows.columns else lit(None)
    return rows.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        coalesce_zero(F.sum(events_per_row)).alias("event_count"),
        F.sum(value.cast("decimal(38,2)")).alias("total_value"),
    )
