"""Definitions of the lake tables shared between jobs."""

from pyspark.sql import SparkSession

from tarnflow.sources.lake import (
    BucketedTable,
    Lake,
    LoadTable,
    PartitionedTable,
    RangedTable,
    Table,
)


class Layers:
    """Registry of all tables written by the batch jobs, from raw events to user segments."""

    def __init__(self, lake: Lake):
        self.lake, self.spark = lake, lake.spark

        self.bronze = RangedTable(lake, "bronze.events")
        self.batch_log = LoadTable(lake, "bronze.batch_log")
        self.exported_events = Table(lake, "bronze.exported_events")
        self.quarantine = Table(lake, "bronze.export_quarantine")

        self.gold = LoadTable(lake, "gold.events")
        self.gold_by_day = PartitionedTable(lake, "gold.events_by_day", "event_date")

        self.page_totals = Table(lake, "metrics.page_totals")
        self.page_visitors = BucketedTable(lake, "metrics.page_visitors", "visit")
        self.daily_reach = Table(lake, "metrics.daily_reach")

        self.features = Table(lake, "users.features")
        self.feature_history = PartitionedTable(
            lake, "users.feature_history", "run_date"
        )
        self.user_map = Table(lake, "users.principal_coordinates")
        self.segments = Table(lake, "users.segments")
        self.segment_model = Table(lake, "users.segment_model")
        self.cluster_neighbors = Table(lake, "users.cluster_neighbors")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Layers":
        """Return the tables of a new, empty scratch lake."""
        return cls(Lake.scratch(spark))

    def tables(self) -> list[Table]:
        """Return all tables except the five accessed through :meth:`metric`."""
        return [table for table in vars(self).values() if isinstance(table, Table)]

    def metric(self, name: str) -> Table:
        return Table(self.lake, f"metrics.{name}")
