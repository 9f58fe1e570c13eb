"""Tables maintained by the streaming jobs."""

from pyspark.sql import SparkSession

from tarnflow.sources.lake import Lake, Table
from tarnflow.streaming.sinks import CorrectedTable, KeyedTable, StreamTable


class LiveLayers:
    """Registry of streaming tables, which use a separate namespace from the batch tables."""

    def __init__(self, lake: Lake):
        self.new_events = StreamTable(lake, "live.new_events")
        self.distinct_events = StreamTable(lake, "live.distinct_events")
        self.corrected_events = CorrectedTable(lake, "live.corrected_events")
        self.gold = StreamTable(lake, "live.gold_events")

        self.variants = KeyedTable(
            lake, "live.ab_variant_performance", ["variant", "event_type"]
        )
        self.hours = KeyedTable(
            lake, "live.hourly_engagement", ["hour_start", "device"]
        )
        self.sessions = KeyedTable(lake, "live.sessions", ["session_id"])

        self.user_summaries = KeyedTable(lake, "live.user_summaries", ["user_id"])
        self.features = KeyedTable(lake, "live.user_features", ["user_id"])
        self.searched_features = Table(lake, "live.searched_features")
        self.answers = StreamTable(lake, "live.neighbor_answers")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "LiveLayers":
        """Create a registry backed by an empty scratch lake."""
        return cls(Lake.scratch(spark))

    def tables(self) -> list[Table]:
        """Return all physical tables, resolving each view to its underlying table."""
        return [getattr(table, "changes", table) for table in vars(self).values()]
