"""Entry point for the end-to-end daily pipeline on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.plans.daily import layer_totals, refresh_lake
from tarnflow.plans.inputs import SNAPSHOT_DATE, read_source, create_bronze_lake


def daily_lake_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sync, gold, metric and feature jobs in order and return the totals of the eight stored tables."""
    layers = create_bronze_lake(spark, data_dir)
    refresh_lake(read_source(spark, data_dir), layers, SNAPSHOT_DATE)
    return layer_totals(layers)
