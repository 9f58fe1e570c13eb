"""Jobs that restate bronze rows: applying corrections, merging with the source, and deduplication."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, when

from tarnflow.events import EVENT_COLUMNS
from tarnflow.operators.joins import LookupTable
from tarnflow.operators.versions import latest_per_key
from tarnflow.plans.ingest.audit import find_mismatches
from tarnflow.plans.ingest.sync import Source, prepare_target, snapshot_source
from tarnflow.sources.lake import LOAD, PART, LoadTable

log = logging.getLogger(__name__)

MERGE_ACTIONS = ("inserted", "replaced", "deleted")


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each event, with the event columns and ``correction_id``."""
    return latest_per_key(
        corrections.select(*EVENT_COLUMNS, "correction_id"), "id", ["correction_id"]
    )


def apply_corrections(corrections: DataFrame, bronze: LoadTable) -> None:
    """Upsert the latest correction for each id, replacing all existing rows with that id."""
    corrected_ids = LookupTable(corrections.select("id").distinct(), "id")
    row_count = replace_by_key(
        bronze, corrected_ids, get_latest_corrections(corrections).drop("correction_id")
    )
    log.info("corrected %d events in %s", row_count, bronze.name)


def merge_source(source: Source, bronze: LoadTable) -> DataFrame:
    """Update bronze to mirror the source, and return its rows with the merge ``action`` for each."""
    prepare_target(source.schema, bronze)
    source_df = snapshot_source(source)
    observation = Observation()
    action = (
        when(~col("in_source"), "deleted")
        .when(col("copies") == 0, "inserted")
        .otherwise("replaced")
    )
    action_counts = [
        count_if(col("action") == name).alias(name) for name in MERGE_ACTIONS
    ]
    actions_df = find_mismatches(source_df, bronze.read()).select(
        "id", action.alias("action")
    )
    changes = LookupTable(actions_df.observe(observation, *action_counts), "id")
    replace_by_key(bronze, changes, changes.join(source_df, "semi"))
    log.info("merged the source into %s: %s", bronze.name, observation.get)
    return changes.join(bronze.read(), "left").fillna({"action": "kept"})


def remove_repeats(bronze: LoadTable) -> DataFrame:
    """Deduplicate bronze to the latest row per id, and return the rows with their original counts in ``copies``.

    Ties on ``ts`` are broken by the greatest values in the other columns. Full rows are shuffled only for duplicate ids.
    """
    bronze_df = bronze.read(until=bronze.last_load())
    duplicate_ids = LookupTable(
        bronze_df.groupBy("id").agg(count("*").alias("copies")).where("copies > 1"),
        "id",
    )
    row_count = replace_by_key(
        bronze,
        duplicate_ids,
        latest_per_key(duplicate_ids.join(bronze_df, "semi"), "id", ["ts"]),
    )
    log.info("removed the repeats of %d events from %s", row_count, bronze.name)
    return duplicate_ids.join(bronze.read(), "left").fillna({"copies": 1})


def replace_by_key(
    table: LoadTable, stale_keys: LookupTable, replacements: DataFrame
) -> int:
    """Delete rows matching ``stale_keys``, insert ``replacements``, and return the number of rows inserted.

    Only partitions containing a stale key are rewritten. Replacements are appended first, so an interruption loses
    no events, but it may leave both old and new versions of some until the job is rerun.
    """
    last_load = table.last_load()
    stale_df = stale_keys.join(
        table.read_with_loads(until=last_load).select(*stale_keys.keys, LOAD, PART),
        "semi",
    )
    affected_partitions = stale_df.select(LOAD, PART).distinct().collect()
    row_count = table.append(replacements, last_load + 1)
    table.rewrite(affected_partitions, lambda df: stale_keys.join(df, "anti"))
    return row_count
