"""Streaming jobs that update user features and serve similar-user requests."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit

from tarnflow.events import ANSWER_SCHEMA
from tarnflow.operators.joins import LookupTable
from tarnflow.plans.features.summaries import (
    FEATURE_INPUTS,
    USER_KEY,
    aggregate_facts,
    facts_to_summaries,
    merge_summaries,
    explode_facts,
)
from tarnflow.plans.features.table import derive_features, user_vectors
from tarnflow.plans.gold.build import flatten_events
from tarnflow.plans.similarity.lists import serve_neighbor_requests
from tarnflow.session import checkpoint
from tarnflow.sources.lake import Table
from tarnflow.streaming.sinks import KeyedTable, StreamTable, run_stream


def update_features_stream(
    bronze: DataFrame,
    summaries: KeyedTable,
    features: KeyedTable,
    run_date: date | None = None,
    every: str | None = None,
) -> None:
    """Update user features incrementally, computing recency as of ``run_date`` (default: today).

    The streaming state holds one count per user, attribute and value. Each batch merges its updated counts
    into the affected users' stored ``summaries``, so its cost does not grow with their history.
    """
    facts = explode_facts(flatten_events(bronze, FEATURE_INPUTS)).withColumn(
        "seen", current_timestamp()
    )
    # All rows of a micro-batch share one timestamp, so a fact is new if first_seen equals last_seen.
    fact_counts = aggregate_facts(
        facts,
        more=[F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen")],
    )
    changes = facts_to_summaries(fact_counts, is_new="first_seen = last_seen")

    summaries.create(changes.schema)
    _refresh_features_for_date(summaries, features, run_date or date.today())

    def upsert_batch(batch_df: DataFrame, load_id: int) -> None:
        as_of_date = run_date or date.today()
        merged = merge_summaries(batch_df)
        _refresh_features_for_date(summaries, features, as_of_date)
        if summaries.changes.loads():
            merged = checkpoint(merged)
            existing = LookupTable(merged.select(*USER_KEY), *USER_KEY).join(
                summaries.read(), "semi"
            )
            merged = merge_summaries(merged.unionByName(existing))
        summaries.upsert(merged, load_id)
        features.upsert(
            derive_features(
                summaries.changes.read(load_id - 1, load_id), lit(as_of_date)
            ),
            load_id,
        )

    run_stream(changes, features, upsert_batch, every)


def serve_neighbor_requests_stream(
    requests: DataFrame,
    features: DataFrame,
    snapshot: Table,
    responses: StreamTable,
    every: str | None = None,
) -> None:
    """Append a response for each incoming similar-user request.

    The first run saves ``features`` to ``snapshot``, so that the vectors stay the same across restarts.
    """
    if not snapshot.exists():
        snapshot.replace(features)
    vectors = user_vectors(snapshot.read())
    responses.create(ANSWER_SCHEMA)
    run_stream(
        requests,
        responses,
        lambda batch_df, load_id: responses.append_once(
            serve_neighbor_requests(batch_df, vectors), load_id
        ),
        every,
    )


def _refresh_features_for_date(
    summaries: KeyedTable, features: KeyedTable, run_date: date
) -> None:
    """Create the feature table, or recompute it for a new run date so that inactive users' recency advances too."""
    properties = features.changes.properties()
    if properties.get("run_date") == str(run_date):
        return
    all_features = derive_features(summaries.read(), lit(run_date))
    features.create(all_features.schema)
    if last_load_id := features.changes.last_load():
        features.changes.replace(all_features, last_load_id, **properties)
    features.changes.set_properties(run_date=run_date)
