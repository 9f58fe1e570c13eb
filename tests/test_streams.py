"""Tests that each streaming job matches its batch definition regardless of micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tarnflow.events import CORRECTION_SCHEMA, EVENT_SCHEMA, REQUEST_SCHEMA
from tarnflow.plans.inputs import SNAPSHOT_DATE, read_bronze, read_features
from tarnflow.sources.files import stream_table
from tarnflow.sources.lake import LoadTable
from tarnflow.streaming import sinks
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
from tests.compare import assert_same_rows, run_sql_definition
from tests.shop import (
    make_timestamp,
    make_correction,
    event,
    create_df,
    ids,
    append_stream_file,
    make_edge_case_tables,
)
from tests.stops import stopped_at

TABLES = make_edge_case_tables()
SCHEMAS = {"event_corrections": CORRECTION_SCHEMA, "neighbor_requests": REQUEST_SCHEMA}


@pytest.fixture
def live(lake):
    return LiveLayers(lake)


@pytest.fixture
def run_roughly(spark, tmp_path, monkeypatch):
    """Stream a table to a job in three micro-batches, injecting one failure just after a commit and one just before."""
    monkeypatch.setattr(sinks, "LOADS_BEFORE_COMPACTION", 3)

    def run_with_failures(table_name, job):
        stream = stream_table(
            spark,
            tmp_path,
            table_name,
            SCHEMAS.get(table_name, EVENT_SCHEMA),
            files_per_batch=1,
        )
        for batch_index, fail_after_commit in enumerate([None, True, False]):
            append_stream_file(tmp_path, table_name, TABLES[table_name][batch_index::3])
            if fail_after_commit is None:
                job(stream)
            else:
                with stopped_at(LoadTable, "attach", after=fail_after_commit):
                    job(stream)
        job(stream)

    return run_with_failures


@pytest.mark.parametrize(
    ("job", "table", "definition"),
    [
        (flatten_stream, "gold", "gold_events"),
        (deduplicate_stream, "distinct_events", "stream_deduplicate_events"),
        (track_variants, "variants", "stream_ab_variant_performance"),
        (track_hours, "hours", "stream_hourly_engagement"),
        (track_sessions, "sessions", "stream_session_summary"),
    ],
)
def test_bronze_streams_match_batch_definitions(
    run_roughly, live, odd_folder, job, table, definition
):
    run_roughly("bronze_events", lambda stream: job(stream, getattr(live, table)))
    assert_same_rows(
        getattr(live, table).read(), run_sql_definition(odd_folder, definition)
    )


def test_features_stream_handles_advancing_run_date(run_roughly, live, odd_folder):
    run_dates = iter(
        [date(2024, 1, 20), date(2024, 1, 21), SNAPSHOT_DATE, SNAPSHOT_DATE]
    )
    tables = live.user_summaries, live.features
    run_roughly(
        "bronze_events",
        lambda stream: update_features_stream(stream, *tables, next(run_dates)),
    )
    assert_same_rows(
        live.features.read(), run_sql_definition(odd_folder, "user_features")
    )


def test_corrections_stream_matches_batch_definition(
    spark, run_roughly, live, odd_folder
):
    bronze_df = read_bronze(spark, odd_folder)
    run_roughly(
        "event_corrections",
        lambda stream: apply_corrections_stream(
            stream, bronze_df, live.corrected_events
        ),
    )
    assert_same_rows(
        live.corrected_events.read(),
        run_sql_definition(odd_folder, "stream_upsert_corrections"),
    )


def test_correction_batches_write_only_changed_rows(spark, live, tmp_path):
    for batch_index in range(4):
        append_stream_file(
            tmp_path,
            "event_corrections",
            [make_correction(batch_index, event(batch_index * 25, None))],
        )
    stream = stream_table(
        spark, tmp_path, "event_corrections", CORRECTION_SCHEMA, files_per_batch=1
    )
    apply_corrections_stream(
        stream, create_df(spark, map(event, range(100))), live.corrected_events
    )
    written_df = spark.read.parquet(
        live.corrected_events.changes.home, recursiveFileLookup=True
    )
    assert (written_df.count(), live.corrected_events.read().count()) == (104, 100)
    assert ids(live.corrected_events.read().where("ts IS NULL")) == [0, 25, 50, 75]


def test_neighbor_requests_stream_matches_batch_definition(
    spark, run_roughly, live, odd_folder
):
    features_df = read_features(spark, odd_folder)
    tables = (live.searched_features, live.answers)
    run_roughly(
        "neighbor_requests",
        lambda stream: serve_neighbor_requests_stream(stream, features_df, *tables),
    )
    assert_same_rows(live.answers.read(), run_sql_definition(odd_folder, "knn_lookup"))


def test_sync_stream_keeps_initial_watermark(spark, live, tmp_path):
    stream = stream_table(spark, tmp_path, "source_events", EVENT_SCHEMA)
    counts = []
    for incoming_events, last_synced_day in [
        ([event(9, make_timestamp(days=9)), event(1, make_timestamp(days=1))], 1),
        ([event(2, make_timestamp(days=2))], 5),
        ([], 5),
    ]:
        append_stream_file(tmp_path, "source_events", incoming_events)
        counts.append(
            sync_stream(
                stream,
                create_df(spark, [event(0, make_timestamp(days=last_synced_day))]),
                live.new_events,
            )
        )
    assert (counts, ids(live.new_events.read())) == ([1, 1, 0], [2, 9])


def test_running_stream_processes_new_files(spark, live, tmp_path):
    append_stream_file(tmp_path, "bronze_events", [])
    stream = stream_table(spark, tmp_path, "bronze_events", EVENT_SCHEMA)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(track_sessions, stream, live.sessions, "100 milliseconds")
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        [query] = spark.streams.active
        try:
            for event_count in (1, 2):
                append_stream_file(
                    tmp_path, "bronze_events", [event(event_count, session_id="visit")]
                )
                # The first call may return after a file listing that started before this file was written.
                query.processAllAvailable()
                query.processAllAvailable()
                assert live.sessions.read().select(
                    "session_id", "total_events"
                ).collect() == [("visit", event_count)]
        finally:
            query.stop()
        future.result()


def test_keyed_table_returns_latest_row_per_key_before_and_after_compaction(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(sinks, "LOADS_BEFORE_COMPACTION", 3)
    table = sinks.KeyedTable(lake, "live.counts", ["key"])
    expected = {}
    for load_id in range(1, 6):
        expected |= {None: load_id, load_id: load_id}
        updates_df = spark.createDataFrame(
            [(None, load_id), (load_id, load_id)], "key int, version int"
        )
        table.create(updates_df.schema)
        table.upsert(updates_df, load_id)
        assert (
            dict(table.read().collect())
            == dict(spark.table(table.name).collect())
            == expected
        )
        assert len(table.changes.loads()) < 3


def test_stream_rejects_table_written_by_batch_job(spark, layers, tmp_path):
    layers.gold.replace(spark.range(1))
    stream = stream_table(spark, tmp_path, "bronze_events", EVENT_SCHEMA)
    with pytest.raises(ValueError, match="a table of its own"):
        flatten_stream(stream, sinks.StreamTable(layers.lake, "gold.events"))
