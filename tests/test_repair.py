"""Tests that repair jobs rewrite only affected partitions and lose no events when interrupted."""

from datetime import date

import pytest

from tarnflow.events import CORRECTION_SCHEMA, EVENT_SCHEMA
from tarnflow.operators import joins
from tarnflow.plans.gold.corrections import rebuild_daily_gold, restate_daily_partitions
from tarnflow.plans.ingest.audit import reconcile
from tarnflow.plans.ingest.exports import load_export
from tarnflow.plans.ingest.repair import apply_corrections, merge_source, remove_repeats
from tarnflow.sources.files import read_table
from tarnflow.sources.lake import PartitionedTable
from tests.compare import assert_same_rows
from tests.metrics import collect_operator_metrics
from tests.shop import make_timestamp, make_correction, event, create_df, ids
from tests.stops import stopped_at

MOVED_EVENT = event(2, make_timestamp(days=1), value=2)
BATCHES = {
    1: [event(1), event(2), event(2)],
    2: [event(3, make_timestamp(days=5))],
    3: [MOVED_EVENT],
}
REPAIRED_EVENTS = [event(1), MOVED_EVENT, event(3, make_timestamp(days=5))]
CORRECTIONS = [
    make_correction(8, MOVED_EVENT),
    make_correction(7, event(2, None)),
    make_correction(8, MOVED_EVENT),
]

JOBS = {
    "correct": lambda bronze: apply_corrections(
        create_df(bronze.spark, CORRECTIONS, CORRECTION_SCHEMA), bronze
    ),
    "merge": lambda bronze: merge_source(
        create_df(bronze.spark, REPAIRED_EVENTS), bronze
    ),
    "deduplicate": remove_repeats,
}


@pytest.fixture
def bronze(spark, layers):
    layers.bronze.create(EVENT_SCHEMA)
    for load_id, rows in BATCHES.items():
        layers.bronze.append(create_df(spark, rows), load_id)
    return layers.bronze


def get_input_file(df, event_id):
    return df.where(f"id = {event_id}").selectExpr("input_file_name()").first()[0]


@pytest.mark.parametrize("job", JOBS)
def test_interrupted_repair_preserves_events_and_completes_on_rerun(spark, bronze, job):
    unaffected_file = get_input_file(bronze.read(), 3)
    with stopped_at(PartitionedTable, "_move_partition", 2):
        JOBS[job](bronze)
    assert set(ids(bronze.read())) == {1, 2, 3}
    for _ in range(2):
        JOBS[job](bronze)
        assert_same_rows(bronze.read(), create_df(spark, REPAIRED_EVENTS))
    assert get_input_file(bronze.read(), 3) == unaffected_file
    assert reconcile(create_df(spark, REPAIRED_EVENTS), bronze.read()).isEmpty()


def test_single_correction_rewrites_one_partition_of_large_load(
    spark, layers, monkeypatch
):
    monkeypatch.setattr("tarnflow.sources.lake.PART_ROWS", 100)
    events = [event(event_id) for event_id in range(1000)]
    layers.bronze.replace(create_df(spark, events).coalesce(1))
    original_files = set(layers.bronze.read().inputFiles())
    JOBS["correct"](layers.bronze)
    assert (
        len(original_files),
        len(original_files & set(layers.bronze.read().inputFiles())),
    ) == (10, 9)
    assert_same_rows(
        layers.bronze.read(), create_df(spark, [*events[:2], MOVED_EVENT, *events[3:]])
    )


def test_merge_above_broadcast_threshold_does_not_shuffle_unchanged_rows(
    spark, layers, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    events = [event(event_id) for event_id in range(2000)]
    layers.bronze.replace(create_df(spark, events[:1900]))
    source_df = create_df(spark, [MOVED_EVENT, *events[3:]])
    merged_df = merge_source(source_df, layers.bronze)
    assert (
        sum(collect_operator_metrics(merged_df, "Exchange", "shuffleRecordsWritten"))
        < 300
    )
    assert dict(merged_df.groupBy("action").count().collect()) == {
        "kept": 1897,
        "replaced": 1,
        "inserted": 100,
    }
    assert_same_rows(layers.bronze.read(), source_df)


def test_corrections_rewrite_only_affected_date_partitions(spark, layers):
    gold = layers.gold_by_day
    corrections_df = create_df(spark, CORRECTIONS, CORRECTION_SCHEMA)
    rebuild_daily_gold(
        create_df(
            spark,
            [event(1), event(2), event(2, None), event(3, make_timestamp(days=5))],
        ),
        gold,
    )
    unaffected_file = get_input_file(gold.read(), 3)
    with stopped_at(PartitionedTable, "_move_partition"):
        restate_daily_partitions(corrections_df, gold)
    restate_daily_partitions(corrections_df, gold)
    expected = [(1, date(2024, 1, 1)), (2, date(2024, 1, 2)), (3, date(2024, 1, 6))]
    assert sorted(gold.read().select("id", "event_date").collect()) == expected
    assert get_input_file(gold.read(), 3) == unaffected_file


def test_exported_rows_are_loaded_or_quarantined_unchanged(spark, layers, odd_folder):
    export_df = read_table(spark, odd_folder, "exported_events")
    for _ in range(2):
        status_df = load_export(export_df, layers.exported_events, layers.quarantine)
    invalid_df = export_df.join(
        status_df.where("status != 'loaded'").select("row_id", "status"), "row_id"
    )
    assert_same_rows(layers.quarantine.read(), invalid_df)
    assert layers.exported_events.read().schema == EVENT_SCHEMA
    assert (
        layers.exported_events.read().count() == export_df.count() - invalid_df.count()
    )
