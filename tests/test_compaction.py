"""Test that compaction merges small files without affecting readers or downstream jobs."""

import pytest

from tarnflow.events import CORRECTION_SCHEMA, EVENT_SCHEMA
from tarnflow.plans.gold.build import extend_gold
from tarnflow.plans.ingest.compaction import compact
from tarnflow.plans.ingest.repair import apply_corrections
from tarnflow.plans.ingest.sync import sync_table
from tarnflow.sources.lake import Table
from tests.compare import assert_same_rows
from tests.shop import make_timestamp, make_correction, event, create_df, ids
from tests.stops import stopped_at

BATCHES = [
    [event(1), event(2), event(2)],
    [event(3, None)],
    [event(4, make_timestamp(days=1))],
]
EVENTS = [row for rows in BATCHES for row in rows]


@pytest.fixture
def bronze(spark, layers):
    layers.bronze.create(EVENT_SCHEMA)
    for load_id, rows in enumerate(BATCHES, 1):
        layers.bronze.append(create_df(spark, rows).coalesce(1), load_id)
    return layers.bronze


@pytest.mark.parametrize("step", ["_add_partitions", "_promote_draft"])
def test_compaction_is_crash_safe_and_idempotent(spark, bronze, step):
    with stopped_at(Table, step):
        compact(bronze)
    assert_same_rows(bronze.read(), create_df(spark, EVENTS))
    compact(bronze)
    (compacted_file,) = bronze.read().inputFiles()
    stats_before, stats_after = compact(bronze).drop("moment").collect()
    assert (stats_before, bronze.read().inputFiles()) == (stats_after, [compacted_file])
    assert_same_rows(bronze.read(), create_df(spark, EVENTS))


def test_skips_large_files_and_reports_replaced_files(spark, bronze):
    large_batch = [event(event_id) for event_id in range(10, 10_000)]
    bronze.append(create_df(spark, large_batch).coalesce(1), 4)
    large_file = bronze.read(after=3).selectExpr("input_file_name()").first()[0]
    report_df = compact(bronze, file_bytes=20_000).select(
        "files_in_use", "files_on_disk"
    )
    assert report_df.collect() == [(4, 4), (2, 5)]
    assert (
        large_file in bronze.read().inputFiles() and len(bronze.unused_folders()) == 3
    )
    assert_same_rows(bronze.read(), create_df(spark, EVENTS + large_batch))


def test_compaction_does_not_affect_subsequent_jobs(spark, layers, bronze):
    extend_gold(bronze, layers.gold)
    compact(bronze)
    late_event = event(5, make_timestamp(hours=1))
    new_event = event(6, make_timestamp(days=2))
    corrected_event = event(2, value=7)
    sync_table(create_df(spark, [*EVENTS, late_event, new_event]), bronze)
    extend_gold(bronze, layers.gold)
    assert ids(layers.gold.read()) == [1, 2, 2, 3, 4, 6]
    apply_corrections(
        create_df(spark, [make_correction(1, corrected_event)], CORRECTION_SCHEMA),
        bronze,
    )
    assert_same_rows(
        bronze.read(),
        create_df(spark, [EVENTS[0], corrected_event, *EVENTS[3:], new_event]),
    )
