"""Tests for the sync jobs: incremental loads, validation, idempotency, concurrent runs and failure recovery."""

import pytest
from pyspark.sql.functions import col, lit

from tarnflow.plans.ingest.catch_up import catch_up
from tarnflow.plans.ingest.configured import sync_configured
from tarnflow.plans.ingest.sync import (
    SyncValidationError,
    refresh_table,
    sync_table,
    sync_with_lookback,
)
from tarnflow.sources.lake import LOAD, PART, LoadTable
from tests.shop import EPOCH, make_timestamp, event, create_df, ids
from tests.stops import stopped_at

SYNCED_EVENTS = [event(1, make_timestamp(hours=10)), event(2, make_timestamp(hours=11))]
TIED = event(3, make_timestamp(hours=11))
LATE = event(4, make_timestamp(hours=9))
NEW = event(5, make_timestamp(hours=11, microseconds=1))
SOURCE_EVENTS = [*SYNCED_EVENTS, TIED, LATE, NEW, event(6, None), event(7, EPOCH)]


@pytest.fixture
def bronze(spark, layers):
    layers.bronze.replace(create_df(spark, SYNCED_EVENTS))
    return layers.bronze


def test_sync_copies_only_rows_after_watermark_and_is_idempotent(spark, bronze):
    assert [sync_table(create_df(spark, SOURCE_EVENTS), bronze) for _ in range(3)] == [
        1,
        0,
        0,
    ]
    assert ids(bronze.read()) == [1, 2, 5]


def test_initial_sync_creates_target_from_empty_source(spark, layers):
    assert sync_table(create_df(spark, []), layers.bronze) == 0
    assert layers.bronze.read().dtypes == create_df(spark, []).dtypes
    assert sync_table(create_df(spark, SOURCE_EVENTS), layers.bronze) == 5


def test_full_refresh_copies_all_rows_and_next_sync_is_noop(spark, bronze):
    refresh_table(create_df(spark, SOURCE_EVENTS[1:]), bronze)
    assert sync_table(create_df(spark, SOURCE_EVENTS), bronze) == 0
    assert ids(bronze.read()) == [2, 3, 4, 5, 6, 7]


def test_watermark_moves_back_when_latest_row_is_deleted(spark, bronze):
    assert sync_table(create_df(spark, SYNCED_EVENTS), bronze) == 0
    partitions = bronze.read_with_loads().select(LOAD, PART).distinct().collect()
    bronze.rewrite(partitions, lambda df: df.where("id = 1"))
    assert sync_table(create_df(spark, SYNCED_EVENTS), bronze) == 1


def test_sync_supports_timezone_aware_watermark_column(spark, layers):
    source_df = create_df(spark, SOURCE_EVENTS).withColumn(
        "stored at", col("ts").cast("timestamp")
    )
    assert [sync_table(source_df, layers.bronze, "stored at") for _ in range(2)] == [
        5,
        0,
    ]


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_sync_recovers_without_data_loss_or_duplicates(
    spark, bronze, after
):
    with stopped_at(LoadTable, "attach", after=after):
        sync_table(create_df(spark, SOURCE_EVENTS), bronze)
    sync_table(create_df(spark, SOURCE_EVENTS), bronze)
    assert ids(bronze.read()) == [1, 2, 5]


@pytest.mark.parametrize("job", [sync_table, sync_with_lookback])
def test_sync_retries_from_latest_state_after_concurrent_commit(
    spark, lake, bronze, job
):
    class ConcurrentWriteTable(LoadTable):
        def attach(self, folder, load):
            job(create_df(spark, [NEW]), bronze)
            super().attach(folder, load)

    job(
        create_df(spark, [NEW, event(8, make_timestamp(hours=12))]),
        ConcurrentWriteTable(lake, "bronze.events"),
    )
    assert ids(bronze.read()) == [1, 2, 5, 8]


def test_schema_drift_is_rejected_before_writing(spark, bronze):
    source_df = create_df(spark, SOURCE_EVENTS)
    extra_column_df = source_df.withColumn("app", lit("1.0"))
    changed_type_df = extra_column_df.withColumn("id", lit("5"))
    for drifted_df, add_columns in [
        (extra_column_df, False),
        (source_df.drop("payload"), True),
        (changed_type_df, True),
    ]:
        with pytest.raises(SyncValidationError):
            sync_table(drifted_df, bronze, add_columns=add_columns)
    assert (bronze.read().columns, ids(bronze.read())) == (source_df.columns, [1, 2])


def test_new_columns_are_added_once_and_matched_by_name(spark, bronze):
    source_df = create_df(spark, SOURCE_EVENTS).withColumn("app", lit("1.0"))
    assert [
        sync_table(source_df.select(source_df.columns[::-1]), bronze, add_columns=True)
        for _ in range(2)
    ] == [1, 0]
    expected = [row | {"app": None} for row in SYNCED_EVENTS] + [NEW | {"app": "1.0"}]
    assert bronze.read().orderBy("id").toArrow().to_pylist() == expected


def test_lookback_sync_copies_late_arriving_rows_once(spark, bronze):
    source_df = create_df(
        spark,
        [
            *SOURCE_EVENTS[1:],
            event(1, make_timestamp(hours=12)),
            event(8, make_timestamp(hours=11 - 72)),
        ],
    )
    assert [sync_with_lookback(source_df, bronze) for _ in range(2)] == [(3, 2), (0, 0)]
    assert ids(bronze.read()) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("stop", [1, 2, 3, 6])
def test_interrupted_catch_up_resumes_and_produces_same_batch_log(
    spark, layers, bronze, stop
):
    backlog = [
        event(8, make_timestamp(hours=30)),
        event(9, make_timestamp(hours=30, microseconds=1)),
        event(10, make_timestamp(days=9)),
    ]
    source_df = create_df(spark, SOURCE_EVENTS + backlog)
    with stopped_at(LoadTable, "attach", stop):
        catch_up(source_df, bronze, layers.batch_log)
    catch_up(source_df, bronze, layers.batch_log)
    assert ids(bronze.read()) == [1, 2, 5, 8, 9, 10]
    assert sorted(layers.batch_log.read().collect()) == [
        (
            make_timestamp(hours=30),
            2,
            make_timestamp(hours=11),
            make_timestamp(hours=30),
            4,
        ),
        (
            make_timestamp(hours=54),
            1,
            make_timestamp(hours=30),
            make_timestamp(hours=30, microseconds=1),
            5,
        ),
        (
            make_timestamp(days=9, hours=6),
            1,
            make_timestamp(hours=30, microseconds=1),
            make_timestamp(days=9),
            6,
        ),
    ]


def test_configured_sync_skips_invalid_config_and_is_idempotent(spark, lake):
    configs_df = spark.createDataFrame(
        [(1, "good", "events", None), (2, "bad", "events", "id")],
        "config_id bigint, source_schema string, source_table string, watermark_column string",
    )
    for expected_count in (5, 0):
        report_df = sync_configured(
            configs_df, lambda _schema, _table: create_df(spark, SOURCE_EVENTS), lake
        )
        assert sorted(report_df.collect()) == [
            (1, "synced", expected_count, NEW["ts"]),
            (2, "not_timestamp", None, None),
        ]
    assert not spark.catalog.databaseExists(f"{lake.prefix}bad")
