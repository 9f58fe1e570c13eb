"""Tests for JDBC reads, using the embedded Derby database bundled with Spark."""

import pytest
from tarnflow.plans.ingest.repair import merge_source
from tarnflow.plans.ingest.sync import stage_new_rows, sync_table, sync_with_lookback
from tarnflow.session import unique_name
from tarnflow.sources.database import DatabaseTable
from tests.compare import assert_same_rows
from tests.shop import EPOCH, make_timestamp, event, create_df, ids

EVENTS = [
    event(2**33 + i, make_timestamp(hours=i, microseconds=i)) for i in range(40)
] + [
    event(1, None),
    event(2, EPOCH),
    event(
        2**33 + 40,
        make_timestamp(days=2),
        "",
        None,
        payload="é\U0001f600 " * 20_000,
        metadata=None,
    ),
]


@pytest.fixture
def connection(spark):
    # Dummy credentials for the test database.
    options = {
        "url": f"jdbc:derby:memory:{unique_name()};create=true",
        "user": "SHOP",
        "password": "unchecked",
    }
    insert_events(create_df(spark, EVENTS), options)
    return options


def insert_events(df, connection):
    df.write.format("jdbc").options(dbtable="EVENTS", **connection).mode(
        "append"
    ).save()


@pytest.mark.parametrize("connections", [1, 4])
def test_staged_batch_is_complete_for_any_connection_count(
    spark, connection, connections
):
    table = DatabaseTable(
        spark, {**connection, "numPartitions": connections}, "SHOP", "EVENTS"
    )
    batch_df = stage_new_rows(table, create_df(spark, EVENTS[:20]))
    insert_events(create_df(spark, [event(3, make_timestamp(days=1))]), connection)
    assert_same_rows(batch_df, create_df(spark, EVENTS[20:40] + EVENTS[42:]))
    assert batch_df.selectExpr("spark_partition_id()").distinct().count() == connections


def test_table_without_integer_columns_is_partitioned_by_timestamp(spark, connection):
    source_df = create_df(spark, EVENTS[:41]).selectExpr("string(id) AS id", "ts")
    source_df.write.format("jdbc").options(dbtable="BY_TEXT", **connection).save()
    table = DatabaseTable(spark, {**connection, "numPartitions": 4}, "SHOP", "BY_TEXT")
    batch_df = table.read_after("ts", str(make_timestamp(hours=10)))
    assert_same_rows(table.read(), source_df)
    assert (
        batch_df.count(),
        batch_df.selectExpr("spark_partition_id()").distinct().count(),
    ) == (30, 4)


def test_incremental_read_fixes_upper_bound_at_start(spark, connection):
    batch_df = DatabaseTable(spark, connection, "SHOP", "EVENTS").read_after(
        "ts", str(make_timestamp(hours=40))
    )
    insert_events(create_df(spark, [event(3, make_timestamp(days=3))]), connection)
    assert ids(batch_df) == [2**33 + 40]


def test_exists_distinguishes_missing_table_from_unreachable_database(
    spark, connection
):
    assert DatabaseTable(spark, connection, "SHOP", "EVENTS").exists()
    assert not DatabaseTable(spark, connection, "SHOP", 'EVENTS" --').exists()
    with pytest.raises(Exception, match="not found|FAILED_JDBC"):
        DatabaseTable(
            spark, {"url": "jdbc:derby:memory:nowhere"}, "SHOP", "EVENTS"
        ).exists()
