"""Tests that incremental updates match a full rebuild, including after reruns and interruptions."""

from dataclasses import replace
from datetime import date

import pytest

from tarnflow.operators import joins
from tarnflow.plans.features import summaries
from tarnflow.plans.features.table import (
    backfill_features,
    features_as_of,
    update_features,
    user_features,
)
from tarnflow.plans.gold.build import extend_gold, flatten_events
from tarnflow.plans.ingest.repair import remove_repeats
from tarnflow.plans.layers import Layers
from tarnflow.plans.metrics.incremental import (
    find_new_visitors,
    page_metrics,
    update_page_metrics,
)
from tarnflow.plans.metrics.tables import page_performance
from tarnflow.sources.lake import Table
from tests.compare import assert_same_rows
from tests.metrics import collect_operator_metrics
from tests.shop import create_df, make_edge_case_tables
from tests.stops import stopped_at
from tests.test_plans import get_plan_operators, get_query_plan

EVENTS = make_edge_case_tables()["bronze_events"]
BATCHES = [EVENTS[:300], EVENTS[300:310], EVENTS[310:]]


def ingest_batch(layers, batch_index):
    batch_df = create_df(layers.spark, BATCHES[batch_index])
    layers.bronze.create(batch_df.schema)
    layers.bronze.append(batch_df, layers.bronze.last_load() + 1)
    extend_gold(layers.bronze, layers.gold)


def test_gold_appends_incrementally_and_rebuilds_after_repair(layers):
    ingest_batch(layers, 0)
    original_files = set(layers.gold.read().inputFiles())
    ingest_batch(layers, 1)
    extend_gold(layers.bronze, layers.gold)
    assert original_files < set(layers.gold.read().inputFiles())
    assert_same_rows(layers.gold.read(), flatten_events(layers.bronze.read()))

    remove_repeats(layers.bronze)
    extend_gold(layers.bronze, layers.gold)
    assert_same_rows(layers.gold.read(), flatten_events(layers.bronze.read()))


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_page_metrics_count_each_batch_exactly_once(
    layers, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)

    def run_update():
        update_page_metrics(layers.gold, layers.page_totals, layers.page_visitors)

    ingest_batch(layers, 0)
    run_update()
    for batch_index in (1, 2):
        ingest_batch(layers, batch_index)
        with stopped_at(Table, "replace"):
            run_update()
    run_update()
    run_update()
    assert_same_rows(
        page_metrics(layers.page_totals.read()),
        page_performance(layers.gold.read()).drop("sort_rank"),
    )


def test_find_new_visitors_does_not_shuffle_bucketed_table(spark, layers):
    for batch_index in (0, 1):
        ingest_batch(layers, batch_index)
        update_page_metrics(layers.gold, layers.page_totals, layers.page_visitors)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    visitors_table = Layers(replace(layers.lake, spark=session)).page_visitors
    result_df = find_new_visitors(
        session.range(9).selectExpr("binary(string(id)) AS visit"), visitors_table
    )
    assert get_plan_operators(result_df).count(
        "Exchange"
    ) == 1 and "Bucketed: true" in get_query_plan(result_df)


def test_features_update_for_new_events_and_run_dates(layers):
    ingest_batch(layers, 0)
    update_features(layers.gold, layers.features, date(2024, 1, 25))
    ingest_batch(layers, 1)
    for run_date in (date(2024, 1, 26), date(2024, 3, 1)):
        update_features(layers.gold, layers.features, run_date)
        assert_same_rows(
            layers.features.read(), user_features(layers.gold.read(), run_date)
        )


def test_backfill_overwrites_only_requested_dates(spark, layers):
    partial_df = flatten_events(create_df(spark, BATCHES[0]))
    full_df = flatten_events(create_df(spark, EVENTS))
    december = date(2023, 12, 1)
    january = date(2024, 1, 1)
    backfill_features(partial_df, layers.feature_history, [december, january])
    backfill_features(full_df, layers.feature_history, [january])
    expected = features_as_of(partial_df, [december]).union(
        features_as_of(full_df, [january])
    )
    assert_same_rows(layers.feature_history.read().select(expected.columns), expected)


def test_backfill_partition_count_scales_with_date_count(spark, monkeypatch):
    monkeypatch.setattr(summaries, "TASK_FACTS", 300, raising=False)
    gold_df = flatten_events(create_df(spark, EVENTS))
    run_dates = [date(2024, 1, day) for day in range(4, 29, 3)]
    recent_dates_df = features_as_of(gold_df, run_dates[-3:])
    all_dates_df = features_as_of(gold_df, run_dates)
    partition_counts = [
        max(collect_operator_metrics(df, "Exchange", "numPartitions"))
        for df in (recent_dates_df, all_dates_df)
    ]
    assert partition_counts[1] > 2 * partition_counts[0]
    for run_date in (run_dates[0], run_dates[-1]):
        expected = user_features(gold_df.where(f"date(ts) < '{run_date}'"), run_date)
        assert_same_rows(
            all_dates_df.where(all_dates_df.run_date == run_date).drop("run_date"),
            expected,
        )
