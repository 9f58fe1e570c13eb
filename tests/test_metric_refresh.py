"""Tests for the job that refreshes all five metric tables."""

import pytest

from tarnflow.plans.gold.build import flatten_events
from tarnflow.plans.metrics import tables
from tarnflow.plans.metrics.tables import (
    METRIC_TABLES,
    refresh_metrics,
    stacked_metrics,
)
from tests.compare import assert_same_rows, run_sql_definition
from tests.shop import create_df, make_edge_case_tables, write_data_dir
from tests.test_plans import get_plan_operators

EVENTS = make_edge_case_tables()["bronze_events"]
# Synthetic event with every field null except its id.
MINIMAL_EVENT = {"id": 1}


def test_refresh_scans_gold_three_times(spark, layers, monkeypatch):
    layers.gold.replace(flatten_events(create_df(spark, EVENTS)))
    gold_df = layers.gold.read()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        layers.gold,
        "read",
        lambda until: gold_df.mapInArrow(count_rows, gold_df.schema),
    )
    refresh_metrics(layers)
    assert rows_read.value == 3 * len(EVENTS)


@pytest.mark.parametrize(
    "events",
    [[*EVENTS, *EVENTS[::3], MINIMAL_EVENT], [MINIMAL_EVENT, MINIMAL_EVENT], []],
    ids=["odd", "blank", "none"],
)
def test_shared_scans_preserve_null_groups_and_duplicate_events(
    spark, layers, tmp_path, events
):
    layers.gold.replace(flatten_events(create_df(spark, events)))
    refresh_metrics(layers)
    data_dir = write_data_dir(
        tmp_path, make_edge_case_tables() | {"bronze_events": events}
    )
    assert_same_rows(
        stacked_metrics(layers),
        run_sql_definition(data_dir, "business_metrics_refresh"),
    )
    for name in METRIC_TABLES:
        assert_same_rows(layers.metric(name).read(), run_sql_definition(data_dir, name))


def test_reports_shuffle_only_large_tables(spark, layers, monkeypatch):
    layers.gold.replace(flatten_events(create_df(spark, EVENTS)))
    operators = {}
    monkeypatch.setattr(
        tables,
        "show_report",
        lambda name, report: operators.update({name: get_plan_operators(report)}),
    )
    monkeypatch.setattr(tables, "SINGLE_WINDOW_ROWS", 4, raising=False)
    refresh_metrics(layers)
    assert "Exchange" not in operators["user_lifecycle"]
    assert "Exchange" in operators["page_performance"]
