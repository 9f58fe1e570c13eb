"""Tests that approximate distinct counts and percentiles stay within their error bounds."""

import numpy as np
import pytest

from tarnflow.plans.gold.build import flatten_events
from tarnflow.plans.metrics import queries
from tarnflow.plans.metrics.estimates import (
    PERCENTILES,
    reach_by_period,
    update_daily_reach,
)
from tests.compare import assert_same_rows, run_sql_definition
from tests.shop import make_timestamp, event, create_df


@pytest.fixture(params=["shop", "odd"])
def folder(request, data_root, odd_folder):
    return data_root / "sf0.1" if request.param == "shop" else odd_folder


def assert_close(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_approx_page_reach_is_within_tolerance(spark, folder):
    result_df = queries.approx_page_performance(spark, folder)
    expected = run_sql_definition(folder, "page_performance")
    exact_columns = ["page", "total_events", "total_value_generated"]
    assert_same_rows(result_df.select(exact_columns), expected.select(exact_columns))
    expected_by_page = {row["page"]: row for row in expected.to_pylist()}
    for row in result_df.collect():
        for column in ("unique_users", "unique_sessions"):
            assert_close(row[column], expected_by_page[row.page][column])


def test_approx_reach_rollup_is_within_tolerance(spark, folder):
    gold_pdf = run_sql_definition(folder, "gold_events").to_pandas().dropna(subset="ts")
    events_by_period = {("all", None): gold_pdf}
    for grain, frequency in {"day": "D", "week": "W-SUN", "month": "M"}.items():
        for period, events in gold_pdf.groupby(gold_pdf.ts.dt.to_period(frequency)):
            events_by_period[grain, period.start_time.date()] = events
    for row in queries.approx_reach_rollup(spark, folder).collect():
        events = events_by_period.pop((row.grain, row.period_start))
        assert row.total_events == len(events)
        assert_close(row.unique_users, events.user_id.nunique())
        assert_close(row.unique_sessions, events.metadata_session_id.nunique())
    assert not events_by_period


def test_incremental_loads_merge_into_daily_reach(spark, layers):
    layers.gold.replace(
        flatten_events(
            create_df(spark, [event(1, user_id="ann"), event(2, user_id="")])
        )
    )
    update_daily_reach(layers.gold, layers.daily_reach)
    layers.gold.append(
        flatten_events(
            create_df(
                spark,
                [event(3, user_id="ann"), event(4, make_timestamp(days=1), "bob")],
            )
        ),
        2,
    )
    for _ in range(2):
        update_daily_reach(layers.gold, layers.daily_reach)
    assert layers.daily_reach.read().count() == 2
    assert reach_by_period(layers.daily_reach.read()).where(
        "grain = 'all'"
    ).collect() == [("all", None, 4, 3, 0)]


def test_approx_duration_percentiles_are_within_rank_error(spark, folder):
    durations_by_page = {}
    for row in (
        run_sql_definition(folder, "gold_events")
        .select(["payload_page", "payload_duration_ms"])
        .to_pylist()
    ):
        if row["payload_duration_ms"] is not None:
            durations_by_page.setdefault(row["payload_page"], []).append(
                row["payload_duration_ms"]
            )
    for row in queries.approx_duration_percentiles(spark, folder).collect():
        durations = np.sort(durations_by_page.pop(row.page))
        assert row.timed_events == len(durations)
        for column, quantile in PERCENTILES.items():
            ranks = np.flatnonzero(durations == row[column]) + 1
            assert (
                np.abs(ranks - quantile * len(durations)).min()
                <= 0.002 * len(durations) + 1
            )
    assert not durations_by_page
