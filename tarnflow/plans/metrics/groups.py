"""Groupings and measures for the metric tables, computed per table or from shared scans."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from tarnflow.functions.numbers import (
    money_mean,
    money_sum,
    rounded_mean,
    rounded_money_mean,
)
from tarnflow.operators.joins import null_safe_join
from tarnflow.plans.metrics.measures import (
    total_events,
    unique_sessions,
    unique_users,
    with_age_cohort,
)
from tarnflow.session import checkpoint


class Grouping(NamedTuple):
    """A metric table's grouping keys (string columns) and measure names."""

    keys: tuple[str, ...]
    measures: tuple[str, ...]


BY_TIER = Grouping(
    ("user_attributes_tier",),
    ("unique_users", "total_mrr", "avg_mrr_per_user", "total_events"),
)
BY_DEVICE = Grouping(
    ("payload_device_type",),
    (
        "unique_sessions",
        "unique_users",
        "avg_duration_ms",
        "avg_event_value",
        "total_value",
        "total_events",
    ),
)
BY_VARIANT = Grouping(
    ("metadata_ab_variant", "event_type"),
    (
        "total_events",
        "unique_users",
        "unique_sessions",
        "avg_event_value",
        "avg_duration_ms",
    ),
)
BY_PAGE = Grouping(
    ("payload_page",),
    (
        "total_events",
        "unique_users",
        "unique_sessions",
        "avg_event_value",
        "avg_duration_ms",
        "total_value",
    ),
)
BY_COHORT = Grouping(
    ("user_age_cohort",),
    ("unique_users", "avg_mrr", "total_events", "unique_sessions", "avg_event_value"),
)

# BY_PAGE is excluded: a session visits many pages, so its tasks already hold the most distinct-count state.
_SHARED_GROUPINGS = (BY_TIER, BY_DEVICE, BY_VARIANT, BY_COHORT)
_SHARED_KEYS = ("first_key", "second_key")
_DISTINCT_COUNTS = ("unique_users", "unique_sessions")


class SharedMeasures:
    """Measures by tier, device, variant and cohort from two gold scans: one for distinct counts, one for the rest.

    In a single aggregation, Spark would allocate buffers for all the sums for every distinct user and session.
    """

    def __init__(self, gold: DataFrame):
        events = with_age_cohort(gold, keep_unknown=True)
        distinct_counts = _aggregate_shared_groupings(events, _DISTINCT_COUNTS)
        sums = _aggregate_shared_groupings(
            events,
            [name for name in _measure_definitions() if name not in _DISTINCT_COUNTS],
        )
        self._rows = checkpoint(
            null_safe_join(distinct_counts, sums, ("grouping", *_SHARED_KEYS), "inner")
        )

    def of(self, grouping: Grouping) -> DataFrame:
        df = self._rows.where(col("grouping") == _SHARED_GROUPINGS.index(grouping))
        df = df.withColumnsRenamed(dict(zip(_SHARED_KEYS, grouping.keys))).select(
            *grouping.keys, *grouping.measures
        )
        return df.dropna(subset=grouping.keys) if grouping == BY_COHORT else df


def aggregate_measures(
    gold: DataFrame | SharedMeasures, grouping: Grouping
) -> DataFrame:
    """Aggregate measures by the grouping keys. Null keys are kept, but cohorts exclude events with no account age."""
    if isinstance(gold, SharedMeasures):
        return gold.of(grouping)
    events = with_age_cohort(gold) if grouping == BY_COHORT else gold
    measures = _measure_definitions()
    return events.groupBy(*grouping.keys).agg(
        *[measures[name].aggregate.alias(name) for name in grouping.measures]
    )


class _Measure(NamedTuple):
    aggregate: Column
    gold_column: str | None


def _measure_definitions() -> dict[str, _Measure]:
    value = "payload_value"
    duration = "payload_duration_ms"
    mrr = "user_attributes_mrr_value"
    return {
        "unique_users": _Measure(unique_users(), "user_id"),
        "unique_sessions": _Measure(unique_sessions(), "metadata_session_id"),
        "total_events": _Measure(total_events(), None),
        "total_value": _Measure(money_sum(value), value),
        "avg_event_value": _Measure(rounded_money_mean(value), value),
        "avg_duration_ms": _Measure(rounded_mean(duration), duration),
        "total_mrr": _Measure(money_sum(mrr), mrr),
        "avg_mrr_per_user": _Measure(money_mean(mrr), mrr),
        "avg_mrr": _Measure(rounded_money_mean(mrr), mrr),
    }


def _aggregate_shared_groupings(
    events: DataFrame, measure_names: Collection[str]
) -> DataFrame:
    """Aggregate the given measures, expanding each event to one row per shared grouping with only the values needed."""
    measures = _measure_definitions()
    input_columns = sorted(
        {measures[name].gold_column for name in measure_names} - {None}
    )

    def build_grouping_struct(grouping: Grouping) -> Column:
        column_map = dict(zip(_SHARED_KEYS, grouping.keys))
        column_map |= {
            measures[name].gold_column: measures[name].gold_column
            for name in grouping.measures
        }
        fields = [
            expr(f"{column_map.get(name, 'NULL')} AS {name}")
            for name in (*_SHARED_KEYS, *input_columns)
        ]
        return struct(lit(_SHARED_GROUPINGS.index(grouping)).alias("grouping"), *fields)

    expanded_df = events.select(
        inline(array(*map(build_grouping_struct, _SHARED_GROUPINGS)))
    )
    return expanded_df.groupBy("grouping", *_SHARED_KEYS).agg(
        *[measures[name].aggregate.alias(name) for name in measure_names]
    )
