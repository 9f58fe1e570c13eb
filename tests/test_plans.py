"""Tests for physical plan properties that determine performance on large tables."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from tarnflow.plans.features import queries as features
from tarnflow.plans.inputs import read_features, read_gold
from tarnflow.plans.metrics import queries as metrics
from tarnflow.plans.similarity import queries as similarity


@pytest.fixture
def shop(data_root):
    return data_root / "sf0.001"


def get_query_plan(df):
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_filtered_gold_has_no_shuffle_or_redundant_json_parsing(spark, shop):
    gold_df = read_gold(spark, shop).where(
        "payload_value > 0 AND metadata_country = 'US'"
    )
    assert "Exchange" not in get_plan_operators(gold_df)
    assert get_query_plan(gold_df).count("from_json") == 3


def test_reports_prune_unused_columns(spark, shop):
    assert "ReadSchema: struct<payload:string>" in get_query_plan(
        metrics.approx_duration_percentiles(spark, shop)
    )
    assert "ReadSchema: struct<user_id:string,ts:timestamp_ntz>" in get_query_plan(
        metrics.rolling_active_users(spark, shop)
    )


def test_features_scan_once_and_aggregate_before_each_shuffle(spark, shop):
    operators = get_plan_operators(read_features(spark, shop))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 2)
    assert all(
        prev_op.endswith("Aggregate")
        for prev_op, op in zip(operators, operators[1:])
        if op == "Exchange"
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (features.user_engagement, "user_id event_type ts"),
        (features.user_event_mix, "user_id event_type"),
        (features.user_behavior, "user_id payload metadata"),
        (features.user_monetary, "user_id payload"),
        (features.user_recency_profile, "user_id ts payload user_attributes"),
        (features.user_frequency, "user_id ts metadata"),
        (features.feature_table_shape, "user_id"),
    ],
)
def test_feature_groups_prune_unused_columns(spark, shop, query, columns):
    plan = get_query_plan(query(spark, shop))
    operators = get_plan_operators(query(spark, shop))
    assert (
        re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1]) == columns.split()
    )
    assert plan.count("from_json") == len(
        {"payload", "metadata", "user_attributes"} & set(columns.split())
    )
    assert all(
        prev_op.endswith("Aggregate")
        for prev_op, op in zip(operators, operators[1:])
        if op == "Exchange"
    )


@pytest.mark.parametrize(
    "query", [metrics.top_pages_by_cohort, similarity.knn_self_join]
)
def test_top_k_limit_is_applied_before_shuffle(spark, shop, query):
    operators = get_plan_operators(query(spark, shop))
    assert ("WindowGroupLimit", "Exchange") in zip(operators, operators[1:])
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)
