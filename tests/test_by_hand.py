"""Check metric tables and features against hand-calculated results for twelve synthetic events."""

from datetime import date
from decimal import Decimal

import pytest

from tarnflow.plans.features.table import rebuild_features
from tarnflow.plans.gold.build import flatten_events
from tarnflow.plans.metrics.purchases import purchase_attribution, purchase_funnel
from tarnflow.plans.metrics.tables import refresh_metrics
from tests.shop import make_timestamp, event, create_df

ANN = {
    "tier": "pro",
    "mrr_value": 30,
    "country": "DE",
    "ab_variant": "A",
    "source": "web",
    "signup_days_ago": 40,
}
BOB = {
    "tier": "free",
    "mrr_value": 0,
    "country": "MX",
    "ab_variant": "B",
    "source": "push",
    "signup_days_ago": 7,
}
FIELDS = ("session_id", "device_type", "page", "duration_ms", "value")
EVENTS = [
    event(
        id,
        make_timestamp(days=day, minutes=id),
        user_id,
        event_type,
        **(base_fields | dict(zip(FIELDS, values)))
    )
    for id, (day, user_id, base_fields, event_type, *values) in enumerate(
        [
            (
                0,
                "ann",
                ANN | {"referrer": "ads"},
                "page_view",
                "a1",
                "web",
                "/home",
                100,
                None,
            ),
            (
                0,
                "ann",
                ANN | {"referrer": "mail"},
                "add_to_cart",
                "a1",
                "web",
                "/item",
                200,
                10,
            ),
            (
                0,
                "ann",
                ANN | {"referrer": "direct"},
                "purchase",
                "a1",
                "web",
                "/cart",
                300,
                20.5,
            ),
            (1, "ann", ANN, "page_view", "a2", "tablet", "/home", 401, None),
            (
                3,
                "ann",
                ANN | {"previous_purchase_count": 1},
                "rating",
                "a3",
                "web",
                "/item",
                None,
                None,
            ),
            (
                3,
                "ann",
                ANN | {"tier": "free", "mrr_value": 0},
                "wishlist_add",
                "a3",
                "web",
                "/item",
                500,
                None,
            ),
            (2, "bob", BOB, "page_view", "b1", "web", "/home", 10, None),
            (2, "bob", BOB, "wishlist_remove", "b1", "tablet", "/item", 20, None),
            (
                3,
                "bob",
                BOB | {"signup_days_ago": 8},
                "purchase",
                "b2",
                "web",
                "/cart",
                30,
                5,
            ),
            (
                3,
                "bob",
                BOB | {"signup_days_ago": 8},
                "click",
                "b2",
                "tablet",
                "/cart",
                40,
                -1,
            ),
            (4, None, {}, "page_view", "c1", None, "/home", 7, None),
            (4, None, {}, "error", None, None, None, None, None),
        ]
    )
]
EXPECTED_REPORT = """
== revenue_by_tier ==
tier unique_users total_mrr avg_mrr_per_user total_events sort_rank
pro 1 150.00 30.0 5 1
free 2 0.00 0.0 5 2
NULL 0 NULL NULL 2 3
== engagement_by_device ==
device unique_sessions unique_users avg_session_duration_ms avg_event_value total_event_value total_events sort_rank
web 4 2 190.0 11.83 35.50 7 1
tablet 3 2 153.67 -1.0 -1.00 3 2
NULL 1 0 7.0 NULL NULL 2 3
== ab_variant_performance ==
variant event_type event_count unique_users unique_sessions avg_event_value avg_duration_ms sort_rank
A page_view 2 1 2 NULL 250.5 1
A add_to_cart 1 1 1 10.0 200.0 2
A purchase 1 1 1 20.5 300.0 2
A rating 1 1 1 NULL NULL 2
A wishlist_add 1 1 1 NULL 500.0 2
B click 1 1 1 -1.0 40.0 1
B page_view 1 1 1 NULL 10.0 1
B purchase 1 1 1 5.0 30.0 1
B wishlist_remove 1 1 1 NULL 20.0 1
NULL error 1 0 0 NULL NULL 1
== page_performance ==
page total_events unique_users unique_sessions avg_event_value avg_duration_ms total_value_generated sort_rank
/cart 3 2 2 8.17 123.33 24.50 1
/home 4 2 4 NULL 129.5 NULL 1
/item 4 2 3 10.0 240.0 10.00 1
NULL 1 0 0 NULL NULL NULL 4
== user_lifecycle ==
user_age_cohort unique_users avg_mrr total_events total_sessions avg_event_value sort_rank
0-7 days 1 0.0 2 1 NULL 1
8-30 days 1 0.0 2 1 2.0 2
31-90 days 1 25.0 6 3 15.25 3
"""
# Values are ordered as (anonymous visitors, Ann, Bob).
EXPECTED_NUMERIC_FEATURES = {
    "total_events": (2, 6, 4),
    "unique_event_types": (2, 5, 4),
    "days_active": (1, 3, 2),
    "user_lifespan_days": (1, 4, 2),
    "purchase_events": (0, 1, 1),
    "wishlist_events": (0, 1, 1),
    "rating_events": (0, 1, 0),
    "total_sessions": (1, 3, 2),
    "avg_session_duration_ms": (7, 300.2, 25),
    "max_session_duration_ms": (7, 500, 40),
    "total_value": (0, 30.5, 4),
    "avg_event_value": (0, 15.25, 2),
    "revenue_per_event": (0, 30.5 / 6, 1),
    "device_types_used": (0, 2, 2),
    "days_since_last_event": (5, 6, 6),
    "account_age_days": (0, 40, 8),
    "prev_purchase_count": (0, 1, 0),
    "mrr_value": (0, 25, 0),
    "events_per_day": (2, 1.5, 2),
    "sessions_per_day": (1, 0.75, 1),
}
# Bob's country has no one-hot column, and the tie between Bob's two devices is broken alphabetically.
EXPECTED_ONE_HOT_FEATURES = [
    set(),
    {"tier_pro", "country_de", "variant_a", "device_web", "source_web"},
    {"tier_free", "variant_b", "device_tablet", "source_push"},
]


@pytest.fixture
def gold(spark):
    return flatten_events(create_df(spark, EVENTS))


def test_prints_metric_tables_in_report_order(layers, gold, capsys):
    layers.gold.replace(gold)
    refresh_metrics(layers)
    assert (
        capsys.readouterr().out.replace("\t", " ").splitlines()
        == EXPECTED_REPORT.strip().splitlines()
    )


def test_features_match_expected_values(layers, gold):
    rebuild_features(gold, layers.features, date(2024, 1, 10))
    users = [
        row.asDict()
        for row in layers.features.read().orderBy("user_id").drop("user_id").collect()
    ]
    for name, expected in EXPECTED_NUMERIC_FEATURES.items():
        assert [float(user.pop(name)) for user in users] == pytest.approx(
            expected
        ), name
    assert [
        {name for name, flag in user.items() if flag} for user in users
    ] == EXPECTED_ONE_HOT_FEATURES
    assert len(users[0]) == 23


def test_prints_first_ten_users(spark, layers, capsys):
    rebuild_features(
        flatten_events(
            create_df(spark, [event(1, user_id=name) for name in "lkjihgfedcba"])
        ),
        layers.features,
    )
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()[1:]] == [
        "user_id",
        *"abcdefghij",
    ]


def test_purchase_funnel_and_attribution(gold):
    assert purchase_funnel(gold).where("variant = 'A'").drop(
        "variant", "event_type"
    ).orderBy("step").collect() == [
        (1, 2, None, None),
        (2, 1, 0.5, 60),
        (3, 1, 1, 60),
    ]
    assert set(purchase_attribution(gold).collect()) == {
        ("first_touch", "ads", 1, 1, Decimal("20.50")),
        ("last_touch", "mail", 1, 1, Decimal("20.50")),
        ("first_touch", None, 1, 1, 5),
        ("last_touch", None, 1, 1, 5),
    }
