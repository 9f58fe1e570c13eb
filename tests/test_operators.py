"""Tests for the large-table code paths of skew-aware joins, ordering and connected components against reference results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, lag, spark_partition_id, struct

from tarnflow.operators import components, joins, ordering
from tarnflow.operators.components import connected_components
from tarnflow.operators.joins import LookupTable, null_safe_join
from tests.compare import assert_same_rows


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    monkeypatch.setattr(ordering, "SINGLE_WINDOW_ROWS", 0)
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 101 END AS key"
    return spark.range(0, 3000, 1, 5).selectExpr(
        "id", key_expr, "nullif(pmod(hash(id), 40), 7) AS score"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_join_matches_null_safe_join(spark, skewed, how):
    lookup_df = spark.range(60).selectExpr(
        "nullif(id, 59) AS key", "string(id) AS label"
    )
    assert_same_rows(
        LookupTable(lookup_df, "key").join(skewed, how),
        null_safe_join(skewed, lookup_df, ("key",), how),
    )


@pytest.mark.parametrize(
    ("own", "other"),
    [
        ("int(id)", "id"),
        ("collate('k' || id, 'UTF8_LCASE')", "collate('K' || id, 'UTF8_LCASE')"),
    ],
)
def test_large_lookup_join_respects_type_coercion_and_collation(spark, own, other):
    lookup_df = spark.range(50).selectExpr(f"{own} AS key")
    df = spark.range(80).selectExpr("id", f"{other} AS key")
    assert sorted(
        row.id for row in LookupTable(lookup_df, "key").join(df, "semi").collect()
    ) == list(range(50))


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch, skewed):
    monkeypatch.setattr(joins, "MOST_FILTER_ROWS", 1)
    lookup_df = spark.range(0, 400, 2).selectExpr("id AS key", "string(id) AS label")
    assert_same_rows(
        LookupTable(lookup_df, "key").join(skewed, "left"),
        null_safe_join(skewed, lookup_df, ("key",), "left"),
    )


def test_hot_key_stays_distributed_across_partitions(spark, skewed):
    joined_df = (
        LookupTable(spark.range(101).toDF("key"), "key")
        .join(skewed)
        .withColumn("task", spark_partition_id())
    )
    assert joined_df.where("key = 0").select("task").distinct().count() == 5


@pytest.mark.parametrize("within", [[], ["key"]])
def test_rank_descending_matches_window_rank(skewed, within):
    rank = (
        F.rank()
        .over(Window.partitionBy(*within).orderBy(desc_nulls_last("score")))
        .cast("bigint")
    )
    assert_same_rows(
        ordering.rank_descending(skewed, "score", "rank", within),
        skewed.withColumn("rank", rank),
    )


def test_row_number_and_running_max_match_window_functions(skewed):
    row_number = F.row_number().over(Window.orderBy("score", "id")).cast("bigint")
    assert_same_rows(
        ordering.add_row_number(skewed, ["score", "id"], "number"),
        skewed.withColumn("number", row_number),
    )
    running_max = F.max(F.hash("id")).over(ordering.preceding_rows_window([], ["id"]))
    assert_same_rows(
        ordering.max_before(skewed, ["id"], F.hash("id"), "top"),
        skewed.withColumn("top", running_max),
    )


def test_detects_changes_across_partition_boundaries_and_duplicates(skewed):
    history_df = (
        skewed.dropna()
        .selectExpr("key", "id DIV 2000 AS time", "score % 2 AS state")
        .union(skewed.dropna().selectExpr("key", "id", "score % 2"))
    )
    previous = lag(struct("time", "state")).over(
        Window.partitionBy("key").orderBy("time", "state")
    )
    expected = history_df.withColumn("previous", previous).where(
        "state != previous.state"
    )
    assert_same_rows(
        ordering.detect_value_changes(history_df, "key", ["time", "state"], "state"),
        expected,
    )


def test_report_order_puts_nulls_last(spark):
    df = spark.createDataFrame(
        [("b", 1), (None, 2), ("a", None), ("a", 3)], "name string, size int"
    )
    assert ordering.sort_report(df, "name", "-size").collect() == [
        ("a", 3),
        ("a", None),
        ("b", 1),
        (None, 2),
    ]
    assert [
        row.name for row in ordering.sort_by_labels(df, "name", ["b", "a"]).collect()
    ] == ["b", "a", "a", None]
    assert ordering.select_by_position(df, "size", [0, 2, 9]).collect() == [
        ("b", 1, 0),
        ("a", 3, 2),
    ]


@pytest.mark.parametrize("shuffled", [False, True])
def test_connected_components_handles_long_chains_stars_and_isolated_nodes(
    spark, shuffled
):
    nodes = [f"n{i:04}" for i in range(3000)]
    if shuffled:
        random.Random(2).shuffle(nodes)
    chain = nodes[:2000]
    star = nodes[2000:2990]
    isolated = nodes[2990:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], node) for node in star),
        *zip(isolated, isolated),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "a string, b string").repartition(7)
    )
    expected = (
        dict.fromkeys(chain, min(chain))
        | dict.fromkeys(star, min(star))
        | dict(zip(isolated, isolated))
    )
    assert sorted(result_df.collect()) == sorted(expected.items())
