"""Ranking, running aggregates and report sorting that avoid sorting a large table in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
    struct,
)

from tarnflow.functions.categories import label_position
from tarnflow.functions.numbers import coalesce_zero
from tarnflow.operators.joins import LookupTable
from tarnflow.session import checkpoint, checkpoint_with_metrics

SortOrder = Sequence[Column | str]

# Tables up to this row count use a single window partition; larger ones are range-partitioned.
SINGLE_WINDOW_ROWS = 50_000
# Spark pushes a per-group limit below the shuffle only if the limit is at most this many rows.
WINDOW_GROUP_LIMIT = 1000


def add_exclusive_prefix_sum(
    rows: DataFrame, order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows. ``order`` must have no ties."""
    return _running_aggregate(
        rows,
        order,
        value,
        name,
        F.sum,
        lambda local_sum, offset: coalesce_zero(local_sum) + coalesce_zero(offset),
    )


def max_before(
    rows: DataFrame, order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add the maximum ``value`` over all preceding rows, null for the first row. ``order`` must have no ties."""
    return _running_aggregate(rows, order, value, name, F.max, greatest)


def min_before(
    rows: DataFrame, order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Add the minimum ``value`` over all preceding rows, null for the first row. ``order`` must have no ties."""
    return _running_aggregate(rows, order, value, name, F.min, least)


def add_row_number(rows: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Add a global row number starting at 1. ``order`` must have no ties."""
    return add_exclusive_prefix_sum(rows, order, lit(1), name).withColumn(
        name, col(name) + 1
    )


def rank_descending(
    rows: DataFrame, metric_col: str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank by ``metric_col`` descending, nulls last. Ties share a rank and leave gaps.

    A large table is ranked over the metric's distinct values, so heavy ties cause no skew. With
    ``within``, each group is ranked separately and the metric should be a count: N events produce at
    most sqrt(2N) distinct counts, which bounds the size of a group's window.
    """
    rows, is_small = _checkpoint_and_check_size(rows)
    metric_desc = desc_nulls_last(metric_col)
    if is_small:
        window = Window.partitionBy("_range", *within).orderBy(metric_desc)
        return (
            _as_single_partition(rows)
            .withColumn(name, rank().over(window).cast("bigint"))
            .drop("_range")
        )
    value_counts = rows.groupBy(*within, metric_col).agg(F.count("*").alias("_rows"))
    if within:
        value_counts = value_counts.withColumn(
            name,
            coalesce_zero(
                F.sum("_rows").over(preceding_rows_window(within, [metric_desc]))
            ),
        )
    else:
        value_counts = add_exclusive_prefix_sum(
            value_counts, [metric_desc], col("_rows"), name
        )
    ranks = value_counts.select(*within, metric_col, (col(name) + 1).alias(name))
    return LookupTable(ranks, *within, metric_col).join(rows)


def top_n_per_group(
    rows: DataFrame, keys: SortOrder, order: SortOrder, count: int, name: str
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1.

    Safe for skewed groups. For ``count`` up to ``WINDOW_GROUP_LIMIT``, Spark applies the limit in each task before
    the shuffle. Above that, rows are numbered across range partitions and ``order`` must have no ties.
    """
    if count > WINDOW_GROUP_LIMIT:
        numbered = add_row_number(
            rows.withColumn("_group", struct(*keys)), ["_group", *order], name
        )
        group_offsets = LookupTable(
            numbered.groupBy("_group").agg(F.min(name).alias("_start")), "_group"
        )
        ranked = (
            group_offsets.join(numbered)
            .withColumn(name, col(name) - col("_start") + 1)
            .drop("_group", "_start")
        )
        return ranked.where(col(name) <= count).withColumn(name, col(name).cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).where(col(name) <= count)


def top_n(rows: DataFrame, order: SortOrder, count: int, name: str) -> DataFrame:
    """Return the first ``count`` rows, numbered from 1. Each task emits only its local top rows."""
    top_rows = _as_single_partition(rows.orderBy(*order).limit(count))
    return top_rows.withColumn(
        name, F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ).drop("_range")


def detect_value_changes(
    rows: DataFrame, key: str, order: Sequence[str], column: str
) -> DataFrame:
    """Return rows whose ``column`` differs from the previous row for the same key, with that row as ``previous``.

    ``order`` must list every column except the key. Rows are range-partitioned evenly, so a hot key
    spans many partitions; only its first and last row in each are reshuffled to compare across boundaries.
    """
    rows = checkpoint(rows.withColumn("_copy", monotonically_increasing_id()))
    order, row_struct = [*order, "_copy"], struct(*order)
    has_changed = col(column) != col("previous")[column]
    partition_window = Window.partitionBy(key, "_range").orderBy(*order)
    is_boundary = (
        lag(lit(True)).over(partition_window).isNull()
        | lead(lit(True)).over(partition_window).isNull()
    )
    candidates = checkpoint(
        rows.repartitionByRange(key, *order)
        .withColumn("_range", spark_partition_id())
        .repartitionById(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_range"
        )
        .withColumns(
            {"previous": lag(row_struct).over(partition_window), "_edge": is_boundary}
        )
        .where(has_changed | col("_edge"))
    )
    key_window = Window.partitionBy(key).orderBy(*order)
    boundary_rows = candidates.where("_edge").withColumn(
        "previous", coalesce("previous", lag(row_struct).over(key_window))
    )
    return (
        candidates.where("NOT _edge")
        .unionByName(boundary_rows.where(has_changed))
        .drop("_copy", "_range", "_edge")
    )


def median_per_group(
    rows: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Compute the exact median of ``column`` per group, omitting all-null groups. No task has to hold a whole group."""
    value_counts = (
        rows.where(isnotnull(column))
        .groupBy(*keys, column)
        .agg(F.count("*").alias("_rows"))
    )
    value_counts = add_exclusive_prefix_sum(
        value_counts, [*keys, column], col("_rows"), "_before"
    )
    median_position = F.min("_before") + (F.sum("_rows") - 1) / 2
    with_position = LookupTable(
        value_counts.groupBy(*keys).agg(median_position.alias("_middle")), *keys
    ).join(value_counts)
    middle_values = with_position.where(
        "_before <= ceil(_middle) AND floor(_middle) < _before + _rows"
    )
    return middle_values.groupBy(*keys).agg(avg(col(column).cast("double")).alias(name))


def preceding_rows_window(keys: SortOrder, order: SortOrder) -> WindowSpec:
    """Return a window over all preceding rows in the group, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def sort_report(rows: DataFrame, *keys: str) -> DataFrame:
    """Sort with nulls last. A key written as ``-name`` sorts in descending order."""
    return rows.orderBy(
        *[
            desc_nulls_last(key[1:]) if key[0] == "-" else asc_nulls_last(key)
            for key in keys
        ]
    )


def sort_by_labels(rows: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Sort in the order of ``labels``; other values come last."""
    return rows.orderBy(
        label_position(col(column), labels).asc_nulls_last(), asc_nulls_last(column)
    )


def preview(rows: DataFrame, *keys: str, count: int = 10) -> DataFrame:
    """Return the first ``count`` rows in :func:`sort_report` order."""
    return sort_report(rows, *keys).limit(count)


def select_by_position(
    rows: DataFrame, key: str, positions: Sequence[int]
) -> DataFrame:
    """Return the rows at zero-based ``positions`` in ``key`` order. Out-of-range positions are skipped."""
    top_rows = top_n(rows, [asc_nulls_last(key)], max(positions) + 1, "position")
    return top_rows.withColumn("position", col("position") - 1).where(
        col("position").isin(*positions)
    )


def _running_aggregate(
    rows: DataFrame,
    order: SortOrder,
    value: Column,
    name: str,
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate within each range partition and combine it with the preceding partitions' totals."""
    rows, is_small = _checkpoint_and_check_size(rows)
    local_agg = agg_fn(value).over(preceding_rows_window(["_range"], order))
    if is_small:
        return (
            _as_single_partition(rows)
            .withColumn(name, combine_fn(local_agg, lit(None)))
            .drop("_range")
        )
    # Range boundaries are sampled, so checkpoint to ensure both downstream plans see the same partitions.
    partitioned = checkpoint(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    partition_totals = partitioned.groupBy("_range").agg(agg_fn(value).alias("_total"))
    prefix_agg = agg_fn(col("_total")).over(preceding_rows_window([], ["_range"]))
    partition_prefixes = broadcast(
        partition_totals.select("_range", prefix_agg.alias("_carried"))
    )
    return partitioned.join(partition_prefixes, "_range").select(
        *rows.columns, combine_fn(local_agg, col("_carried")).alias(name)
    )


def _checkpoint_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    checkpointed, metrics = checkpoint_with_metrics(rows, count=F.count("*"))
    return checkpointed, metrics["count"] <= SINGLE_WINDOW_ROWS


def _as_single_partition(small_df: DataFrame) -> DataFrame:
    """Coalesce a small table to one partition so that a window over it needs no shuffle."""
    return small_df.coalesce(1).withColumn("_range", spark_partition_id())
