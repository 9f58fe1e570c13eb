"""K-nearest-neighbor search by Euclidean distance, implemented as a partitioned join.

Each task compares a bounded number of queries (``asking``) with a bounded number of targets (``offered``)
and emits each query's local top k, which a window then merges. The join strategy depends on the row counts:

* A small query set is broadcast, and the targets are scanned without a shuffle.
* Two small tables are split into tiles and compared by brute force.
* Otherwise the targets are partitioned into cells. Searching a query's home cell first gives an
  upper bound on its neighbor distances, and it then probes only the cells within that radius.
  Narrow queries probe few cells and are replicated to each. Wide queries, common in high-dimensional
  data, may probe most cells. These queries and the cells are serialized once into packs of bounded
  size, and each task reads one query pack and one cell pack.

All three strategies return the same exact results. Approximate search uses the last one regardless of size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import StructType

from tarnflow.functions.numbers import rounded_sort_key
from tarnflow.operators.cells import intersects_box, partition_into_cells
from tarnflow.operators.joins import LookupTable
from tarnflow.operators.ordering import top_n_per_group
from tarnflow.operators.vectors import Vectors, squared_norms, to_matrix
from tarnflow.session import checkpoint, checkpoint_with_metrics

# Distances equal to this many decimal places are ties, broken by ascending key.
TIE_DECIMALS = 9

# Upper limits for the broadcast and brute-force strategies, respectively.
BROADCAST_QUERIES = 4096
UNPRUNED_COMPARISONS = 2**28

TILE_ROWS = 4096
CELL_ROWS = 2048
# Queries that probe more than MOST_VISITS cells are packed. A pack holds about PACK_VALUES vector elements (32 MiB).
MOST_VISITS = 16
PACK_VALUES = 2**22
# Number of distances a task holds at a time, sized to fit the CPU cache.
_MAX_SCORES_PER_CHUNK = 2**18


def nearest_neighbors(
    queries: Vectors, targets: Vectors, k: int, reach: float = 1.0
) -> DataFrame:
    """Return each query's ``k`` nearest targets with a different key, as ``neighbor``, ``distance`` and 1-based ``rank``.

    Each query also gets a self-match at rank 0. That row carries the query's extra columns, while the
    other rows carry the target's. An optional ``k`` column in the queries lowers the limit per query.

    Results are exact by default. A ``reach`` below 1 prunes distant cells: the neighbor count is unchanged,
    and each returned distance is at most ``1 / reach`` times the true distance at that rank.
    """
    key = queries.key
    input_df = (
        queries.rows
        if "k" in queries.rows.columns
        else queries.rows.withColumn("k", lit(k))
    )
    query_df = input_df.select(key, "k", "vector", lit(float("inf")).alias("radius"))
    target_df = targets.rows.withColumnRenamed(targets.key, "neighbor")
    schema = StructType(
        [*query_df.select(key, "k").schema, *target_df.drop("vector").schema]
    ).add("distance", "double")

    is_exact = reach == 1 or not queries.count * targets.count
    if is_exact and queries.count <= BROADCAST_QUERIES:
        matches_df = target_df.mapInArrow(
            partial(_search_batches, query_df.toArrow()), schema.toNullable()
        )
    else:
        # Among duplicate vectors, only the first k + 1 by key can appear in any result.
        target_df = top_n_per_group(
            target_df, [xxhash64("vector"), "vector"], ["neighbor"], k + 1, "copy"
        ).drop("copy")
        if is_exact and queries.count * targets.count <= UNPRUNED_COMPARISONS:
            single_cell_cols = {
                "cell": lit(0),
                "visits": lit(queries.count),
                "size": lit(targets.count),
            }
            tiles = _cogroup_tiles(
                query_df.withColumns(single_cell_cols),
                target_df.withColumns(single_cell_cols),
            )
            matches_df = tiles.applyInArrow(_search_tile, schema.toNullable())
        else:
            matches_df = _search_cells(
                query_df, target_df, targets, reach, schema.toNullable()
            )

    self_matches_df = input_df.drop("vector").withColumns(
        {"neighbor": col(key), "distance": lit(0.0)}
    )
    is_not_self = col("neighbor") != col(key)
    candidates_df = matches_df.where(is_not_self).unionByName(
        self_matches_df, allowMissingColumns=True
    )
    sort_keys = [is_not_self, rounded_sort_key("distance", TIE_DECIMALS), "neighbor"]
    ranked_df = top_n_per_group(candidates_df, [key], sort_keys, k + 1, "rank")
    return ranked_df.withColumn("rank", col("rank") - 1).where("rank <= k").drop("k")


def _search_cells(
    asking: DataFrame,
    offered: DataFrame,
    targets: Vectors,
    reach: float,
    schema: StructType,
) -> DataFrame:
    """Return each query's nearest targets from the cells that may contain its neighbors."""
    cell_index = partition_into_cells(offered, targets.count, CELL_ROWS)
    assigned_df = cell_index.at_home(asking)
    home_tiles = _cogroup_tiles(
        *_with_cell_counts(assigned_df, cell_index.rows), first_block_only=True
    )
    bounded_df = home_tiles.applyInArrow(
        _narrow_radius, assigned_df.schema.toNullable()
    )
    is_wide = cell_index.outer.more_within(MOST_VISITS, "vector", col("radius") * reach)
    bounded_df, counts = checkpoint_with_metrics(
        bounded_df.withColumn("wide", is_wide),
        wide=count_if("wide"),
        narrow=count_if(~col("wide")),
    )
    wide_df, narrow_df = (
        bounded_df.where(condition).drop("wide") for condition in ("wide", "NOT wide")
    )

    matches_df = asking.sparkSession.createDataFrame([], schema).limit(0)
    if counts["narrow"]:
        tiles = _cogroup_tiles(
            *_with_cell_counts(cell_index.nearby(narrow_df, reach), cell_index.rows)
        )
        matches_df = matches_df.union(tiles.applyInArrow(_search_tile, schema))
    if counts["wide"]:
        rows_per_pack = max(PACK_VALUES // len(targets.features), 1)
        pairs_df = _build_pack_pairs(
            wide_df, counts["wide"], cell_index.rows, targets.count, rows_per_pack
        )
        matches_df = matches_df.union(
            pairs_df.mapInArrow(partial(_search_packs, reach), schema)
        )
    return matches_df


def _build_pack_pairs(
    asking: DataFrame,
    num_queries: int,
    offered: DataFrame,
    num_targets: int,
    rows_per_pack: int,
) -> DataFrame:
    """Cross join query packs with cell packs. Each pair is one task that reads its packs without a shuffle."""
    num_cell_packs = num_targets // rows_per_pack + 1
    num_query_packs = (
        max(
            num_queries // rows_per_pack,
            2 * asking.sparkSession.sparkContext.defaultParallelism // num_cell_packs,
        )
        + 1
    )
    # Split a cell only if it is too large for one pack.
    sized_df = LookupTable(
        offered.groupBy("cell").agg(count("*").alias("size")), "cell"
    ).join(offered)
    salt = pmod(F.hash("neighbor"), expr(f"size div {rows_per_pack}") + 1)
    left_df = asking.repartitionByRange(num_query_packs, "cell", asking.columns[0])
    right_df = sized_df.repartition(num_cell_packs, "cell", salt).drop("size")
    left_df, right_df = (
        checkpoint(df.mapInArrow(_pack_partition, "pack binary"))
        for df in (left_df, right_df)
    )
    return left_df.toDF("asking").crossJoin(
        right_df.toDF("offered").hint("shuffle_replicate_nl")
    )


def _with_cell_counts(asking: DataFrame, offered: DataFrame) -> list[DataFrame]:
    """Add each cell's query count (``visits``) and target count (``size``) to both DataFrames."""
    combined_df = asking.select("cell", lit(True).alias("asks")).union(
        offered.select("cell", lit(False))
    )
    counts_df = combined_df.groupBy("cell").agg(
        expr("count_if(asks) AS visits"), expr("count_if(NOT asks) AS size")
    )
    counts_lookup = LookupTable(counts_df, "cell")
    return [counts_lookup.join(asking), counts_lookup.join(offered)]


def _cogroup_tiles(
    asking: DataFrame, offered: DataFrame, first_block_only: bool = False
) -> PandasCogroupedOps:
    """Salt each cell's queries into slices and its targets into blocks, then cogroup every slice with every block.

    Slices and blocks hold at most about ``TILE_ROWS`` rows, regardless of cell skew.
    """
    num_slices, num_blocks = (
        expr(f"int({count_col} div {TILE_ROWS}) + 1")
        for count_col in ("visits", "size")
    )
    left = asking.withColumn("slice", pmod(F.hash(asking.columns[0]), num_slices))
    left = left.withColumn(
        "block",
        lit(0) if first_block_only else explode(sequence(lit(0), num_blocks - 1)),
    )
    right = offered.withColumn("block", pmod(F.hash("neighbor"), num_blocks))
    right = right.where("block = 0") if first_block_only else right
    right = right.withColumn("slice", explode(sequence(lit(0), num_slices - 1)))
    left, right = (df.drop("visits", "size") for df in (left, right))
    # Both sides often share lineage, so re-alias the columns to avoid ambiguous references in the cogroup.
    left, right = (
        df.toDF(*df.columns).groupBy("cell", "slice", "block") for df in (left, right)
    )
    return left.cogroup(right)


def _search_batches(
    asking: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search target batches sequentially, narrowing each query's radius after every batch."""
    for batch in batches:
        matches, asking = _match_neighbors(asking, pa.table(batch))
        yield from matches.to_batches()


def _search_tile(asking: pa.Table, offered: pa.Table) -> pa.Table:
    return _match_neighbors(asking, offered.drop_columns(["cell", "slice", "block"]))[0]


def _pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's rows, sorted by cell, into a single binary value."""
    if non_empty := [batch for batch in batches if batch.num_rows]:
        yield pa.record_batch(
            {
                "pack": [
                    cloudpickle.dumps(pa.Table.from_batches(non_empty).sort_by("cell"))
                ]
            }
        )


def _search_packs(
    reach: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pair in (
        pair for batch in batches for pair in zip(*batch.columns, strict=True)
    ):
        queries, targets = (cloudpickle.loads(pack.as_buffer()) for pack in pair)
        cell_ids, offsets, sizes = np.unique(
            targets["cell"].to_numpy(), return_index=True, return_counts=True
        )
        cell_targets = map(targets.drop_columns("cell").slice, offsets, sizes)
        lows, highs = (
            ufunc.reduceat(to_matrix(targets["vector"]), offsets)
            for ufunc in (np.minimum, np.maximum)
        )
        cells = list(zip(cell_ids, cell_targets, lows, highs, strict=True))
        for start in range(0, queries.num_rows, TILE_ROWS):
            if matches := list(
                _probe_cells(queries.slice(start, TILE_ROWS), cells, reach)
            ):
                yield from pa.concat_tables(matches).combine_chunks().to_batches()


def _probe_cells(
    asking: pa.Table, cells: list[tuple], reach: float
) -> Iterator[pa.Table]:
    """Probe each cell with the queries in range, narrowing their radii after every cell."""
    points = to_matrix(asking["vector"])
    home_cells = asking["cell"].to_numpy()
    radii = asking["radius"].to_numpy().copy()
    max_radii = radii * reach
    for cell_id, cell_targets, low, high in cells:
        query_idx = np.flatnonzero(
            intersects_box(points, np.minimum(radii, max_radii), low, high)
            | (home_cells == cell_id)
        )
        if query_idx.size:
            cell_queries = asking.take(query_idx).set_column(
                asking.column_names.index("radius"), "radius", [radii[query_idx]]
            )
            matches, cell_queries = _match_neighbors(cell_queries, cell_targets)
            radii[query_idx] = cell_queries["radius"].to_numpy()
            yield matches


def _narrow_radius(asking: pa.Table, offered: pa.Table) -> pa.Table:
    return _match_neighbors(asking.drop_columns(["slice", "block"]), offered)[1]


def _match_neighbors(asking: pa.Table, offered: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return each query's nearest targets, and the queries with ``radius`` narrowed where enough matches were found."""
    offered = offered.sort_by("neighbor")
    # Fetch one extra neighbor, since a query may match itself.
    k_per_query = asking["k"].to_numpy() + 1
    radii = asking["radius"].to_numpy().copy()
    query_idx = np.empty(0, int)
    target_idx = np.empty(0, int)
    distances = np.empty(0)
    if asking.num_rows and offered.num_rows:
        chunks = _top_k_within_radius(
            to_matrix(asking["vector"]),
            to_matrix(offered["vector"]),
            k_per_query,
            radii,
        )
        query_idx, target_idx, distances = map(
            np.concatenate, zip(*chunks, strict=True)
        )
    is_kth_match = _index_within_group(query_idx) + 1 == k_per_query[query_idx]
    radii[query_idx[is_kth_match]] = distances[is_kth_match] + 2 * 10.0**-TIE_DECIMALS

    left = asking.select([0, "k"]).take(query_idx)
    right = offered.drop_columns("vector").take(target_idx)
    matches = pa.table(
        [*left.columns, *right.columns, distances],
        [*left.column_names, *right.column_names, "distance"],
    )
    return matches, asking.set_column(
        asking.column_names.index("radius"), "radius", [radii]
    )


def _top_k_within_radius(
    queries: np.ndarray, targets: np.ndarray, k_per_query: np.ndarray, radii: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, target indices and distances for each query's top k within its radius, nearest first.

    A matrix product selects candidates, with a tolerance for rounding errors and ties. Exact distances are
    computed only for those candidates, so identical vectors have distance 0 and distances are symmetric.
    """
    chunk_size = max(_MAX_SCORES_PER_CHUNK // len(targets), 1)
    weights = np.column_stack(
        [-2 * targets, squared_norms(targets), np.ones(len(targets))]
    ).T
    for start in range(0, len(queries), chunk_size):
        chunk, chunk_k, chunk_radii = (
            values[start : start + chunk_size]
            for values in (queries, k_per_query, radii)
        )
        sq_norms = squared_norms(chunk)
        kth = min(chunk_k.max(), len(targets)) - 1
        sq_distances = np.column_stack([chunk, np.ones(len(chunk)), sq_norms]) @ weights
        threshold = np.minimum(
            np.partition(sq_distances, kth, axis=1)[:, kth], chunk_radii**2
        )
        threshold += 1e-8 * (1 + threshold) + 1e-12 * sq_norms
        query_idx, target_idx = np.divmod(
            np.flatnonzero(sq_distances <= threshold[:, None]), len(targets)
        )
        distances = np.sqrt(squared_norms(chunk[query_idx] - targets[target_idx]))
        top_k = np.lexsort(
            (target_idx, np.rint(distances * 10.0**TIE_DECIMALS), query_idx)
        )[_index_within_group(query_idx) < chunk_k[query_idx]]
        yield query_idx[top_k] + start, target_idx[top_k], distances[top_k]


def _index_within_group(ascending: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index within its run of equal values. The input must be sorted."""
    return np.arange(len(ascending)) - np.searchsorted(ascending, ascending)
