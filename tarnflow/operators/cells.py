"""Partition vector space into cells, so that a neighbor search can be distributed and most cells pruned.

The outer k-d tree is sent to every task, so its size is bounded. If that leaves the cells too large, tasks build an
inner tree for each cell. Inner trees are stored in a DataFrame and cogrouped only with the rows of their own cell.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
)

from tarnflow.functions.hashing import hash_fraction
from tarnflow.functions.literals import constant_array
from tarnflow.operators.vectors import squared_norms, to_matrix
from tarnflow.session import checkpoint

MAX_CELLS = 8192
SAMPLE_PER_CELL = 32
# Two-level cell IDs are encoded as outer_id * stride + inner_id.
_INNER_CELL_STRIDE = 2**24
_ROUTING_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class Cuts:
    """A k-d tree of single-feature splits. Node 0 is the root, and the leaves are the cells.

    Values less than or equal to a node's ``threshold`` go to ``first_child``, and the rest go to
    ``first_child + 1``. Leaves have a ``first_child`` of 0.
    """

    feature: np.ndarray
    threshold: np.ndarray
    first_child: np.ndarray

    @classmethod
    def from_sample(cls, sample: np.ndarray) -> "Cuts":
        subsets, nodes = [sample], []
        for points in subsets:
            split = _find_best_split(points) if len(points) > SAMPLE_PER_CELL else None
            nodes.append((*split, len(subsets)) if split else (0, 0.0, 0))
            if split:
                right_mask = points[:, split[0]] > split[1]
                subsets += [points[~right_mask], points[right_mask]]
        return cls(*map(np.array, zip(*nodes, strict=True)))

    def leaves(self, points: np.ndarray) -> np.ndarray:
        node_ids = np.zeros(len(points), np.int64)
        while (active := np.flatnonzero(self.first_child[node_ids])).size:
            parents = node_ids[active]
            node_ids[active] = self.first_child[parents] + (
                points[active, self.feature[parents]] > self.threshold[parents]
            )
        return node_ids

    def cell_of(self, vector: Column | str) -> Column:
        @arrow_udf("bigint")
        def assign_cells(vectors: pa.Array) -> pa.Array:
            return pa.array(self.leaves(to_matrix(vectors)))

        return assign_cells(vector)


@dataclass(frozen=True)
class Cells:
    """A k-d tree with the bounding box of the rows under each node."""

    cuts: Cuts
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def measured(cls, cuts: Cuts, bounds: pa.Table) -> "Cells":
        """Build each node's bounding box from the output of :func:`_compute_cell_bounds`."""
        cell, feature, mins, maxs = (column.to_numpy() for column in bounds.columns)
        shape = (len(cuts.first_child), feature.max() + 1)
        leaf = cell % _INNER_CELL_STRIDE
        low = np.full(shape, np.inf)
        high = np.full(shape, -np.inf)
        low[leaf, feature], high[leaf, feature] = mins, maxs
        for node in np.flatnonzero(cuts.first_child)[::-1]:
            children = slice(cuts.first_child[node], cuts.first_child[node] + 2)
            low[node], high[node] = low[children].min(axis=0), high[children].max(
                axis=0
            )
        return cls(cuts, low, high)

    def reached(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and candidate cell IDs, sorted by point index.

        A point's candidates are its home cell (the one it is assigned to) and every cell whose bounding
        box is within its radius. No other cell can contain a row within that radius.
        """
        home_cells = self.cuts.leaves(points)
        pairs = [
            idx[home_cells[idx] != cell] * _INNER_CELL_STRIDE + cell
            for cell, idx in self._visits(points, radii)
        ]
        return np.divmod(
            np.sort(
                np.concatenate(
                    [np.arange(len(points)) * _INNER_CELL_STRIDE + home_cells, *pairs]
                )
            ),
            _INNER_CELL_STRIDE,
        )

    def within(self, vector: Column | str, radius: Column) -> Column:
        """Return an array column of each vector's candidate cells, as defined by :meth:`reached`."""

        @arrow_udf("array<bigint>")
        def find_candidate_cells(vectors: pa.Array, radii: pa.Array) -> pa.Array:
            idx, cells = self.reached(to_matrix(vectors), radii.to_numpy())
            return pa.ListArray.from_arrays(
                np.searchsorted(idx, np.arange(len(vectors) + 1)).astype(np.int32),
                cells,
            )

        return find_candidate_cells(vector, radius)

    def more_within(
        self, max_cells: int, vector: Column | str, radius: Column
    ) -> Column:
        """Return a boolean column that is true when more than ``max_cells`` cells are within a vector's radius."""

        @arrow_udf("boolean")
        def exceeds_max_cells(vectors: pa.Array, radii: pa.Array) -> pa.Array:
            point_indices = [
                idx
                for _, idx in self._visits(
                    to_matrix(vectors), radii.to_numpy(), max_cells
                )
            ]
            return pa.array(
                np.bincount(np.concatenate(point_indices), minlength=len(vectors))
                > max_cells
            )

        return exceeds_max_cells(vector, radius)

    def _visits(
        self, points: np.ndarray, radii: np.ndarray, max_cells: float = np.inf
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield cells with the indices of the points in range. Drop a point once it exceeds ``max_cells`` cells."""
        stack = [(0, np.arange(len(points)))]
        visit_counts = np.zeros(len(points), int)
        while stack:
            node, idx = stack.pop()
            idx = idx[visit_counts[idx] <= max_cells]
            child = self.cuts.first_child[node]
            idx = idx[
                intersects_box(points[idx], radii[idx], self.low[node], self.high[node])
            ]
            if child and idx.size:
                stack += [(child, idx), (child + 1, idx)]
            else:
                visit_counts[idx] += 1
                yield node, idx


@dataclass(frozen=True)
class CellIndex:
    """A spatial index that holds rows labeled by ``cell`` and routes query rows to those cells."""

    rows: DataFrame
    outer: Cells
    inner: DataFrame | None = None

    def at_home(self, query_df: DataFrame) -> DataFrame:
        """Add a ``cell`` column with the home cell of each row's vector."""
        assigned_df = query_df.withColumn("cell", self.outer.cuts.cell_of("vector"))
        return self._inward(
            assigned_df, lambda cells, rows: _assign_leaf_cells(cells.cuts, rows)
        )

    def nearby(self, query_df: DataFrame, radius_factor: float) -> DataFrame:
        """Replicate each row to its home ``cell`` and every other within ``radius_factor`` times its ``radius``."""
        assigned_df = query_df.withColumn(
            "cell", explode(self.outer.within("vector", col("radius") * radius_factor))
        )
        return self._inward(
            assigned_df,
            lambda cells, rows: cells.reached(
                to_matrix(rows["vector"]), rows["radius"].to_numpy() * radius_factor
            ),
        )

    def _inward(self, assigned_df: DataFrame, assign_fn: Callable) -> DataFrame:
        assigned_df = checkpoint(assigned_df)
        return (
            assigned_df
            if self.inner is None
            else _route_to_inner_cells(assigned_df, self.inner, assign_fn)
        )


def partition_into_cells(rows: DataFrame, count: int, rows_per_cell: int) -> CellIndex:
    """Assign each of at most ``count`` rows a ``cell`` by its vector, targeting ``rows_per_cell`` rows in each.

    Splits are fitted on bounded samples. They only affect performance, since bounding boxes are computed from all rows.
    """
    sample_key = hash_fraction(*rows.columns)
    sample = (
        rows.where(sample_key < _sample_fraction(count, rows_per_cell))
        .select("vector")
        .toArrow()["vector"]
    )
    cuts = Cuts.from_sample(to_matrix(sample) if len(sample) else np.empty((0, 0)))
    assigned_df = checkpoint(rows.withColumn("cell", cuts.cell_of("vector")))
    outer_cells = Cells.measured(cuts, _compute_cell_bounds(assigned_df).toArrow())
    if count <= MAX_CELLS * rows_per_cell:
        return CellIndex(assigned_df, outer_cells)

    def build_inner_tree(cell_sample: pa.Table) -> pa.Table:
        tree = Cuts.from_sample(to_matrix(cell_sample["vector"]))
        return pa.table(
            {"outer": cell_sample["cell"][:1], "tree": [cloudpickle.dumps(tree)]}
        )

    def attach_bounds(tree_table: pa.Table, bounds: pa.Table) -> pa.Table:
        trees = [
            Cells.measured(cloudpickle.loads(tree.as_py()), bounds.drop("around"))
            for tree in tree_table["tree"]
        ]
        return tree_table.set_column(
            1, "tree", pa.array(map(cloudpickle.dumps, trees), pa.binary())
        )

    fractions = constant_array(
        _sample_fraction(_count_rows_per_cell(assigned_df), rows_per_cell), "double"
    )
    trees_df = (
        assigned_df.where(sample_key < fractions[col("cell")])
        .groupBy("cell")
        .applyInArrow(build_inner_tree, "outer long, tree binary")
    )
    trees_df = checkpoint(trees_df)
    assigned_df = _route_to_inner_cells(assigned_df, trees_df, _assign_leaf_cells)
    bounds = (
        _compute_cell_bounds(assigned_df)
        .withColumn("around", expr(f"cell div {_INNER_CELL_STRIDE}"))
        .groupBy("around")
    )
    return CellIndex(
        assigned_df,
        outer_cells,
        checkpoint(
            trees_df.groupBy("outer")
            .cogroup(bounds)
            .applyInArrow(attach_bounds, trees_df.schema)
        ),
    )


def intersects_box(
    points: np.ndarray, radii: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return whether the bounding box from ``low`` to ``high`` intersects each point's search radius."""
    return squared_norms(points - points.clip(low, high)) <= radii**2


def _route_to_inner_cells(
    assigned_df: DataFrame, trees_df: DataFrame, assign_fn: Callable
) -> DataFrame:
    """Cogroup bounded, salted batches of each outer cell with its tree. ``assign_fn`` returns row indices and inner cells."""

    def route_batch(rows: pa.Table, tree_table: pa.Table) -> pa.Table:
        indices, inner_ids = np.arange(len(rows)), 0
        if len(rows) and len(tree_table):
            indices, inner_ids = assign_fn(
                cloudpickle.loads(tree_table["tree"][0].as_py()), rows
            )
        cell_ids = rows["cell"].to_numpy()[indices] * _INNER_CELL_STRIDE + inner_ids
        return (
            rows.drop("share")
            .take(indices)
            .set_column(rows.column_names.index("cell"), "cell", [cell_ids])
        )

    salt_counts = constant_array(
        _count_rows_per_cell(assigned_df) // _ROUTING_BATCH_SIZE + 1, "int"
    )
    salted_df = assigned_df.withColumn(
        "share", pmod(F.hash(*assigned_df.columns), salt_counts[col("cell")])
    )
    replicated_df = trees_df.withColumn(
        "copy",
        explode(sequence(lit(0), get(salt_counts, col("outer").cast("int")) - 1)),
    )
    cogrouped = salted_df.groupBy("cell", "share").cogroup(
        replicated_df.groupBy("outer", "copy")
    )
    return checkpoint(
        cogrouped.applyInArrow(route_batch, assigned_df.schema.toNullable())
    )


def _assign_leaf_cells(cuts: Cuts, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return np.arange(len(rows)), cuts.leaves(to_matrix(rows["vector"]))


def _sample_fraction(count: int | np.ndarray, rows_per_cell: int) -> float | np.ndarray:
    return SAMPLE_PER_CELL / np.maximum(rows_per_cell, count / MAX_CELLS)


def _compute_cell_bounds(assigned_df: DataFrame) -> DataFrame:
    return (
        assigned_df.select("cell", posexplode("vector"))
        .groupBy("cell", "pos")
        .agg(F.min("col"), F.max("col"))
    )


def _count_rows_per_cell(assigned_df: DataFrame) -> np.ndarray:
    """Return row counts indexed by outer cell ID."""
    cell_ids, counts = assigned_df.groupBy("cell").count().toArrow().columns
    return np.bincount(cell_ids, counts).astype(np.int64)


def _find_best_split(points: np.ndarray) -> tuple[int, float] | None:
    """Return the feature and threshold that maximize variance reduction; a binary flag splits between 0 and 1."""
    sorted_values = np.sort(points, axis=0)
    left_counts = np.arange(1, len(points))[:, None]
    right_counts = len(points) - left_counts
    gains = (sorted_values - sorted_values.mean(axis=0)).cumsum(axis=0)[:-1] ** 2 / (
        left_counts * right_counts
    )
    gains *= (sorted_values[1:] > sorted_values[:-1]) & (
        np.minimum(left_counts, right_counts) >= SAMPLE_PER_CELL // 4
    )
    split_idx, feature = np.unravel_index(gains.argmax(), gains.shape)
    return (
        (feature, sorted_values[split_idx : split_idx + 2, feature].mean())
        if gains[split_idx, feature]
        else None
    )
