"""Connected components of a graph, with an iteration count that barely grows with graph diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count_if, first, row_number

from tarnflow.operators.joins import LookupTable
from tarnflow.session import checkpoint_with_metrics

# Approximate maximum number of edges a task processes per chunk.
EDGES_AT_ONCE = 500_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the two-column ``edges_df`` with the smallest node in its component as ``root``.

    In each iteration, tasks compute the components of their local edges. A node assigned different
    roots by different tasks creates edges between those roots, and only those edges enter the next iteration.
    """
    edges_df = edges_df.toDF("node", "root")
    levels = []
    while True:
        # Sort so that a retried task splits its edges into the same chunks.
        labels_df = edges_df.sortWithinPartitions("root", "node").mapInArrow(
            _find_local_roots, edges_df.schema.toNullable()
        )
        # A node has at most one row per chunk, which bounds the window partition size.
        node_window = Window.partitionBy("node").orderBy("root")
        labels_df = labels_df.withColumns(
            {
                "best": first("root").over(node_window),
                "place": row_number().over(node_window),
            }
        )
        labels_df, metrics = checkpoint_with_metrics(
            labels_df, links=count_if(col("root") != col("best"))
        )
        levels.append(labels_df.where("place = 1").select("node", "root"))
        if not metrics["links"]:
            break
        edges_df = (
            labels_df.where("root != best").select("root", "best").toDF("node", "root")
        )
        # Range partitioning colocates chains of ascending nodes, which would otherwise shrink by one node per iteration.
        edges_df = edges_df.distinct().repartitionByRange("root", "node")

    roots_df = levels.pop()
    for level_df in reversed(levels):
        joined_df = LookupTable(roots_df.toDF("root", "final"), "root").join(
            level_df, "left"
        )
        roots_df = joined_df.select("node", coalesce("final", "root").alias("root"))
    return roots_df


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= EDGES_AT_ONCE:
            yield _resolve_roots(pa.Table.from_batches(chunk))
            chunk = []
    if chunk:
        yield _resolve_roots(pa.Table.from_batches(chunk))


def _resolve_roots(edges: pa.Table) -> pa.RecordBatch:
    """Run union-find with path compression, linking each edge's larger root to its smaller until they match."""
    nodes = pa.chunked_array(edges[0].chunks + edges[1].chunks).unique().sort()
    src, dst = (pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})
