"""Per-user k-nearest-neighbor (kNN) lists and connected components of the mutual kNN graph."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tarnflow.functions.numbers import coalesce_zero
from tarnflow.operators.components import connected_components
from tarnflow.operators.joins import LookupTable
from tarnflow.operators.neighbors import nearest_neighbors
from tarnflow.operators.ordering import WINDOW_GROUP_LIMIT
from tarnflow.operators.vectors import Vectors
from tarnflow.session import checkpoint

NUM_NEIGHBORS = 5
DISPLAY_DECIMALS = 4
# An approximate search skips the cells in the outer 30% of each user's search radius.
APPROXIMATE_REACH = 0.7


def neighbor_lists(users: Vectors, k: int = NUM_NEIGHBORS) -> DataFrame:
    """Return each user's ``k`` nearest neighbors, including the self-match at rank 1."""
    return as_lists(nearest_neighbors(users, users, k - 1))


def approximate_neighbor_lists(users: Vectors, k: int = NUM_NEIGHBORS) -> DataFrame:
    """Return ``k`` approximate neighbors per user, excluding self, with exact distances. Most are in the true top k."""
    neighbors = nearest_neighbors(users, users, k, APPROXIMATE_REACH).where("rank > 0")
    return neighbors.selectExpr(
        "user_id", "rank AS neighbor_rank", "neighbor AS neighbor_user", "distance"
    )


def as_lists(neighbors: DataFrame) -> DataFrame:
    """Convert search results to neighbor lists with 1-based ranks, where rank 1 is the self-match."""
    return neighbors.selectExpr(
        "user_id", "rank + 1 AS neighbor_rank", "neighbor AS neighbor_user", "distance"
    )


def round_distances(neighbors: DataFrame) -> DataFrame:
    return neighbors.withColumn("distance", F.round("distance", DISPLAY_DECIMALS))


def with_nearest_neighbor(vectors: Vectors) -> DataFrame:
    """Replace each row's vector with its nearest neighbor and distance. Both are null if there are no other rows."""
    passthrough_columns = [
        name for name in vectors.rows.columns if name not in (vectors.key, "vector")
    ]
    is_nearest_neighbor = col("rank") == 1
    return (
        nearest_neighbors(
            vectors, replace(vectors, rows=vectors.rows.drop(*passthrough_columns)), 1
        )
        .groupBy(vectors.key)
        .agg(
            *[F.max(name).alias(name) for name in passthrough_columns],
            F.max(when(is_nearest_neighbor, col("neighbor"))).alias(
                "nearest_neighbor_1"
            ),
            F.max(when(is_nearest_neighbor, col("distance"))).alias("nn_distance_1"),
        )
    )


def serve_neighbor_requests(requests: DataFrame, users: Vectors) -> DataFrame:
    """Return the ``k`` nearest neighbors of each request's user, including the self-match at rank 1.

    A null ``k`` defaults to five. Requests with an unknown user or a ``k`` below 1 return no rows.
    Requests for the same user share a single search, using the largest requested ``k``.
    """
    effective_k = least(coalesce("k", lit(NUM_NEIGHBORS)), lit(users.count)).cast("int")
    requests = requests.select("request_id", "user_id", effective_k.alias("k")).where(
        "k >= 1 AND user_id IS NOT NULL"
    )
    queries = users.matching(
        requests.groupBy("user_id").agg((F.max("k") - 1).alias("k"))
    )
    [max_k] = queries.rows.agg(coalesce_zero(F.max("k"))).first()
    if max_k < WINDOW_GROUP_LIMIT:
        neighbors = nearest_neighbors(queries, users, max_k)
    else:
        # Run large-k queries separately so that small-k results are still limited before the shuffle.
        small_k_queries = queries.where(col("k") < WINDOW_GROUP_LIMIT)
        large_k_queries = queries.where(col("k") >= WINDOW_GROUP_LIMIT)
        neighbors = nearest_neighbors(
            small_k_queries, users, WINDOW_GROUP_LIMIT - 1
        ).unionByName(nearest_neighbors(large_k_queries, users, max_k))
    ranked_neighbors = round_distances(as_lists(neighbors))
    requested_ranks = requests.select(
        "request_id", "user_id", explode(sequence(lit(1), "k")).alias("neighbor_rank")
    )
    return LookupTable(ranked_neighbors, "user_id", "neighbor_rank").join(
        requested_ranks
    )


def neighbor_groups(neighbors: DataFrame) -> DataFrame:
    """Group users into connected components, where two users share an edge if each is in the other's neighbor list.

    The ``group_id`` is the smallest ``user_id`` in the component.
    """
    edge_columns = least("user_id", "neighbor_user").alias("a"), greatest(
        "user_id", "neighbor_user"
    ).alias("b")
    # Keep self-loops so that users with no mutual neighbors form singleton groups.
    edges = checkpoint(
        neighbors.groupBy(*edge_columns)
        .count()
        .where("count = 2 OR a = b")
        .drop("count")
    )
    degrees = edges.selectExpr(
        "explode(array(a, b)) AS user_id", "a != b AS is_link"
    ).groupBy("user_id")
    degrees = degrees.agg(count_if("is_link").cast("int").alias("links"))
    members = checkpoint(
        connected_components(edges).toDF("user_id", "group_id").join(degrees, "user_id")
    )
    group_sizes = LookupTable(
        members.groupBy("group_id").agg(count("*").alias("group_size")), "group_id"
    )
    return group_sizes.join(members).select(
        "user_id", "group_id", "group_size", "links"
    )
