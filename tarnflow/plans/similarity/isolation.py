"""Distance-based outlier scoring. A user's isolation score is the mean distance to their five nearest neighbors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    avg,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    max_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from tarnflow.functions.hashing import hash_fraction
from tarnflow.functions.literals import constant_array
from tarnflow.functions.numbers import rounded_sort_key
from tarnflow.operators.neighbors import TIE_DECIMALS, nearest_neighbors
from tarnflow.operators.ordering import top_n
from tarnflow.operators.vectors import Vectors
from tarnflow.plans.similarity.lists import (
    APPROXIMATE_REACH,
    NUM_NEIGHBORS,
    DISPLAY_DECIMALS,
)
from tarnflow.session import checkpoint, checkpoint_with_metrics

NUM_EXPLAINED_USERS = 100
CONTRIBUTION_DECIMALS = 6

# The approximate summary's most isolated user scores at least this fraction of the true maximum.
ISOLATION_SHARE = 0.9
# A sample of this size misses the most central 1% of users about twice in a billion runs.
VALIDATION_SAMPLE_SIZE = 2000


def isolation_scores(users: Vectors) -> DataFrame:
    """Return each user's isolation score as ``avg_distance``, or null if there are no other users."""
    return compute_isolation_scores(nearest_neighbors(users, users, NUM_NEIGHBORS))


def compute_isolation_scores(neighbors: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate neighbor search results into per-user isolation scores, plus any ``extra_aggs``."""
    score = avg(when(col("rank") > 0, col("distance")))
    return neighbors.groupBy("user_id").agg(score.alias("avg_distance"), *extra_aggs)


def summarize_scores(scores: DataFrame) -> DataFrame:
    """Return a single row with the user count, the most isolated and most central users, and the mean score."""
    return scores.agg(
        F.count("*").alias("user_count"), *_summary_columns(avg("avg_distance"))
    )


def estimate_summary(users: Vectors) -> DataFrame:
    """Estimate :func:`summarize_scores` with an approximate search for all users and an exact search for a subset.

    The true score lies between ``APPROXIMATE_REACH * estimate`` and the estimate. These bounds identify
    candidates for the most isolated user. The candidates are rescored exactly, along with the user
    with the lowest estimate and a sample, which is also used to correct the bias of the mean.
    """
    estimates, stats = checkpoint_with_metrics(
        compute_isolation_scores(
            nearest_neighbors(users, users, NUM_NEIGHBORS, APPROXIMATE_REACH)
        ).toDF("user_id", "estimate"),
        greatest=F.max("estimate"),
        mean=avg("estimate"),
        central=F.min(struct("estimate", "user_id"))["user_id"],
    )
    is_sampled = hash_fraction("user_id") * users.count <= VALIDATION_SAMPLE_SIZE
    is_outlier_candidate = col("estimate") > lit(stats["greatest"]) * (
        APPROXIMATE_REACH / ISOLATION_SHARE
    )
    users_to_rescore = estimates.where(
        is_sampled | is_outlier_candidate | (col("user_id") == stats["central"])
    )
    exact_neighbors = nearest_neighbors(
        users.matching(users_to_rescore), users, NUM_NEIGHBORS
    )
    bias = avg(when(is_sampled, col("estimate") - col("avg_distance")))
    return compute_isolation_scores(
        exact_neighbors, F.max("estimate").alias("estimate")
    ).agg(
        lit(users.count).cast("bigint").alias("user_count"),
        *_summary_columns(lit(stats["mean"]) - bias),
    )


def explain_isolated(users: Vectors, count: int = NUM_EXPLAINED_USERS) -> DataFrame:
    """Return the most isolated users, each with the feature contributing most to their squared neighbor distances."""
    scores = compute_isolation_scores(
        nearest_neighbors(users, users, NUM_NEIGHBORS),
        collect_list("neighbor").alias("listed"),
    )
    sort_keys = [rounded_sort_key("avg_distance", TIE_DECIMALS).desc(), "user_id"]
    top_users = checkpoint(
        top_n(
            scores.where("avg_distance IS NOT NULL"), sort_keys, count, "isolation_rank"
        )
    )
    group_keys = ["isolation_rank", "user_id", "avg_distance"]
    # Small enough to broadcast: six rows per top user (the user and their five neighbors).
    neighbor_pairs = broadcast(
        top_users.select(*group_keys, explode("listed").alias("listed"))
    )
    neighbor_vectors = users.rows.withColumnRenamed("user_id", "listed").join(
        neighbor_pairs, "listed"
    )
    contributions = (
        neighbor_vectors.select(
            *group_keys,
            (col("listed") == col("user_id")).alias("is_own"),
            posexplode("vector"),
        )
        .groupBy(*group_keys, "pos")
        .agg(
            max_by("col", "is_own").alias("own"),
            array_sort(collect_list("col")).alias("values"),
        )
        .withColumn(
            "contribution",
            expr(
                "aggregate(values, 0D, (total, value) -> total + pow(value - own, 2))"
            ),
        )
    )
    top_feature = F.min(
        struct(
            -rounded_sort_key("contribution", CONTRIBUTION_DECIMALS),
            "pos",
            "contribution",
        )
    )
    feature_name = when(
        col("avg_distance") > 0,
        constant_array(users.features, "string")[top_feature["pos"]],
    )
    share = try_divide(top_feature["contribution"], F.sum("contribution"))
    return contributions.groupBy(*group_keys).agg(
        feature_name.alias("top_feature"), share.alias("top_feature_share")
    )


def _summary_columns(mean_score: Column) -> list[Column]:
    score = rounded_sort_key("avg_distance", TIE_DECIMALS)
    columns = []
    for prefix, sort_key in {"most_isolated": -score, "most_central": score}.items():
        top_user = F.min(
            when(score.isNotNull(), struct(sort_key, "user_id", "avg_distance"))
        )
        columns += [
            top_user["user_id"].alias(f"{prefix}_user"),
            F.round(top_user["avg_distance"], DISPLAY_DECIMALS).alias(
                f"{prefix}_distance"
            ),
        ]
    return [
        *columns,
        F.round(mean_score, DISPLAY_DECIMALS).alias("avg_neighbor_distance"),
    ]
