"""Lookalike ranking and tier prediction based only on behavioral features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    struct,
    when,
)

from tarnflow.events import TIERS
from tarnflow.functions.numbers import rounded_sort_key
from tarnflow.operators.neighbors import TIE_DECIMALS, nearest_neighbors
from tarnflow.operators.ordering import add_row_number
from tarnflow.operators.vectors import Vectors
from tarnflow.plans.features.table import FLAG_COLUMNS
from tarnflow.plans.similarity.lists import NUM_NEIGHBORS

CUSTOMER_TIERS = ("pro", "enterprise")


def lookalike_audience(users: Vectors) -> DataFrame:
    """Rank free users by distance to their nearest pro or enterprise user."""
    users = _behavioral_vectors(users)
    tier = col("tier")
    neighbors_df = nearest_neighbors(
        users.where(tier == "free"), users.where(tier.isin(*CUSTOMER_TIERS)), 1
    )
    audience_df = neighbors_df.where("rank = 1").selectExpr(
        "user_id", "neighbor AS nearest_customer", "distance"
    )
    return add_row_number(
        audience_df,
        [rounded_sort_key("distance", TIE_DECIMALS), "user_id"],
        "audience_rank",
    )


def predict_tiers(users: Vectors) -> DataFrame:
    """Predict each user's tier by plurality vote of the five nearest labeled neighbors, excluding the user.

    Ties go to the tier with the closest neighbor.
    """
    users = _behavioral_vectors(users)
    is_neighbor = col("rank") > 0
    votes_df = (
        nearest_neighbors(users, users.where(isnotnull("tier")), NUM_NEIGHBORS)
        .groupBy("user_id", "tier")
        .agg(
            count_if(is_neighbor).cast("int").alias("votes"),
            F.min(when(is_neighbor, col("rank"))).alias("first_voter"),
            bool_or(~is_neighbor).alias("is_own"),
        )
    )
    prediction = F.min(
        when(col("votes") > 0, struct(-col("votes"), "first_voter", "tier"))
    )
    return votes_df.groupBy("user_id").agg(
        F.max(when(col("is_own"), col("tier"))).alias("known_tier"),
        prediction["tier"].alias("predicted_tier"),
        F.max("votes").alias("votes"),
    )


def _behavioral_vectors(users: Vectors) -> Vectors:
    """Add a ``tier`` label and exclude the MRR and tier features from the distance to prevent label leakage."""
    tier_flags = {tier: FLAG_COLUMNS["tier", tier] for tier in TIERS}
    known_tier = coalesce(
        *[when(users.original(flag) > 0.5, tier) for tier, flag in tier_flags.items()]
    )
    return users.with_column("tier", known_tier).without(
        ["mrr_value", *tier_flags.values()]
    )
