"""Statistical significance testing for A/B experiments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    sqrt,
    try_divide,
)

from tarnflow.events import VARIANTS
from tarnflow.operators.joins import LookupTable
from tarnflow.session import checkpoint

# Standard normal critical value for a two-sided test at the 5% significance level.
CRITICAL_Z_SCORE = 1.96


def conversion_test(gold: DataFrame) -> DataFrame:
    """Run a two-proportion z-test on the variants' user conversion rates for each event type.

    Users exposed to both variants are excluded. A positive z-score favors B.
    """
    variant = col("metadata_ab_variant")
    events = gold.where(isnotnull("user_id") & variant.isin(*VARIANTS))
    actions = checkpoint(
        events.select(
            "user_id", "event_type", (variant == VARIANTS[1]).alias("in_b")
        ).distinct()
    )
    exposures = actions.groupBy("user_id").agg(
        bool_and("in_b").alias("only_b"), bool_or("in_b").alias("ever_b")
    )
    eligible_users = LookupTable(exposures.where("only_b = ever_b"), "user_id")
    sample_sizes = eligible_users.rows.agg(
        count_if(~col("only_b")), count_if("only_b")
    ).first()

    users_a, users_b = (lit(size).cast("bigint") for size in sample_sizes)
    converted_a = count_if(~col("in_b"))
    converted_b = count_if("in_b")
    pooled_rate = try_divide(converted_a + converted_b, users_a + users_b)
    std_error = sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (try_divide(lit(1), users_a) + try_divide(lit(1), users_b))
    )
    z_score = try_divide(
        try_divide(converted_b, users_b) - try_divide(converted_a, users_a), std_error
    )
    return (
        eligible_users.join(actions.where("event_type IS NOT NULL"), "semi")
        .groupBy("event_type")
        .agg(
            users_a.alias("users_a"),
            users_b.alias("users_b"),
            converted_a.alias("converted_a"),
            converted_b.alias("converted_b"),
            z_score.alias("z_score"),
        )
        .withColumn(
            "significant", coalesce(F.abs("z_score") > CRITICAL_Z_SCORE, lit(False))
        )
    )
