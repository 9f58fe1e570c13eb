"""Cohort reports by signup week and account age."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    desc,
    isnotnull,
    isnull,
    trunc,
    when,
)

from tarnflow.operators.ordering import top_n_per_group
from tarnflow.operators.versions import frequency_sort_key
from tarnflow.plans.metrics.measures import total_events, unique_users, with_age_cohort

MAX_ACCOUNT_AGE_DAYS = 36500
TOP_PAGES = 10


def signup_cohort_retention(gold: DataFrame) -> DataFrame:
    """Compute weekly retention for each signup-week cohort.

    A user's signup date is the most frequent one derived from their events. Ties go to the earliest date.
    """
    event_date = col("ts").cast("date")
    account_age = col("user_attributes_signup_days_ago")
    user_dates = (
        gold.where(
            isnotnull("user_id")
            & event_date.isNotNull()
            & account_age.between(0, MAX_ACCOUNT_AGE_DAYS)
        )
        .select(
            "user_id",
            date_sub(event_date, account_age).alias("signup"),
            trunc(event_date, "week").alias("week"),
        )
        .groupingSets(
            [["user_id", "signup"], ["user_id", "week"]], "user_id", "signup", "week"
        )
        .agg(F.count("*").alias("events"))
    )
    # Partition sizes in the user and cohort windows are bounded by the number of dates, not by event volume.
    signup_mode = F.min(frequency_sort_key(col("signup"), col("events"))).over(
        Window.partitionBy("user_id")
    )["value"]
    # Keep each user's active weeks, plus one null-week row used to compute the cohort size.
    user_weeks = user_dates.withColumn("usual", signup_mode).where(
        "week IS NOT NULL OR signup = usual"
    )
    counts = user_weeks.groupBy(
        trunc("usual", "week").alias("signup_week"), "week"
    ).agg(F.count("*").alias("users"))
    cohort_users = F.max(when(isnull("week"), col("users"))).over(
        Window.partitionBy("signup_week")
    )
    return counts.select(
        "signup_week",
        (datediff("week", "signup_week") / 7).cast("int").alias("week_number"),
        col("users").alias("active_users"),
        cohort_users.alias("cohort_users"),
        (col("users") / cohort_users).alias("retention"),
    ).where("week_number >= 0")


def top_pages_by_cohort(gold: DataFrame, count: int = TOP_PAGES) -> DataFrame:
    """Return the top pages by unique users in each account-age cohort."""
    page_counts = (
        with_age_cohort(gold.where("payload_page IS NOT NULL"))
        .groupBy("user_age_cohort", col("payload_page").alias("page"))
        .agg(unique_users(), total_events())
    )
    top_pages = top_n_per_group(
        page_counts,
        ["user_age_cohort"],
        [desc("unique_users"), "page"],
        count,
        "page_rank",
    )
    return top_pages.select(
        "user_age_cohort", "page_rank", "page", "unique_users", "total_events"
    )
