"""Build the user similarity report."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from tarnflow.operators.neighbors import nearest_neighbors
from tarnflow.operators.ordering import select_by_position
from tarnflow.operators.pca import principal_components
from tarnflow.operators.vectors import Vectors
from tarnflow.plans.similarity.isolation import isolation_scores, summarize_scores
from tarnflow.plans.similarity.lists import NUM_NEIGHBORS, as_lists, round_distances
from tarnflow.session import checkpoint, run_concurrently
from tarnflow.sources.lake import Table

log = logging.getLogger(__name__)

SAMPLE_POSITIONS = (0, 10, 25)


def analyze_similarity(users: Vectors, projection_table: Table) -> DataFrame:
    """Log neighbors for three sample users, write the PCA projection of all users, and return a one-row summary."""

    def compute_summary() -> DataFrame:
        return checkpoint(summarize_scores(isolation_scores(users)))

    def log_sample_neighbors() -> None:
        for user_id, rank, neighbor_id, distance in sorted(
            sample_neighbor_lists(users).collect()
        ):
            log.info(
                "neighbor %d of sample user %s: %s at %s",
                rank,
                user_id,
                neighbor_id,
                distance,
            )

    def write_projection() -> None:
        pca = principal_components(users)
        projection_table.replace(pca.project(users))
        log.info(
            "wrote %s; its axes explain these shares of variance: %s",
            projection_table.name,
            pca.variance_ratios,
        )

    summary_df, *_ = run_concurrently(
        users.spark,
        lambda step: step(),
        [compute_summary, log_sample_neighbors, write_projection],
    )
    return summary_df.select(
        "user_count",
        lit(len(users.features)).alias("feature_count"),
        *summary_df.columns[1:]
    )


def sample_neighbor_lists(users: Vectors) -> DataFrame:
    """Return the five nearest neighbors (including self) of the users at ``SAMPLE_POSITIONS`` in ID order."""
    sample_df = select_by_position(
        users.rows.select("user_id"), "user_id", SAMPLE_POSITIONS
    )
    return round_distances(
        as_lists(
            nearest_neighbors(
                users.matching(broadcast(sample_df)), users, NUM_NEIGHBORS - 1
            )
        )
    )
