"""PCA on standardized vectors. Only the feature covariance matrix is collected to the driver."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, lit, zip_with

from tarnflow.functions.literals import constant_array
from tarnflow.operators.vectors import Vectors, aggregate_vector_batches
from tarnflow.session import create_small_dataframe


class PrincipalComponents(NamedTuple):
    """Unit-length principal axes in descending order of variance, with their explained variance ratios."""

    directions: np.ndarray
    variance_ratios: list[float | None]

    def project(self, vectors: Vectors) -> DataFrame:
        """Project each vector onto the components, as columns ``pc1``, ``pc2`` and so on."""
        coordinates = []
        for component, direction in enumerate(self.directions, 1):
            products = zip_with(
                "vector",
                constant_array(direction, "double"),
                lambda value, loading: value * loading,
            )
            coordinates.append(
                aggregate(products, lit(0.0), lambda acc, x: acc + x).alias(
                    f"pc{component}"
                )
            )
        return vectors.rows.select(vectors.key, *coordinates)

    def explained_variance(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark,
            list(enumerate(self.variance_ratios, 1)),
            "component int, variance_ratio double",
        )


def covariance(vectors: Vectors) -> np.ndarray:
    """Compute the population covariance matrix of zero-mean vectors in a single pass."""
    num_features = len(vectors.features)
    if not vectors.count:
        return np.zeros((num_features, num_features))
    return (
        aggregate_vector_batches(
            vectors.rows, lambda matrix: (matrix.T @ matrix).ravel()
        ).reshape(num_features, num_features)
        / vectors.count
    )


def principal_components(
    vectors: Vectors, num_components: int = 2
) -> PrincipalComponents:
    """Compute the top components. Each one's largest-magnitude loading is made positive so signs are deterministic."""
    cov_matrix = covariance(vectors)
    variances, directions = np.linalg.eigh(cov_matrix)
    variances, directions = (
        variances[::-1][:num_components],
        directions.T[::-1][:num_components],
    )
    max_loading_indices = np.abs(directions).round(9).argmax(axis=1, keepdims=True)
    total_variance = cov_matrix.trace()
    return PrincipalComponents(
        directions
        * np.sign(np.take_along_axis(directions, max_loading_indices, axis=1)),
        [
            float(np.clip(variance / total_variance, 0, 1)) if total_variance else None
            for variance in variances
        ],
    )
