"""Assembly, standardization and distributed aggregation of feature vectors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode, transform, when

from tarnflow.functions.literals import constant_array, quote_name
from tarnflow.session import checkpoint, checkpoint_with_metrics

# Maximum number of partial aggregates collected to the driver; above this, executors merge them first.
COLLECTED_PARTIALS = 256


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of each feature, computed over ``count`` rows."""

    features: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]
    count: int

    @classmethod
    def fit(cls, unscaled: DataFrame, features: Sequence[str]) -> "Scaling":
        """Fit on the ``vector`` column. A constant feature gets an exact mean and a standard deviation of exactly 0."""
        stats = (
            unscaled.select(posexplode("vector").alias("position", "value"))
            .groupBy("position")
            .agg(
                expr("if(min(value) = max(value), min(value), avg(value))"),
                expr("if(min(value) = max(value), 0D, stddev_pop(value))"),
                F.count("*"),
            )
            .collect()
        )
        if not stats:
            return cls(
                tuple(features), (0.0,) * len(features), (0.0,) * len(features), 0
            )
        _, means, stddevs, counts = zip(*sorted(stats), strict=True)
        return cls(tuple(features), means, stddevs, counts[0])

    def apply(self, unscaled: DataFrame) -> DataFrame:
        """Standardize the ``vector`` column. Features that were constant during fitting become 0."""
        means = constant_array(self.means, "double")
        stddevs = constant_array(self.deviations, "double")
        scaled = transform(
            "vector",
            lambda value, i: when(
                stddevs[i] > 0, (value - means[i]) / stddevs[i]
            ).otherwise(0.0),
        )
        return unscaled.withColumn("vector", scaled)

    def restore(self, scaled: np.ndarray) -> np.ndarray:
        """Convert standardized vectors back to their original units."""
        return scaled * np.array(self.deviations) + np.array(self.means)


@dataclass(frozen=True)
class Vectors:
    """A table of ``count`` rows with a unique, non-null ``key``, a standardized ``vector`` and optional extra columns."""

    rows: DataFrame
    key: str
    count: int
    scaling: Scaling

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def features(self) -> Sequence[str]:
        return self.scaling.features

    def as_columns(self) -> DataFrame:
        """Return the key and one column per feature."""
        fields = ", ".join(
            f"vector[{i}] AS {quote_name(name)}" for i, name in enumerate(self.features)
        )
        return self.rows.selectExpr(
            quote_name(self.key), f"inline(array(struct({fields})))"
        )

    def where(self, condition: Column) -> "Vectors":
        rows = self.rows.where(condition)
        return replace(self, rows=rows, count=rows.count())

    def matching(self, other: DataFrame) -> "Vectors":
        """Inner join with ``other`` on the key, keeping its extra columns. Keys in ``other`` must be unique."""
        rows, metrics = checkpoint_with_metrics(
            self.rows.join(other, self.key), count=F.count("*")
        )
        return replace(self, rows=rows, count=metrics["count"])

    def with_column(self, name: str, value: Column) -> "Vectors":
        return replace(self, rows=self.rows.withColumn(name, value))

    def without(self, names: Iterable[str]) -> "Vectors":
        """Return the vectors with the named features set to 0, so they do not contribute to distances."""
        masked_indices = [self.features.index(name) for name in names]
        return self.with_column(
            "vector",
            transform(
                "vector",
                lambda value, i: when(i.isin(masked_indices), 0.0).otherwise(value),
            ),
        )

    def original(self, feature: str) -> Column:
        """Return a feature in its original units, subject to rounding error."""
        index = self.features.index(feature)
        return (
            col("vector")[index] * self.scaling.deviations[index]
            + self.scaling.means[index]
        )


def assemble_vectors(table: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """Select the key and assemble the feature columns into one ``vector`` of doubles."""
    values = ", ".join(f"double({quote_name(name)})" for name in features)
    return table.selectExpr(quote_name(key), f"array({values}) AS vector")


def standardize(table: DataFrame, key: str, scaling: Scaling | None = None) -> Vectors:
    """Scale every column except ``key`` to zero mean and unit variance, or apply a previously fitted ``scaling``."""
    features = (
        scaling.features if scaling else [name for name in table.columns if name != key]
    )
    return standardize_vectors(
        assemble_vectors(table, key, features), key, features, scaling
    )


def standardize_vectors(
    unscaled: DataFrame,
    key: str,
    features: Sequence[str],
    scaling: Scaling | None = None,
) -> Vectors:
    """Like :func:`standardize`, for an existing ``vector`` column. Checkpoints the input to avoid recomputing it."""
    unscaled = checkpoint(unscaled)
    fitted = Scaling.fit(unscaled, features)
    return Vectors(
        checkpoint((scaling or fitted).apply(unscaled)),
        key,
        fitted.count,
        scaling or fitted,
    )


def aggregate_vector_batches(
    rows: DataFrame,
    map_fn: Callable[[np.ndarray], np.ndarray],
    combine_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
) -> np.ndarray:
    """Apply ``map_fn`` to each batch of vectors as a matrix, and reduce its 1-D results with ``combine_fn``."""

    def reduce_partition(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if (first := next(arrays, None)) is not None:
            yield pa.record_batch(
                {
                    "vector": to_list_array(
                        reduce(combine_fn, arrays, first).reshape(1, -1)
                    )
                }
            )

    def iter_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (to_matrix(batch["vector"]) for batch in batches if batch.num_rows)

    vectors = rows.select("vector")
    partials = vectors.mapInArrow(
        lambda batches: reduce_partition(map(map_fn, iter_matrices(batches))),
        "vector array<double>",
    )
    if rows.rdd.getNumPartitions() > COLLECTED_PARTIALS:
        partials = partials.repartition(COLLECTED_PARTIALS).mapInArrow(
            lambda batches: reduce_partition(
                chain.from_iterable(iter_matrices(batches))
            ),
            partials.schema,
        )
    return reduce(combine_fn, to_matrix(partials.toArrow()["vector"]))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array; the inverse of :func:`to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)
