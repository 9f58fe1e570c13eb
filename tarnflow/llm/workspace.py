"""Intermediate tables for multi-step operators, stored in the shared directory so they survive executor loss."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tarnflow.session import hadoop_path, get_shared_dir, unique_name

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be several megabytes. Small row groups, with a size check after every row, limit reader memory usage.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


class Workspace:
    """A temporary directory for intermediate tables, deleted when the ``with`` block exits.

    Any result needed afterwards must be checkpointed or written elsewhere before the block exits.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = f"{get_shared_dir(spark)}/work-{unique_name()}"
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._remove(self._folder)

    def new_path(self) -> str:
        return f"{self._folder}/{unique_name()}"

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and return it as a table for which Spark has size statistics."""
        path = self.new_path()
        table = write_table(df, path)
        self._paths[table] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete the files of saved tables that no later step reads."""
        for table in tables:
            self._remove(self._paths.pop(table))

    def _remove(self, directory: str) -> None:
        fs, path = hadoop_path(self.spark, directory)
        fs.delete(path, True)


def write_table(df: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back. Its shuffle files are cleaned up by default."""
    spark = df.sparkSession
    with _temporary_conf_default(spark, SHUFFLE_CLEANUP_KEY, "true"):
        df.write.options(**PARQUET_OPTIONS).parquet(path, partitionBy=partition_columns)
    return spark.read.schema(df.schema).parquet(path)


def shard_count(spark: SparkSession, total_size: float | None, shard_size: int) -> int:
    """Return the number of shards needed for ``total_size``, with a minimum of one per shuffle partition."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil((total_size or 0) / shard_size),
    )


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, key: str, value: str
) -> Iterator[None]:
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
