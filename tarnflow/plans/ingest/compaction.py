"""Compact the small files that syncs and corrections leave in bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tarnflow.functions.numbers import coalesce_zero
from tarnflow.session import create_small_dataframe
from tarnflow.sources.lake import LOAD, PART, LoadTable

TARGET_FILE_BYTES = 128 * 2**20
_USAGE_SCHEMA = "moment string, files_in_use bigint, bytes_in_use bigint, files_on_disk bigint, bytes_on_disk bigint"


def compact(table: LoadTable, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact files smaller than half of ``file_bytes`` across loads, and return file and byte counts before and after.

    Output files are range-partitioned by id, so a later correction still rewrites only a few of them. Compaction
    is atomic and idempotent, and does not change any rows. Downstream tables are rebuilt on their next
    update. Replaced files stay on disk for active readers; ``table.unused_folders()`` lists them.
    """
    if file_bytes <= 0:
        raise ValueError("the wanted file size must be positive")
    usage_before = _storage_usage(table)
    # Check the recorded state, because compacted files may compress well enough to still count as small.
    if table.properties().get("compacted") != _format_compaction_state(
        table.last_load(), file_bytes
    ):
        _merge_small_files(table, file_bytes)
    return create_small_dataframe(
        table.spark,
        [("before", *usage_before), ("after", *_storage_usage(table))],
        _USAGE_SCHEMA,
    )


def _merge_small_files(table: LoadTable, file_bytes: int) -> None:
    files_by_partition = _active_files(table).groupBy(LOAD, PART)
    small_file_count = count_if(2 * col("length") < file_bytes).alias("small")
    partition_stats = files_by_partition.agg(
        small_file_count, count("*").alias("files"), F.sum("length").alias("bytes")
    ).collect()
    # A single small file does not justify rewriting the large files in the same partition.
    candidates = [
        partition
        for partition in partition_stats
        if partition.small >= min(2, partition.files)
    ]
    if sum(partition.small for partition in candidates) > 1:
        output_file_count = max(
            1, round(sum(partition.bytes for partition in candidates) / file_bytes)
        )
        table.merge(
            [(partition[LOAD], partition[PART]) for partition in candidates],
            lambda df: df.repartitionByRange(output_file_count, "id"),
            compacted=_format_compaction_state(table.last_load() + 1, file_bytes),
        )


def _format_compaction_state(load: int, file_bytes: int) -> str:
    return f"up to load {load} at {file_bytes} bytes"


def _active_files(table: LoadTable) -> DataFrame:
    file_path = col("_metadata.file_path").alias("path")
    file_size = col("_metadata.file_size").alias("length")
    return table.read_with_loads().select(LOAD, PART, file_path, file_size).distinct()


def _storage_usage(table: LoadTable) -> list[int]:
    agg_exprs = count("*"), coalesce_zero(F.sum("length"))
    return [
        metric
        for files_df in (_active_files(table), table.files_on_disk())
        for metric in files_df.agg(*agg_exprs).first()
    ]
