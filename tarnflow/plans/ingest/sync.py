"""Incrementally sync a source table into the lake using a timestamp watermark."""

import logging
from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from tarnflow.functions.literals import quote_name
from tarnflow.functions.timestamps import format_timestamp
from tarnflow.session import checkpoint, checkpoint_with_metrics
from tarnflow.sources.database import DatabaseTable
from tarnflow.sources.lake import LoadConflictError, LoadTable

log = logging.getLogger(__name__)

Source = DataFrame | DatabaseTable
Outcome = TypeVar("Outcome")

INITIAL_WATERMARK = "1970-01-01 00:00:00+00:00"
LOOKBACK = timedelta(hours=72)
MAX_CONFLICT_RETRIES = 5


class SyncValidationError(ValueError):
    """Raised when the source fails sync validation; ``reason`` holds a short error code."""

    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason


class LookbackBatch(NamedTuple):
    rows: int
    late_rows: int


def sync_table(
    source: Source, target: LoadTable, column: str = "ts", add_columns: bool = False
) -> int:
    """Append source rows newer than the target's watermark and return the row count.

    The first run creates the target. Late-arriving rows, rows at the watermark and rows with a null
    timestamp are skipped; use :func:`sync_with_lookback` or :func:`refresh_table` to pick those up.
    With ``add_columns``, new source columns are added to the target instead of raising an error.
    """
    validate_watermark_column(source.schema, column)
    prepare_target(source.schema, target, add_columns)

    def append_batch(load_id: int) -> int:
        return target.append(
            read_rows_after(
                source, column, get_stored_watermark(target, column, load_id)
            ),
            load_id + 1,
        )

    row_count = append_with_retry(target, append_batch)
    log.info("batch size for %s: %d rows", target.name, row_count)
    return row_count


def sync_with_lookback(
    source: Source,
    target: LoadTable,
    column: str = "ts",
    key: str = "id",
    lookback: timedelta = LOOKBACK,
) -> LookbackBatch:
    """Append source rows newer than the watermark minus ``lookback``, skipping keys already in the target."""
    validate_watermark_column(source.schema, column)
    prepare_target(source.schema, target)
    column_type = source.schema[column].dataType

    def append_batch(load_id: int) -> LookbackBatch:
        watermark = lit(get_stored_watermark(target, column, load_id)).cast(column_type)
        observation = Observation()
        [start] = (
            target.spark.range(1)
            .select(format_timestamp(watermark - lookback, column_type))
            .collect()[0]
        )
        batch_df, _ = exclude_existing_keys(
            read_rows_after(source, column, start), target.read(until=load_id), key
        )
        late_count = count_if(col(quote_name(column)) <= watermark).alias("late")
        return LookbackBatch(
            target.append(batch_df.observe(observation, late_count), load_id + 1),
            observation.get["late"],
        )

    batch = append_with_retry(target, append_batch)
    log.info("batch size for %s: %d rows, %d of them late", target.name, *batch)
    return batch


def refresh_table(source: Source, target: LoadTable) -> None:
    """Overwrite the target with all source rows, regardless of timestamp."""
    target.replace(read_all_rows(source))
    log.info("replaced %s with the whole source", target.name)


def stage_new_rows(
    source: Source, synced_df: DataFrame, column: str = "ts"
) -> DataFrame:
    """Checkpoint source rows newer than those in ``synced_df`` so downstream steps see a consistent snapshot."""
    validate_watermark_column(source.schema, column)
    return checkpoint(
        read_rows_after(source, column, compute_watermark(synced_df, column))
    )


def high_water_mark(df: DataFrame, column: str = "ts") -> DataFrame:
    """Return a single row with the maximum timestamp, or the Unix epoch if there is none."""
    initial_watermark = lit(INITIAL_WATERMARK).cast(df.schema[column].dataType)
    return df.agg(
        coalesce(F.max(quote_name(column)), initial_watermark).alias("high_water_mark")
    )


def compute_watermark(df: DataFrame, column: str = "ts") -> str:
    """Return the watermark as a string, which avoids time zone conversion in Python."""
    formatted_watermark = format_timestamp(
        col("high_water_mark"), df.schema[column].dataType
    )
    return high_water_mark(df, column).select(formatted_watermark).first()[0]


def get_stored_watermark(target: LoadTable, column: str, load_id: int) -> str:
    """Return the target's watermark as of ``load_id``, as a string.

    The result is cached in the table properties, so the next run scans only newer loads.
    """
    properties = target.properties()
    column_type = target.read().schema[column].dataType
    scope = f"{properties.get('edition')} {column}"
    is_cache_valid = (
        properties.get("mark_scope") == scope
        and int(properties["mark_load"]) <= load_id
    )
    cached_load_id, cached_watermark = (
        (int(properties["mark_load"]), properties["mark"])
        if is_cache_valid
        else (0, None)
    )

    def to_string(timestamp: Column) -> Column:
        return format_timestamp(timestamp.cast(column_type), column_type)

    max_ts = greatest(
        F.max(quote_name(column)), lit(cached_watermark).cast(column_type)
    )
    watermark, default = (
        target.read(cached_load_id, load_id)
        .agg(to_string(max_ts), to_string(lit(INITIAL_WATERMARK)))
        .first()
    )
    if watermark and load_id > cached_load_id:
        target.set_properties(mark=watermark, mark_load=load_id, mark_scope=scope)
    return watermark or default


def read_rows_after(
    source: Source, column: str, lower_bound: str | int | None
) -> DataFrame:
    """Read rows where ``column`` is strictly greater than ``lower_bound``, or is non-null if there is no bound."""
    if isinstance(source, DatabaseTable):
        return source.read_after(column, lower_bound)
    value = col(quote_name(column))
    if lower_bound is None:
        return source.where(value.isNotNull())
    return source.where(value > lit(lower_bound).cast(source.schema[column].dataType))


def read_all_rows(source: Source) -> DataFrame:
    return source.read() if isinstance(source, DatabaseTable) else source


def snapshot_source(source: Source) -> DataFrame:
    """Read all rows, checkpointing a database source so repeated reads stay consistent if it changes."""
    return checkpoint(source.read()) if isinstance(source, DatabaseTable) else source


def exclude_existing_keys(
    incoming_df: DataFrame, existing_df: DataFrame, key: str
) -> tuple[DataFrame, object]:
    """Return the incoming rows whose key is not in ``existing_df``, and the maximum incoming key.

    The anti join uses only existing keys within the incoming key range. Keys increase over time, so
    Parquet min/max statistics prune nearly all historical data.
    """
    incoming_df, bounds = checkpoint_with_metrics(
        incoming_df, low=F.min(key), high=F.max(key)
    )
    existing_keys = existing_df.select(key).where(
        col(key).between(lit(bounds["low"]), lit(bounds["high"]))
    )
    return incoming_df.join(existing_keys.distinct(), key, "anti"), bounds["high"]


def append_with_retry(
    target: LoadTable, append_batch: Callable[[int], Outcome]
) -> Outcome:
    """Call ``append_batch`` with the target's latest load ID, retrying on concurrent write conflicts."""
    for _ in range(MAX_CONFLICT_RETRIES):
        try:
            return append_batch(target.last_load())
        except LoadConflictError:
            log.info(
                "another run appended to %s first; starting from its result",
                target.name,
            )
    return append_batch(target.last_load())


def validate_watermark_column(schema: StructType, column: str) -> None:
    if column not in schema.names:
        raise SyncValidationError(
            "unknown_column", f"the source has no column {column!r}"
        )
    if not isinstance(schema[column].dataType, TimestampNTZType | TimestampType):
        raise SyncValidationError(
            "not_timestamp", f"the watermark column {column!r} is not a timestamp"
        )


def prepare_target(
    schema: StructType, target: LoadTable, add_columns: bool = False
) -> None:
    """Create the target with the source ``schema``, or validate that column names and types match."""
    target.create(schema)
    target_types = {
        field.name: field.dataType.simpleString() for field in target.read().schema
    }
    source_types = {field.name: field.dataType.simpleString() for field in schema}
    if mismatched := [
        name for name in target_types if source_types.get(name) != target_types[name]
    ]:
        raise SyncValidationError(
            "schema_mismatch",
            f"the source lacks these columns or changed their types: {mismatched}",
        )
    if new_fields := [field for field in schema if field.name not in target_types]:
        if not add_columns:
            raise SyncValidationError(
                "schema_mismatch",
                f"the source has new columns: {[field.name for field in new_fields]}",
            )
        target.spark.sql(
            f"ALTER TABLE {target.name} ADD COLUMNS ({StructType(new_fields).toNullable().toDDL()})"
        )
