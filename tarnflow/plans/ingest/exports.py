"""Load text exports of the source with strict type validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, trim, when

from tarnflow.events import EVENT_COLUMNS, JSON_FIELDS
from tarnflow.functions.documents import is_object
from tarnflow.session import checkpoint, run_concurrently
from tarnflow.sources.lake import Table

# Spark's casts are more lenient than these patterns, accepting inputs such as time zones, bare dates and tabs.
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"


def validate_export(export_df: DataFrame) -> DataFrame:
    """Add ``typed_id``, ``typed_ts`` and a ``status`` holding the row's first validation error, or ``loaded``."""
    typed_df = export_df.withColumns(
        {
            "typed_id": _strict_cast("id", _INTEGER_PATTERN, "bigint"),
            "typed_ts": _strict_cast("ts", _TIMESTAMP_PATTERN, "timestamp_ntz"),
        }
    )
    status = when(isnotnull("id") & isnull("typed_id"), "bad_id")
    status = status.when(isnotnull("ts") & isnull("typed_ts"), "bad_ts")
    for document in JSON_FIELDS:
        status = status.when(isnotnull(document) & ~is_object(document), "bad_json")
    return typed_df.withColumn("status", status.otherwise("loaded"))


def load_export(export_df: DataFrame, events: Table, quarantine: Table) -> DataFrame:
    """Write valid rows as typed events, quarantine invalid rows unchanged, and return each row's status.

    Both tables are overwritten, so the load is idempotent.
    """
    validated_df = checkpoint(validate_export(export_df))
    typed_df = validated_df.withColumns({"id": col("typed_id"), "ts": col("typed_ts")})
    outputs_by_table = {
        events: typed_df.where("status = 'loaded'").select(*EVENT_COLUMNS),
        quarantine: validated_df.where("status != 'loaded'").select(
            *export_df.columns, "status"
        ),
    }
    run_concurrently(
        events.spark,
        lambda table: table.replace(outputs_by_table[table]),
        outputs_by_table,
    )
    return typed_df.select("row_id", "file_name", "status", "id", "ts")


def _strict_cast(column: str, pattern: str, data_type: str) -> Column:
    trimmed = trim(column)
    return when(trimmed.rlike(rf"\A{pattern}\z"), trimmed).try_cast(data_type)
