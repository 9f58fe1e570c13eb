"""CLI option definitions and source table resolution."""

import json
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from tarnflow.plans.ingest.compaction import TARGET_FILE_BYTES
from tarnflow.plans.ingest.sync import Source, SyncValidationError
from tarnflow.sources.database import DatabaseTable
from tarnflow.sources.files import find_table

OPTIONS = {
    "source": {
        "required": True,
        "help": "a folder of NAME.parquet tables, or a .json file of JDBC options such as url, user and password",
    },
    "schema": {
        "default": "public",
        "help": "the source table's namespace in its database (default: %(default)s)",
    },
    "table": {"required": True, "help": "the table to read from the source"},
    "column": {
        "default": "ts",
        "help": "the timestamp column that marks progress (default: %(default)s)",
    },
    "add_columns": {
        "action": "store_true",
        "help": "give bronze the source's new columns instead of refusing them",
    },
    "hours": {
        "type": float,
        "default": 72,
        "help": "how far to look back (default: %(default)s)",
    },
    "file_mb": {
        "type": float,
        "default": TARGET_FILE_BYTES / 2**20,
        "help": "the wanted file size (default: %(default)s)",
    },
    "configs": {"required": True, "help": "path of the Parquet table of sync settings"},
    "incremental": {
        "action": "store_true",
        "help": "take in only what is new, instead of rebuilding",
    },
    "run_date": {
        "type": date.fromisoformat,
        "help": "the day that recency counts to (default: today)",
    },
    "run_dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "required": True,
        "help": "the past days to rebuild",
    },
    "batch_files": {
        "type": int,
        "help": "the most files in one micro-batch (default: as many as make 256 GiB)",
    },
    "every": {
        "help": "keep running, and look for new files at this interval, such as '1 minute'"
    },
    "name": {
        "required": True,
        "help": "what to compute; a wrong name lists the right ones",
    },
    "path": {
        "help": "also publish the export at this fixed path, in place of the one before"
    },
    "output": {
        "help": "a new folder to write the result to as Parquet (default: show its first rows)"
    },
}


def find_source(
    spark: SparkSession, source: str, schema: str, table: str
) -> Source | None:
    """Return the named table from a data directory or database, or None if it does not exist.

    Credentials are read from the caller's JSON file to keep them off the command line.
    """
    if not source.endswith(".json"):
        return find_table(spark, source, table)
    db_table = DatabaseTable(
        spark, json.loads(Path(source).read_text(encoding="utf-8")), schema, table
    )
    return db_table if db_table.exists() else None


def open_source(spark: SparkSession, source: str, schema: str, table: str) -> Source:
    source_table = find_source(spark, source, schema, table)
    if source_table is None:
        raise SyncValidationError(
            "unknown_table", f"there is no source table {table!r}"
        )
    return source_table
