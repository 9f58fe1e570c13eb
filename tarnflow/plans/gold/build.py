"""Build the gold table: one typed row per bronze row."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tarnflow.events import CORE_TYPES, JSON_FIELDS
from tarnflow.operators.columns import cast_columns, flatten_json_columns
from tarnflow.sources.lake import LoadTable

log = logging.getLogger(__name__)

DOCUMENT_COLUMNS = {
    document: [f"{document}_{key}" for key in keys]
    for document, keys in JSON_FIELDS.items()
}
GOLD_COLUMNS = (
    *CORE_TYPES,
    *(column for columns in DOCUMENT_COLUMNS.values() for column in columns),
)


def flatten_events(
    bronze: DataFrame, columns: Sequence[str] = GOLD_COLUMNS
) -> DataFrame:
    """Flatten a batch or streaming bronze DataFrame into the requested gold columns.

    Only the documents and keys needed for ``columns`` are read. Malformed JSON yields nulls; an invalid id or
    timestamp raises an error.
    """
    selected_fields = {
        document: {
            key: data_type
            for key, data_type in field_types.items()
            if f"{document}_{key}" in columns
        }
        for document, field_types in JSON_FIELDS.items()
    }
    typed_df = cast_columns(
        bronze,
        {name: data_type for name, data_type in CORE_TYPES.items() if name in columns},
    )
    return flatten_json_columns(
        typed_df,
        {
            document: field_types
            for document, field_types in selected_fields.items()
            if field_types
        },
    ).select(*columns)


def rebuild_gold(bronze: LoadTable, gold: LoadTable) -> None:
    """Rebuild gold from all of bronze. Each gold load takes the number of the last bronze load it includes."""
    backlog = bronze.backlog(gold)
    gold.replace(
        flatten_events(bronze.read(until=backlog.until)),
        backlog.until,
        **backlog.bookmark,
    )
    log.info("rebuilt %s from %s", gold.name, bronze.name)


def extend_gold(bronze: LoadTable, gold: LoadTable) -> None:
    """Flatten and append only the bronze loads that are not yet in gold.

    Falls back to a full rebuild if bronze rows were restated since gold was built, as an append cannot update them.
    """
    backlog = bronze.backlog(gold)
    if backlog.needs_rebuild:
        rebuild_gold(bronze, gold)
        return
    row_count = gold.append(
        flatten_events(bronze.read(gold.last_load(), backlog.until)), backlog.until
    )
    log.info("appended %d rows to %s", row_count, gold.name)
