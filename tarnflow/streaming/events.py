"""Event-level streaming jobs: sync, flatten, deduplicate and apply corrections."""

import logging

from pyspark.sql import DataFrame

from tarnflow.operators.versions import deduplicate_rows
from tarnflow.plans.gold.build import flatten_events
from tarnflow.plans.ingest.repair import get_latest_corrections
from tarnflow.plans.ingest.sync import compute_watermark, read_rows_after
from tarnflow.streaming.sinks import (
    CorrectedTable,
    StreamTable,
    append_stream,
    run_stream,
)

log = logging.getLogger(__name__)


def sync_stream(
    source: DataFrame, bronze: DataFrame, target: StreamTable, every: str | None = None
) -> int:
    """Append incoming rows newer than the bronze high-water mark and return the row count.

    The high-water mark is computed when the target is created and stored as a table property. If it
    advanced between batches, older rows arriving after a file of newer rows would be skipped.
    """
    if not target.exists():
        target.create(source.schema, start_mark=compute_watermark(bronze))
    row_count = append_stream(
        read_rows_after(source, "ts", target.properties()["start_mark"]), target, every
    )
    log.info("appended %d rows to %s", row_count, target.name)
    return row_count


def flatten_stream(
    bronze: DataFrame, gold: StreamTable, every: str | None = None
) -> int:
    """Flatten incoming bronze rows and append them to gold. Malformed JSON yields nulls without failing the stream."""
    return append_stream(flatten_events(bronze), gold, every)


def deduplicate_stream(
    bronze: DataFrame, target: StreamTable, every: str | None = None
) -> int:
    """Append deduplicated rows. No watermark is used, so duplicates are dropped however late they arrive."""
    return append_stream(deduplicate_rows(bronze), target, every)


def apply_corrections_stream(
    corrections: DataFrame,
    bronze: DataFrame,
    target: CorrectedTable,
    every: str | None = None,
) -> None:
    """Upsert incoming corrections into ``target``, which is initialized as a copy of ``bronze``.

    Each row stores its latest applied ``correction_id``, and corrections that are not newer are ignored.
    This makes replaying a batch after a restart idempotent.
    """
    target.create(bronze)

    def upsert_batch(batch_df: DataFrame, _load_id: int) -> None:
        candidates_df = get_latest_corrections(batch_df).join(
            target.in_force(), "id", "left"
        )
        target.upsert(
            candidates_df.where("in_force IS NULL OR correction_id > in_force").drop(
                "in_force"
            )
        )

    run_stream(corrections, target, upsert_batch, every)
