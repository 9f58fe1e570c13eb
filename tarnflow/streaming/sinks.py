"""Exactly-once streaming sinks for lake tables.

Micro-batch N is committed as load N + 1 of its table. Spark replays the last batch after a restart,
and the catalog rejects the load if it has already been committed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tarnflow.functions.literals import quote_name
from tarnflow.operators.joins import LookupTable
from tarnflow.session import apply_defaults
from tarnflow.sources.lake import (
    LOAD,
    PART,
    Lake,
    LoadConflictError,
    LoadTable,
    RangedTable,
    Table,
)

# State keys never expire, so use RocksDB to let state grow beyond executor memory.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
LOADS_BEFORE_COMPACTION = 32


class StreamTable(LoadTable):
    """A table written by a single stream, with one load per micro-batch."""

    def create(self, schema: StructType, **properties: object) -> None:
        super().create(schema, writer="stream", **properties)
        if self.properties().get("writer") != "stream":
            raise ValueError(
                f"{self.name} was written by another job; a stream needs a table of its own"
            )

    def append_once(self, rows: DataFrame, load_id: int) -> int:
        """Append a micro-batch idempotently and return its row count, or 0 if it was already committed.

        A replayed batch is still evaluated, because that is what commits the stream's state.
        """
        try:
            return self.append(rows, load_id)
        except LoadConflictError:
            return 0


class KeyedTable:
    """A merge-on-read view that selects the latest row per key from a changelog table.

    An upsert only appends the changed rows, which suits frequent small batches. The changelog is
    compacted whenever it reaches ``LOADS_BEFORE_COMPACTION`` loads.
    """

    def __init__(self, lake: Lake, name: str, keys: Sequence[str]):
        self._view = Table(lake, name)
        self._keys = keys
        self.changes = StreamTable(lake, f"{name}_changes")
        self.name, self.home = self._view.name, self._view.home

    def create(self, schema: StructType) -> None:
        self.changes.create(schema)
        columns, keys = (
            ", ".join(map(quote_name, names))
            for names in (schema.fieldNames(), self._keys)
        )
        self._view.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.name} AS SELECT {columns} FROM ("
            f"SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {LOAD} DESC) AS age "
            f"FROM {self.changes.name}) WHERE age = 1"
        )

    def read(self) -> DataFrame:
        return (
            self._view.read() if len(self.changes.loads()) > 1 else self.changes.read()
        )

    def upsert(self, rows: DataFrame, load_id: int) -> None:
        """Upsert a micro-batch with at most one row per key. ``rows`` may be derived from this table."""
        self.changes.append_once(rows, load_id)
        load_ids = self.changes.loads()
        if len(load_ids) >= LOADS_BEFORE_COMPACTION:
            self.changes.replace(self.read(), load_ids[-1], **self.changes.properties())


class CorrectedTable:
    """A merge-on-read view of events that excludes rows superseded by a correction in a later load.

    A batch of corrections only appends its own rows. Every ``LOADS_BEFORE_COMPACTION`` batches,
    compaction removes the superseded rows by rewriting the partitions that contain them.
    """

    def __init__(self, lake: Lake, name: str):
        self._view = Table(lake, name)
        self.changes = RangedTable(lake, f"{name}_changes")
        self.name, self.home = self._view.name, self._view.home

    def create(self, events: DataFrame) -> None:
        """Initialize the table from ``events`` if it does not exist, and define the view."""
        if not self.changes.exists():
            self.changes.replace(
                events.selectExpr("*", "bigint(NULL) AS correction_id"), 1
            )
        self._define_view()

    def read(self) -> DataFrame:
        return self._view.read()

    def in_force(self) -> DataFrame:
        """Return each corrected ``id`` with its latest correction ID as ``in_force``."""
        return (
            self.changes.read(after=1)
            .groupBy("id")
            .max("correction_id")
            .toDF("id", "in_force")
        )

    def upsert(self, corrections: DataFrame) -> None:
        """Atomically replace all rows of each corrected ``id`` with its correction."""
        load_id = self.changes.last_load() + 1
        if (
            self.changes.append(corrections, load_id)
            and load_id % LOADS_BEFORE_COMPACTION == 0
        ):
            self._sweep(load_id)

    def _sweep(self, last_load_id: int) -> None:
        latest = LookupTable(self._view.spark.sql(self._unswept()), "id")
        is_stale = F.expr(f"({LOAD} < latest) IS TRUE")
        stale_rows = latest.join(
            self.changes.read_with_loads().select("id", LOAD, PART)
        ).where(is_stale)
        partitions = stale_rows.select(LOAD, PART).distinct().collect()
        self.changes.rewrite(
            partitions,
            lambda df: latest.join(df, "left").where(~is_stale).drop("latest"),
        )
        self.changes.set_properties(swept_load=last_load_id)
        self._define_view()

    def _unswept(self) -> str:
        """Return SQL selecting each ``id`` corrected since the last compaction and its ``latest`` load."""
        compacted_load_id = int(self.changes.properties().get("swept_load", 1))
        return f"SELECT id, max({LOAD}) AS latest FROM {self.changes.name} WHERE {LOAD} > {compacted_load_id} GROUP BY id"

    def _define_view(self) -> None:
        self._view.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS SELECT * EXCEPT ({LOAD}, {PART}) FROM {self.changes.name} stored "
            f"ANTI JOIN ({self._unswept()}) corrected ON stored.id = corrected.id AND {LOAD} < latest"
        )


def run_stream(
    stream: DataFrame,
    target: Table | KeyedTable | CorrectedTable,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its load ID.

    The query stops once all available files are processed. If ``every`` is a trigger interval such as
    ``"1 minute"``, it keeps polling for new files instead. The checkpoint is stored in the ``target``
    table's directory, so the next call resumes from it.
    """
    apply_defaults(stream.sparkSession, STREAM_DEFAULTS)
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1))
        .option("checkpointLocation", f"{target.home}/checkpoint")
    )
    query = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(stream: DataFrame, target: StreamTable, every: str | None) -> int:
    """Append the stream to ``target`` and return the number of rows written by this call."""
    target.create(stream.schema)
    rows_written = 0

    def append_batch(batch_df: DataFrame, load_id: int) -> None:
        nonlocal rows_written
        rows_written += target.append_once(batch_df, load_id)

    run_stream(stream, target, append_batch, every)
    return rows_written


def upsert_stream(aggregate: DataFrame, target: KeyedTable, every: str | None) -> None:
    """Upsert the updates of a streaming aggregation into ``target``."""
    target.create(aggregate.schema)
    run_stream(aggregate, target, target.upsert, every)
