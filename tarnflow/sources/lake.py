"""Lake tables: external Parquet tables in Spark's catalog.

Parquet has no transactions, so every write has two steps: stage the data in a new directory, then
commit it by pointing the table or partition at that directory in the catalog. A job that fails between
the two leaves the table unchanged. Files are never overwritten or deleted.

Appends may run concurrently. A job that replaces or rewrites rows must be the table's only writer.
"""

import re
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from posixpath import dirname
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tarnflow.functions.literals import quote_name, quote_string_literal
from tarnflow.session import (
    apply_defaults,
    run_concurrently,
    hadoop_path,
    get_shared_dir,
    unique_name,
)

LOAD, PART = "lake_load", "lake_part"
# Tables that receive corrections split each load into parts of PART_ROWS rows, capped at MAX_PARTS parts.
PART_ROWS = 2**20
MAX_PARTS = 4096
_PROPERTY_PREFIX = "tarnflow."
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class LoadConflictError(RuntimeError):
    """Raised when another run has already committed a load with the same ID."""


@dataclass(frozen=True)
class Lake:
    """A data lake with files stored under ``root`` and catalog namespaces prefixed with ``prefix``."""

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty scratch lake in the session's shared directory."""
        name = f"scratch_{unique_name()}"
        return cls(spark, f"{get_shared_dir(spark)}/{name}", f"{name}_")


def encode_catalog_name(text: str) -> str:
    """Encode ``text`` as a catalog identifier, escaping unsupported characters as hex code points."""
    return re.sub(r"[^a-z0-9_]", lambda match: f"_{ord(match[0]):x}_", text) or "_"


class Table:
    """A table named ``namespace.table`` that is fully replaced on each write."""

    partition_column: str | None = None

    def __init__(self, lake: Lake, name: str):
        if not re.fullmatch(r"\w+\.\w+", lake.prefix + name, re.ASCII):
            raise ValueError(
                f"not a table name of the form namespace.table: {lake.prefix + name!r}"
            )
        namespace, table = name.split(".")
        self.spark = lake.spark
        self._namespace = quote_name(lake.prefix + namespace)
        self._namespace_folder = f"{lake.root.rstrip('/')}/{lake.prefix}{namespace}"
        self.home = f"{self._namespace_folder}/{table}"
        self.name, self._draft, self._retired = (
            f"{self._namespace}.{quote_name(table + suffix)}"
            for suffix in ("", "__draft", "__retired")
        )

    def exists(self) -> bool:
        catalog = self.spark.catalog
        if catalog.tableExists(self.name):
            return True
        if catalog.tableExists(self._retired) and catalog.tableExists(self._draft):
            # A table swap was interrupted between its two renames. The staging table is complete, so promote it.
            self._promote_draft()
            return True
        return False

    def create(self, schema: StructType, **properties: object) -> None:
        """Create the namespace and an empty table if they do not exist."""
        if not self.exists():
            self._define(self.name, schema, self._empty_folder(), properties)

    def read(self) -> DataFrame:
        if not self.exists():
            raise LookupError(
                f"table {self.name} does not exist; run the job that builds it first"
            )
        return self.spark.table(self.name)

    def replace(self, rows: DataFrame, **properties: object) -> None:
        """Replace the table's data and properties together. ``rows`` may be derived from this table."""
        self._publish(rows.schema, self._stage(rows), {}, properties)

    def properties(self) -> dict[str, str]:
        """What jobs have noted on the table; nothing if it does not exist."""
        property_rows = (
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
            if self.exists()
            else []
        )
        return {
            key.removeprefix(_PROPERTY_PREFIX): value
            for key, value in property_rows
            if key.startswith(_PROPERTY_PREFIX)
        }

    def set_properties(self, **properties: object) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} SET {_properties_clause(properties)}")

    def folder(self) -> str:
        """Return the table's current storage location."""
        details = self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        return next(
            row.data_type for row in reversed(details) if row.col_name == "Location"
        )

    def files_on_disk(self) -> DataFrame:
        """Return the ``path`` and ``length`` of all the table's data files, including unreferenced ones."""
        reader = self.spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        return reader.load(self.home).select("path", "length")

    def unused_folders(self) -> list[str]:
        """List directories orphaned by replacements or failed runs. Safe to delete once no job is using the table."""
        all_dirs, active_dirs = (
            {dirname(path) for path in df.inputFiles()}
            for df in (self.files_on_disk(), self.read())
        )
        return sorted(all_dirs - active_dirs)

    def _new_folder(self) -> str:
        return f"{self.home}/{unique_name()}"

    def _empty_folder(self) -> str:
        """Create the placeholder location for a table that is empty or stores its data in partition directories."""
        return self._made(f"{self.home}/rows")

    def _made(self, location: str) -> str:
        fs, path = hadoop_path(self.spark, location)
        fs.mkdirs(path)
        return location

    def _stage(self, rows: DataFrame) -> str:
        staging_dir = self._new_folder()
        rows.write.parquet(staging_dir)
        return staging_dir

    def _create_namespace(self) -> None:
        if not self.spark.catalog.databaseExists(self._namespace):
            location = quote_string_literal(self._namespace_folder)
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self._namespace} LOCATION {location}"
            )

    def _define(
        self,
        name: str,
        schema: StructType,
        location: str,
        properties: Mapping[str, object],
    ) -> None:
        self._create_namespace()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}) USING parquet {self._layout()} "
            f"LOCATION {quote_string_literal(location)} {_properties_clause(properties)}"
        )

    def _layout(self) -> str:
        return (
            f"PARTITIONED BY ({quote_name(self.partition_column)})"
            if self.partition_column
            else ""
        )

    def _publish(
        self,
        schema: StructType,
        location: str,
        partition_locations: Mapping[object, str],
        properties: Mapping[str, object],
    ) -> None:
        """Register staged files as a staging table and rename it into place. Dropped tables keep their files."""
        table_exists = self.exists()
        if not table_exists and not partition_locations:
            self._define(self.name, schema, location, properties)
            return
        for stale_table in filter(
            self.spark.catalog.tableExists, (self._retired, self._draft)
        ):
            self.spark.sql(f"DROP TABLE {stale_table}")
        self._define(self._draft, schema, location, properties)
        self._add_partitions(self._draft, partition_locations)
        if table_exists:
            self.spark.sql(f"ALTER TABLE {self.name} RENAME TO {self._retired}")
        self._promote_draft()
        if table_exists:
            self.spark.sql(f"DROP TABLE {self._retired}")

    def _promote_draft(self) -> None:
        """Rename the staging table into place, unless a concurrent reader already did so during recovery."""
        try:
            self.spark.sql(f"ALTER TABLE {self._draft} RENAME TO {self.name}")
        except AnalysisException:
            if self.spark.catalog.tableExists(self._draft):
                raise

    def _add_partitions(self, name: str, locations: Mapping[object, str]) -> None:
        clauses = [
            f"{self._partition(value)} LOCATION {quote_string_literal(location)}"
            for value, location in locations.items()
        ]
        if clauses:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(clauses)}")

    def _partition(self, value: object) -> str:
        return f"PARTITION ({quote_name(self.partition_column)} = {quote_string_literal(value)})"


class PartitionedTable(Table):
    """A table partitioned by a date or numeric column, whose partitions can be replaced individually."""

    def __init__(self, lake: Lake, name: str, partition_column: str):
        super().__init__(lake, name)
        self.partition_column = partition_column

    def partitions(self) -> list[str | None]:
        """Return the partition values as strings, with None for the null partition."""
        partition_rows = (
            self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            if self.exists()
            else []
        )
        values = dict.fromkeys(
            row.partition.partition("/")[0].partition("=")[2] for row in partition_rows
        )
        return [None if value == _NULL_PARTITION else value for value in values]

    def replace(self, rows: DataFrame, **properties: object) -> None:
        self._publish(
            rows.schema, self._empty_folder(), self.stage_partitions(rows), properties
        )

    def replace_partitions(self, rows: DataFrame, values: Iterable[object]) -> None:
        """Replace the partitions in ``values`` with ``rows``, dropping any that receive no rows."""
        self.create(rows.schema)
        locations = self.stage_partitions(rows)
        existing = set(self.partitions())
        self._add_partitions(
            self.name,
            {value: locations[value] for value in locations.keys() - existing},
        )
        run_concurrently(
            self.spark,
            lambda value: self._move_partition(value, locations[value]),
            existing & locations.keys(),
        )
        for empty_partition in existing.intersection(
            None if value is None else str(value) for value in values
        ) - set(locations):
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP {self._partition(empty_partition)}"
            )

    def stage_partitions(
        self, rows: DataFrame, column: str | None = None
    ) -> dict[str | None, str]:
        """Stage ``rows`` partitioned by ``column`` and return the partition locations. The table is unchanged."""
        column, staging_dir, observation = (
            column or self.partition_column,
            self._new_folder(),
            Observation(),
        )
        values = collect_set(coalesce(col(column).cast("string"), lit(_NULL_PARTITION)))
        rows.observe(
            observation, concat_ws(",", values).alias("values")
        ).write.partitionBy(column).parquet(staging_dir)
        staged_values = filter(None, observation.get["values"].split(","))
        return {
            (
                None if value == _NULL_PARTITION else value
            ): f"{staging_dir}/{column}={value}"
            for value in staged_values
        }

    def _move_partition(self, value: object, location: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} {self._partition(value)} SET LOCATION {quote_string_literal(location)}"
        )


@dataclass(frozen=True)
class PendingLoads:
    """Source loads that a downstream table has not processed, with IDs in the range (``after``, ``until``]."""

    source: "LoadTable"
    edition: str
    after: int
    until: int

    @property
    def is_empty(self) -> bool:
        return 0 < self.after == self.until

    @property
    def needs_rebuild(self) -> bool:
        """Whether the downstream table is missing or was built from rows that have since been rewritten."""
        return self.after == 0

    @property
    def bookmark(self) -> dict[str, object]:
        """The properties to set on the downstream table once these loads are processed."""
        return {"source_edition": self.edition, "source_load": self.until}

    def read(self) -> DataFrame:
        return self.source.read(self.after, self.until)


class LoadTable(PartitionedTable):
    """A table appended to in numbered loads. Each load has one or more partitions (parts), numbered from 0.

    The catalog rejects duplicate partitions, which provides optimistic concurrency control: if two
    runs append the same load ID, exactly one succeeds.
    """

    def __init__(self, lake: Lake, name: str):
        super().__init__(lake, name, LOAD)

    def create(self, schema: StructType, **properties: object) -> None:
        super().create(_with_load_column(schema), edition=unique_name(), **properties)

    def loads(self) -> list[int]:
        return sorted(map(int, self.partitions()))

    def last_load(self) -> int:
        """Return the latest load ID, or 0 if there are no loads."""
        return max(self.loads(), default=0)

    def read(self, after: int = 0, until: int | None = None) -> DataFrame:
        """Read the loads with IDs in the range (``after``, ``until``]."""
        return self.read_with_loads(after, until).drop(LOAD, PART)

    def read_with_loads(self, after: int = 0, until: int | None = None) -> DataFrame:
        df = super().read()
        if after:
            df = df.where(col(LOAD) > after)
        return df if until is None else df.where(col(LOAD) <= until)

    def append(self, rows: DataFrame, load_id: int) -> int:
        """Atomically append ``rows`` as load ``load_id`` and return the row count. Empty input creates no load."""
        observation = Observation()
        staging_dir = self._stage(rows.observe(observation, count("*").alias("rows")))
        row_count = observation.get["rows"]
        if row_count:
            self.attach(staging_dir, load_id)
        return row_count

    def attach(self, location: str, load_id: int) -> None:
        """Register an existing data directory as load ``load_id``."""
        # Spark would otherwise add a long list of partitions in several batches, which is not atomic.
        apply_defaults(
            self.spark, {"spark.sql.addPartitionInBatch.size": str(MAX_PARTS)}
        )
        try:
            self._add_partitions(self.name, self._parts(location, load_id))
        except AnalysisException as error:
            if load_id in self.loads():
                raise LoadConflictError(
                    f"{self.name} already has load {load_id}"
                ) from error
            raise

    def replace(
        self, rows: DataFrame, load_id: int | None = None, **properties: object
    ) -> None:
        """Replace all loads with a single load. ``load_id`` defaults to the next ID."""
        locations = self._parts(self._stage(rows), load_id or self.last_load() + 1)
        properties = {**properties, "edition": unique_name()}
        self._publish(
            _with_load_column(rows.schema), self._empty_folder(), locations, properties
        )

    def rewrite(
        self,
        parts: Collection[tuple[int, int]],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``transform`` to the given (load, part) partitions in one write. Commits are atomic per partition."""
        if not parts:
            return
        staging_dir = self._new_folder()
        transformed_df = transform(
            self.read_with_loads().where(_parts_predicate(parts))
        )
        transformed_df.write.partitionBy(LOAD, PART).parquet(staging_dir)
        locations = {
            (load_id, part): self._made(f"{staging_dir}/{LOAD}={load_id}/{PART}={part}")
            for load_id, part in parts
        }
        # Change the edition before and after: a mid-rewrite reader records the first and rebuilds on seeing the second.
        self.set_properties(edition=unique_name())
        run_concurrently(
            self.spark,
            lambda partition: self._move_partition(partition, locations[partition]),
            locations,
        )
        self.set_properties(edition=unique_name())

    def merge(
        self,
        parts: Collection[tuple[int, int]],
        repartition: Callable[[DataFrame], DataFrame],
        **properties: object,
    ) -> None:
        """Atomically compact the given parts into a new load, with one file per output partition of ``repartition``."""
        df = self.read_with_loads()
        staging_dir = self._new_folder()
        compacted_df = repartition(df.where(_parts_predicate(parts)).drop(LOAD, PART))
        compacted_df.withColumn(
            PART, spark_partition_id() % MAX_PARTS
        ).write.partitionBy(PART).parquet(staging_dir)
        unchanged_parts = (
            df.where(~_parts_predicate(parts))
            .groupBy(LOAD, PART)
            .agg(F.min("_metadata.file_path"))
            .collect()
        )
        locations = {
            (load_id, part): unquote(dirname(file_path))
            for load_id, part, file_path in unchanged_parts
        }
        locations |= self._parts(staging_dir, self.last_load() + 1)
        properties = {**self.properties(), **properties, "edition": unique_name()}
        self._publish(df.schema, self._empty_folder(), locations, properties)

    def edition(self) -> str:
        """Return a version token that is stable across appends and changes when rows are rewritten."""
        return self.properties().get("edition", "")

    def backlog(self, downstream: Table) -> PendingLoads:
        """Return the loads that ``downstream`` has not processed, based on its stored bookmark."""
        bookmark = downstream.properties()
        edition = self.edition()
        after = (
            int(bookmark["source_load"])
            if bookmark.get("source_edition") == edition
            else 0
        )
        return PendingLoads(self, edition, after, self.last_load())

    def _parts(self, location: str, load_id: int) -> dict[tuple[int, int], str]:
        """Map each (load, part) pair to its subdirectory, or to ``location`` itself if there are none."""
        fs, path = hadoop_path(self.spark, location)
        subdir_names = sorted(
            status.getPath().getName()
            for status in fs.listStatus(path)
            if status.isDirectory()
        )
        part_dirs = [
            f"{location}/{name}" for name in subdir_names if name.startswith(f"{PART}=")
        ]
        return {
            (load_id, part): part_dir
            for part, part_dir in enumerate(part_dirs or [location])
        }

    def _layout(self) -> str:
        return f"PARTITIONED BY ({LOAD}, {PART})"

    def _partition(self, value: tuple[int, int]) -> str:
        return f"PARTITION ({LOAD} = {value[0]:d}, {PART} = {value[1]:d})"


class RangedTable(LoadTable):
    """A table whose loads are split into chunks of consecutive rows to limit write amplification from corrections.

    IDs increase in insertion order, so each chunk approximates an ID range without requiring a shuffle.
    """

    def _stage(self, rows: DataFrame) -> str:
        staging_dir = self._new_folder()
        chunk_id = expr(f"monotonically_increasing_id() div {PART_ROWS}")
        rows.withColumn(
            PART, pmod(xxhash64(chunk_id), lit(MAX_PARTS))
        ).write.partitionBy(PART).parquet(staging_dir)
        return staging_dir


class BucketedTable(LoadTable):
    """A table whose loads are bucketed by ``column``, so joins on that key do not shuffle them.

    The bucket count is the ``spark.sql.shuffle.partitions`` value of the session that first writes the table.
    """

    def __init__(self, lake: Lake, name: str, column: str):
        super().__init__(lake, name)
        self.column = column

    def _buckets(self) -> int:
        return int(
            self.properties().get("buckets")
            or self.spark.conf.get("spark.sql.shuffle.partitions")
        )

    def _define(
        self,
        name: str,
        schema: StructType,
        location: str,
        properties: Mapping[str, object],
    ) -> None:
        super()._define(
            name, schema, location, {**properties, "buckets": self._buckets()}
        )

    def _layout(self) -> str:
        return f"{super()._layout()} CLUSTERED BY ({quote_name(self.column)}) INTO {self._buckets()} BUCKETS"

    def _stage(self, rows: DataFrame) -> str:
        """Stage bucketed files through a temporary external table.

        Spark only supports bucketed writes to tables. Dropping the external table leaves its files in place.
        """
        self._create_namespace()
        staging_dir = self._new_folder()
        temp_table = f"{self._namespace}.staged_{unique_name()}"
        num_buckets = self._buckets()
        writer = rows.repartition(num_buckets, self.column).write.bucketBy(
            num_buckets, self.column
        )
        writer.saveAsTable(temp_table, "parquet", path=staging_dir)
        self.spark.sql(f"DROP TABLE {temp_table}")
        return staging_dir


def _parts_predicate(parts: Collection[tuple[int, int]]) -> Column:
    return (col(LOAD) * MAX_PARTS + col(PART)).isin(
        [load_id * MAX_PARTS + part for load_id, part in parts]
    )


def _with_load_column(schema: StructType) -> StructType:
    data_fields = [field for field in schema if field.name not in (LOAD, PART)]
    return StructType(
        [*data_fields, StructField(LOAD, LongType()), StructField(PART, LongType())]
    )


def _properties_clause(properties: Mapping[str, object]) -> str:
    pairs = [
        f"{quote_string_literal(_PROPERTY_PREFIX + key)} = {quote_string_literal(value)}"
        for key, value in properties.items()
    ]
    return f"TBLPROPERTIES ({', '.join(pairs)})" if pairs else ""
