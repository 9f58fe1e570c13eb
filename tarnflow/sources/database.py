"""Read-only, parallel access to a relational database table over JDBC."""

from collections.abc import Mapping
from datetime import datetime
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType, StructType, TimestampNTZType, TimestampType

from tarnflow.functions.literals import quote_name

_READ_OPTIONS = {
    "numPartitions": "8",
    "fetchsize": "10000",
    "preferTimestampNTZ": "true",
    "readOnly": "true",
}
# SQLSTATE class for statements that reference an unknown or inaccessible object.
_UNKNOWN_OBJECT_SQLSTATE_CLASS = "42"
_TIMESTAMP_TYPES = (TimestampNTZType, TimestampType)
_SPLIT_COLUMN = '"tarnflow_split"'


class DatabaseTable:
    """A JDBC source table.

    ``connection_options`` holds Spark's JDBC options, such as ``url``, ``user`` and ``password``. Reads
    are split into ``numPartitions`` ranges of the integer ``partitionColumn``, which defaults to the
    first integer column. Without one, reads are partitioned on the watermark column, or else on the
    first timestamp column. If none of these is available, the table is read over a single connection.
    """

    def __init__(
        self,
        spark: SparkSession,
        connection_options: Mapping[str, object],
        namespace: str,
        table: str,
    ):
        self._spark = spark
        self._options = {**_READ_OPTIONS, **connection_options}
        self._split_column = self._options.pop("partitionColumn", None)
        self._name = f"{_quote_identifier(namespace)}.{_quote_identifier(table)}"

    @cached_property
    def schema(self) -> StructType:
        return self._query(f"SELECT * FROM {self._name}").schema

    def exists(self) -> bool:
        """Return whether the table exists. Connection errors are propagated."""
        try:
            return bool(self.schema)
        except Py4JJavaError as error:
            cause = error.java_exception
            while cause is not None and "getSQLState" not in dir(cause):
                cause = cause.getCause()
            if cause is not None and str(cause.getSQLState()).startswith(
                _UNKNOWN_OBJECT_SQLSTATE_CLASS
            ):
                return False
            raise

    def read(self) -> DataFrame:
        """Read the full table."""
        return self._read_where("1 = 1")

    def read_after(self, column: str, lower_bound: str | int | None) -> DataFrame:
        """Read rows where ``column`` exceeds ``lower_bound``, pushing the filter down to the database.

        Connections do not share a snapshot, so all of them use the column's current maximum as an upper
        bound. Otherwise a later connection could advance the watermark past rows an earlier one missed.
        """
        quoted_column = _quote_identifier(column)
        condition = (
            f"{quoted_column} IS NOT NULL"
            if lower_bound is None
            else f"{quoted_column} > {_sql_literal(lower_bound)}"
        )
        _, upper_bound = self._extremes(column, condition)
        condition = (
            "1 = 0"
            if upper_bound is None
            else f"{condition} AND {quoted_column} <= {_sql_literal(upper_bound)}"
        )
        return self._read_where(condition, column)

    def _read_where(
        self, condition: str, watermark_column: str | None = None
    ) -> DataFrame:
        # Fetch TIMESTAMP_NTZ columns as strings so the JVM time zone cannot shift them.
        select_exprs = [
            (
                f"{_cast_to_varchar(_quote_identifier(field.name))} AS {_quote_identifier(field.name)}"
                if isinstance(field.dataType, TimestampNTZType)
                else _quote_identifier(field.name)
            )
            for field in self.schema
        ]
        split_column = (
            self._split_column
            or self._first(IntegralType)
            or watermark_column
            or self._first(_TIMESTAMP_TYPES)
        )
        low, high = (
            self._extremes(split_column, condition) if split_column else (None, None)
        )
        if low is not None:
            select_exprs.append(f"{_quote_identifier(split_column)} AS {_SPLIT_COLUMN}")
        subquery = f"(SELECT {', '.join(select_exprs)} FROM {self._name} WHERE {condition}) selected"
        options = {key: str(value) for key, value in self._options.items()}
        df = self._spark.read.jdbc(
            options["url"],
            subquery,
            predicates=self._ranges(low, high),
            properties=options,
        )
        return df.select(
            *[col(quote_name(field.name)).cast(field.dataType) for field in self.schema]
        )

    def _first(self, data_types: type | tuple[type, ...]) -> str | None:
        return next(
            (
                field.name
                for field in self.schema
                if isinstance(field.dataType, data_types)
            ),
            None,
        )

    def _ranges(self, low: int | str | None, high: int | str | None) -> list[str]:
        """Build partition predicates that split ``low`` to ``high`` into equal-width ranges.

        The bounds come from the filtered rows; table-wide bounds would put an incremental batch in one partition.
        """
        num_partitions = int(self._options["numPartitions"])
        if low is None or num_partitions == 1:
            return ["1 = 1"]
        if isinstance(low, str):
            low, high = (
                datetime.fromisoformat(bound[: len("2000-01-01 00:00:00")])
                for bound in (low, high)
            )
        boundaries = [
            low + (high - low) * index // num_partitions
            for index in range(1, num_partitions)
        ]
        upper_predicates = [
            f"{_SPLIT_COLUMN} <= {_sql_literal(bound if isinstance(bound, int) else str(bound))}"
            for bound in boundaries
        ]
        range_predicates = [
            f"NOT ({lower}) AND {upper}"
            for lower, upper in zip(upper_predicates, upper_predicates[1:])
        ]
        return [
            f"({upper_predicates[0]} OR {_SPLIT_COLUMN} IS NULL)",
            *range_predicates,
            f"NOT ({upper_predicates[-1]})",
        ]

    def _extremes(self, column: str, condition: str) -> tuple:
        """Query the database for the column's min and max. Non-integer values are returned as strings."""
        min_expr, max_expr = (
            f"{aggregate}({_quote_identifier(column)})" for aggregate in ("MIN", "MAX")
        )
        if not isinstance(self.schema[column].dataType, IntegralType):
            min_expr = _cast_to_varchar(min_expr)
            max_expr = _cast_to_varchar(max_expr)
        return tuple(
            self._query(
                f"SELECT {min_expr} AS low, {max_expr} AS high FROM {self._name} WHERE {condition}"
            ).first()
        )

    def _query(self, statement: str, **options: object) -> DataFrame:
        options = {**self._options, **options, "dbtable": f"({statement}) selected"}
        return self._spark.read.format("jdbc").options(**options).load()


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _sql_literal(value: str | int) -> str:
    return (
        str(value) if isinstance(value, int) else "'" + value.replace("'", "''") + "'"
    )


def _cast_to_varchar(expression: str) -> str:
    return f"CAST({expression} AS VARCHAR(64))"
