"""Compare query results against their SQL definitions, executed in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tarnflow.definitions import get_sql_definition


def run_sql(data_dir: Path, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(data_dir: Path, name: str) -> pa.Table:
    return run_sql(data_dir, get_sql_definition(name))


def assert_same_rows(result: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual = result.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name for field in actual.schema if "double" not in str(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in sort_columns])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        actual_values, expected_values = (
            _flatten_values(table[name]) for table in (actual, expected)
        )
        mismatches = [
            pair
            for pair in zip(actual_values, expected_values, strict=True)
            if not _values_match(*pair)
        ]
        assert (
            not mismatches
        ), f"{len(mismatches)} values of {name} differ, such as {mismatches[:3]}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _flatten_values(column: pa.ChunkedArray) -> list:
    return (
        column.combine_chunks().flatten() if pa.types.is_list(column.type) else column
    ).to_pylist()
