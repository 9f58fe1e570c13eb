"""Row-wise column transformations. None of them triggers a shuffle."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    raise_error,
    when,
)

from tarnflow.functions.documents import extract_json_fields
from tarnflow.functions.literals import quote_name, quote_string_literal
from tarnflow.functions.numbers import parse_number


def cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns, raising an error on invalid values regardless of ANSI mode."""
    current_types = dict(df.dtypes)
    casts = {}
    for name, target_type in target_types.items():
        if current_types[name] != target_type:
            value = col(name)
            cast_error = raise_error(
                concat(
                    lit(f"{name} is not a valid {target_type}: "), value.cast("string")
                )
            )
            casts[name] = when(
                value.isNotNull(), coalesce(value.try_cast(target_type), cast_error)
            )
    return df.withColumns(casts) if casts else df


def parse_json_columns(
    df: DataFrame, json_keys: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Replace each JSON column with a struct that has a string field for each requested key."""
    if not json_keys:
        return df
    # Catalyst inlines a projected expression into every filter on it, which would parse the JSON
    # once per predicate. Generator output is not inlined.
    return df.select(
        *[name for name in df.columns if name not in json_keys],
        inline(array(extract_json_fields(json_keys))),
    )


def extract_typed_field(json_col: str, key: str, target_type: str = "string") -> Column:
    """Extract a string or numeric field from a column parsed by :func:`parse_json_columns`."""
    field_sql = f"{quote_name(json_col)}[{quote_string_literal(key)}]"
    return (
        expr(field_sql)
        if target_type == "string"
        else parse_number(field_sql, target_type)
    )


def flatten_json_columns(
    df: DataFrame, fields: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Flatten each JSON column into typed ``<column>_<key>`` columns, parsing it once.

    ``fields`` maps each JSON column to its keys and their types. Malformed JSON, missing keys
    and invalid numbers all produce null.
    """
    flattened_cols = [
        extract_typed_field(json_col, key, target_type).alias(f"{json_col}_{key}")
        for json_col, field_types in fields.items()
        for key, target_type in field_types.items()
    ]
    return parse_json_columns(df, fields).select(
        *[name for name in df.columns if name not in fields], *flattened_cols
    )
