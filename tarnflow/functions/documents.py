"""Strict parsing of JSON objects stored in string columns.

Expressions are built as SQL strings because building them through the Column API takes a third of a second.
"""

import secrets
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, expr, map_keys

from tarnflow.functions.literals import quote_name, quote_string_literal

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"
# Randomly generated per process to avoid collisions with input data. Never appears in output values.
_SENTINEL = f"m{secrets.token_hex(8)}"
# Paths to the document and its trailing note within the parsed wrapper.
_WRAPPER_PAIR_PATH = f"wrapper.{_SENTINEL}"
_DOCUMENT = f"{_WRAPPER_PAIR_PATH}[0]"
_NOTE = f"{_WRAPPER_PAIR_PATH}[1].{_SENTINEL}"

# Spark parses unquoted decimals as doubles, which may alter numbers with an exponent, eight or more digits on either
# side of the decimal point, or three zeros right after it. The first pattern is a cheap prefilter for the second.
_LOSSY_NUMBER_PREFILTER = (
    r"\d[.eE](?:(?<=[eE])[-+\d]++[\s,}\]]|(?<=\.)(?:\d{8}|000|(?<=\d{8}\.)))"
)
_LOSSY_NUMBER_PATTERN = (
    r"(?<=[\s:,\[])(?=-?(?:[\d.]++[eE]|\d{8,}+\.|\d++\.(?:\d{8}|000)))"
    r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?(?=\s*+[,}\]])"
)
_NEXT_LOSSY_NUMBER_PATTERN = rf"""\G((?:"(?:[^"\\]++|\\.)*+"|(?!{_LOSSY_NUMBER_PATTERN})[^"])*+)({_LOSSY_NUMBER_PATTERN})"""


def extract_json_fields(keys_by_column: Mapping[str, Iterable[str]]) -> Column:
    """Extract the given top-level keys as strings, returning a struct with one nested struct per JSON column.

    Columns are parsed independently, and anything other than a JSON object yields null. Non-string
    values are returned as compact JSON with no loss of numeric precision. Each nested struct ends
    with an internal sentinel field, which is null.
    """
    keys_by_quoted_column = {
        quote_name(column): list(keys) for column, keys in keys_by_column.items()
    }
    fields = [
        f"{_extract_fields_sql(column, keys)} AS {column}"
        for column, keys in keys_by_quoted_column.items()
    ]
    return expr(f"struct({', '.join(fields)})")


def extract_json_keys(column: str) -> Column:
    """Return the distinct top-level keys, or null if the value is not a JSON object."""
    return array_distinct(
        map_keys(
            expr(
                _parse_json_sql(
                    _wrap_json_sql(quote_name(column)), "map<string, string>"
                )
            )
        )
    )


def is_object(column: str) -> Column:
    """Return whether the value is exactly one well-formed JSON object."""
    return expr(
        _parse_json_sql(_wrap_json_sql(quote_name(column)), _string_struct_ddl([]))
    ).isNotNull()


def _string_struct_ddl(keys: Iterable[str]) -> str:
    return (
        "struct<"
        + ", ".join(f"{quote_name(key)}: string" for key in [*keys, _SENTINEL])
        + ">"
    )


def _extract_fields_sql(json_expr: str, keys: list[str]) -> str:
    """Build SQL that extracts ``keys`` into a struct of strings.

    Numbers at risk of precision loss are parsed as sentinel-delimited strings. The wrapper's note
    flags these rare documents, so sentinel stripping is skipped for all others.
    """
    escaped = f"""regexp_replace({json_expr}, {quote_string_literal(_NEXT_LOSSY_NUMBER_PATTERN)}, '$1"{_SENTINEL}$2{_SENTINEL}"')"""
    wrapped = f"if({json_expr} RLIKE {quote_string_literal(_LOSSY_NUMBER_PREFILTER)}, {_wrap_json_sql(escaped, 'marked')}, {_wrap_json_sql(json_expr)})"
    quoted_keys = map(quote_name, [*keys, _SENTINEL])
    unescaped = [
        f"""regexp_replace({_DOCUMENT}.{key}, '"?{_SENTINEL}([^m]+){_SENTINEL}"?', '$1') AS {key}"""
        for key in quoted_keys
    ]
    return _parse_json_sql(
        wrapped,
        _string_struct_ddl(keys),
        f"if({_NOTE} = '', {_DOCUMENT}, struct({', '.join(unescaped)}))",
    )


def _wrap_json_sql(json_expr: str, note: str = "") -> str:
    """Build SQL that wraps a document as ``{"SENTINEL":[DOCUMENT,{"SENTINEL":"NOTE"}]}``."""
    # The newline prevents an unterminated string from consuming the wrapper's suffix.
    prefix = quote_string_literal(f'{{"{_SENTINEL}":[')
    suffix = quote_string_literal(f'\n,{{"{_SENTINEL}":"{note}"}}]}}')
    return f"concat({prefix}, {json_expr}, {suffix})"


def _parse_json_sql(
    wrapped: str, document_type: str, result_expr: str = _DOCUMENT
) -> str:
    """Build SQL that parses a wrapped document as ``document_type`` and evaluates ``result_expr``.

    The result defaults to the parsed document, and is null unless the input is exactly one JSON object.

    The wrapper is needed because ``from_json`` ignores trailing content and partially parses malformed
    objects. Trailing or truncated content displaces the second sentinel, and the corrupt-record field
    ``broken`` flags anything Spark could not fully parse.
    """
    schema = quote_string_literal(f"broken string, {_SENTINEL} array<{document_type}>")
    parsed = f"from_json({wrapped}, {schema}, {_STRICT_JSON_OPTIONS})"
    is_valid = f"wrapper.broken IS NULL AND size({_WRAPPER_PAIR_PATH}) = 2 AND {_DOCUMENT} IS NOT NULL AND {_NOTE} IS NOT NULL"
    # Bind the wrapper through a single-element array so it is parsed once rather than per reference.
    return (
        f"transform(array({parsed}), wrapper -> if({is_valid}, {result_expr}, NULL))[0]"
    )
