"""Numeric bucketing and categorical encoding."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, expr, lit, nullif, when

from tarnflow.functions.literals import quote_name, quote_string_literal


def bucket_label(
    value: Column, upper_bounds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Bucket ``value`` by inclusive upper bounds. Values above the last bound get the last label; null stays null."""
    label_expr = when(value > upper_bounds[-1], labels[-1])
    for bound, label in zip(upper_bounds, labels[:-1], strict=True):
        label_expr = label_expr.when(value <= bound, label)
    return label_expr


def label_position(label: Column, labels: Sequence[str]) -> Column:
    """Return the 1-based index of ``label`` in ``labels``, or null if not found."""
    return nullif(array_position(lit(list(labels)), label), lit(0))


def flag_name(prefix: str, value: str) -> str:
    return f"{prefix}_{value.lower()}"


def one_hot_flags(column: str, prefix: str, values: Sequence[str]) -> list[Column]:
    """One-hot encode ``column`` as one 0/1 column per value. Null and unknown values encode as all zeros."""
    return [
        expr(
            f"int({quote_name(column)} <=> {quote_string_literal(value)}) AS {quote_name(flag_name(prefix, value))}"
        )
        for value in values
    ]
