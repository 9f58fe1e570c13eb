"""Lenient numeric parsing and precision-preserving sums and means."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    rint,
    try_divide,
    when,
)

from tarnflow.functions.literals import quote_name, quote_string_literal

_DECIMAL_PATTERN = (
    r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?{exponent})? *\z"
)
_INTEGER_DECIMAL_TYPES = {"int": "decimal(10,0)", "bigint": "decimal(19,0)"}


def parse_number(expr: str, target_type: str) -> Column:
    """Parse the SQL string expression ``expr`` as a decimal number of ``target_type``, rounding half away from zero.

    Non-numeric and out-of-range values yield null.
    """
    # Decimal casts take minutes on very long exponents and reject 0e99. Such values are either 0 or out of range.
    is_safe_to_cast, is_number = (
        f"{expr} RLIKE {quote_string_literal(_DECIMAL_PATTERN.format(exponent=digits))}"
        for digits in ("0*[0-9]{1,3}", "[0-9]++")
    )
    decimal_expr = f"try_cast(if({is_safe_to_cast}, {expr}, NULL) AS {_INTEGER_DECIMAL_TYPES.get(target_type, target_type)})"
    zero_fallback = f"if({is_number} AND try_cast({expr} AS double) = 0, 0, NULL)"
    return F.expr(
        f"try_cast(coalesce({decimal_expr}, {zero_fallback}) AS {target_type})"
    )


def money_sum(column: str) -> Column:
    """Sum a scale-2 decimal column as decimal(38,2)."""
    return F.expr(f"sum(cast({quote_name(column)} AS decimal(28,2)))")


def money_ratio(total: Column, count: Column) -> Column:
    """Divide a scale-2 decimal ``total`` by ``count``, returning a double, or null if ``count`` is 0.

    Dividing in integer cents rounds only once, so equal ratios produce identical doubles.
    """
    return try_divide((total * 100).cast("double"), count * 100)


def money_mean(column: str) -> Column:
    """Return the mean of a scale-2 decimal column as a double. ``avg`` would limit it to six decimal places."""
    return money_ratio(money_sum(column), F.count(column))


def rounded_ratio(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half away from zero to two decimal places, or null if ``count`` is 0.

    Rounding uses integer arithmetic because a double cannot exactly represent a midpoint such as 1.005.
    """
    decimal_total = total.cast("decimal(30,2)")
    hundredths = call_function(
        "div", F.abs(decimal_total) * 200 + count, when(count != 0, count * 2)
    )
    return when(decimal_total < 0, -hundredths).otherwise(hundredths) / 100


def rounded_mean(column: str) -> Column:
    """Return the exact mean of an integer column, rounded to two decimal places."""
    return rounded_ratio(F.sum(column), F.count(column))


def rounded_money_mean(column: str) -> Column:
    """Return the exact mean of a scale-2 decimal column, rounded to two decimal places."""
    return rounded_ratio(money_sum(column), F.count(column))


def rounded_sort_key(value: Column | str, scale: int) -> Column:
    """Return a sort key that treats doubles as tied when they are equal after rounding to ``scale`` decimal places."""
    return rint(lit(10.0**scale) * (col(value) if isinstance(value, str) else value))


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))
