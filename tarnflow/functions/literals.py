"""Identifier quoting and literal construction for Spark SQL."""

import json

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_string_literal(value: object) -> str:
    """Return ``value`` as an escaped SQL string literal, or NULL if it is None."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def constant_array(values: ArrayLike, element_type: str) -> Column:
    """Build an array literal from one JSON string, avoiding the per-element Py4J calls that ``lit`` would make."""
    return from_json(
        lit(json.dumps(np.asarray(values).tolist())), f"array<{element_type}>"
    )
