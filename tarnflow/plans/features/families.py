"""Compute a subset of the numeric features in one aggregation, reading only the required columns."""

import re
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tarnflow.plans.features.summaries import DISTINCT_COUNTS, FEATURE_INPUTS, TOTALS
from tarnflow.plans.features.table import NUMERIC_FEATURES

# Maps each term in the feature expressions to an aggregate over gold columns. Spark shuffles a distinct count by both
# user and value, so a hot user is spread across partitions.
_AGGREGATE_EXPRS = {
    "events": "count(*)",
    **{name: f"{agg_fn}({expr})" for name, (expr, agg_fn) in TOTALS.items()},
    **{
        name: f"count(DISTINCT {attribute})"
        for name, attribute in DISTINCT_COUNTS.items()
    },
    "days_active": "count(DISTINCT date(ts))",
}


def required_gold_columns(features: Sequence[str]) -> list[str]:
    """Return the gold columns that the given features depend on."""
    return _referenced_names(
        FEATURE_INPUTS, ["user_id", *_required_aggregates(features)]
    )


def build_feature_family(
    gold: DataFrame, features: Sequence[str], run_date: date
) -> DataFrame:
    """Compute the given feature table columns for each ``user_id``."""
    aggregated = gold.groupBy("user_id").agg(
        lit(run_date).alias("today"), *map(F.expr, _required_aggregates(features))
    )
    return aggregated.selectExpr(
        "user_id", *(f"{NUMERIC_FEATURES[name]} AS {name}" for name in features)
    ).fillna(0, list(features))


def _required_aggregates(features: Sequence[str]) -> list[str]:
    return [
        f"{_AGGREGATE_EXPRS[alias]} AS {alias}"
        for alias in _referenced_names(
            _AGGREGATE_EXPRS, [NUMERIC_FEATURES[name] for name in features]
        )
    ]


def _referenced_names(names: Iterable[str], exprs: Sequence[str]) -> list[str]:
    tokens = re.findall(r"\w+", " ".join(exprs))
    return [name for name in names if name in tokens]
