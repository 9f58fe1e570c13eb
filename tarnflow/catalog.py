"""Query registry. Each query takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tarnflow.plans import queries as daily
from tarnflow.plans.features import queries as features
from tarnflow.plans.gold import queries as gold
from tarnflow.plans.ingest import queries as ingest
from tarnflow.plans.metrics import queries as metrics
from tarnflow.plans.segments import queries as segments
from tarnflow.plans.similarity import queries as similarity
from tarnflow.streaming import queries as streams


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    return get_public_functions(
        ingest, gold, metrics, features, similarity, segments, streams, daily
    )


def get_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``modules``, keyed by name in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
