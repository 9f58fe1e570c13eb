"""Helpers for reading operator metrics from a query's executed plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def collect_operator_metrics(
    df: DataFrame, operator_name: str, metric: str
) -> list[int]:
    """Run the query and return the value of ``metric`` for each operator named ``operator_name``."""
    df.collect()
    nodes = _steps(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == operator_name
    ]


def _steps(node: object) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _steps(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _steps(node.plan())
    for index in range(node.children().size()):
        yield from _steps(node.children().apply(index))
