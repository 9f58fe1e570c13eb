"""Spark session configuration and the shared checkpoint directory for intermediate results."""

import atexit
import csv
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance defaults, applied unless set by the cluster or the caller. They do not affect results.
SQL_DEFAULTS = {
    # JSON compresses well and parses slowly, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
}
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}
MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for tarnflow. Jobs produce the same results on any other session."""
    builder = SparkSession.builder.appName("tarnflow").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, SQL_DEFAULTS)
    return spark


def apply_defaults(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply ``settings`` without overriding values that are already configured."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a session on one machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = _create_temp_dir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_name() -> str:
    """Generate a random identifier that is unique across runs."""
    return uuid.uuid4().hex[:16]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute the named aggregates in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return checkpointed_df, observation.get


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action for each item concurrently, inheriting the caller's job group."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, records: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a DDL schema and a few driver-side records, such as model metrics."""
    schema = StructType.fromDDL(schema_ddl)
    column_values = {
        name: [record[index] for record in records]
        for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(column_values), schema)


def show_report(title: str, rows: DataFrame) -> None:
    """Print all rows in order as tab-separated values, fetching one partition at a time."""
    print(f"== {title} ==")
    writer = csv.writer(sys.stdout, "excel-tab", lineterminator="\n")
    writer.writerow(rows.columns)
    writer.writerows(
        ["NULL" if value is None else value for value in row]
        for row in rows.toLocalIterator()
    )


def hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for any location accessible to Spark."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _create_temp_dir() -> str:
    """Create a temporary directory that is removed when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="tarnflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
