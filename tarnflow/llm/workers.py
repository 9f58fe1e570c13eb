"""Prepare a session's Python workers to run the text operators."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

import tarnflow
from tarnflow.session import apply_defaults, hadoop_path, get_shared_dir, unique_name

# Performance defaults, applied unless the cluster or the caller has set a value. They do not affect results.
TEXT_SPARK_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20)}


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this package to the workers so they do not need it installed."""
    apply_defaults(spark, TEXT_SPARK_DEFAULTS)
    package_dir = Path(tarnflow.__file__).parent
    buffer = io.BytesIO()
    # If the package was imported from an archive, it has already been distributed with ``--py-files``.
    if not package_dir.is_dir():
        return
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    fs, path = hadoop_path(
        spark, f"{get_shared_dir(spark)}/tarnflow-{unique_name()}.zip"
    )
    stream = fs.create(path)
    stream.write(buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
