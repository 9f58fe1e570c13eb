"""Plain Parquet I/O: read ``NAME.parquet`` input tables from a data directory and export to a fixed path."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnflow.session import SQL_DEFAULTS, apply_defaults, hadoop_path, unique_name

# Split a large backlog into micro-batches of this size, so a restart reprocesses at most one batch.
BYTES_PER_BATCH = 256 * 2**30
# Parquet readers skip file names that start with an underscore.
EXPORT_MARKER = "_EXPORT"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table. Passing ``schema`` avoids a schema inference job."""
    apply_defaults(spark, SQL_DEFAULTS)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def find_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read a Parquet table, or return None if it does not exist in ``data_dir``."""
    try:
        return read_table(spark, data_dir, name)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet table as a stream, picking up new files as they arrive."""
    apply_defaults(spark, SQL_DEFAULTS)
    # By default Spark skips files over a week older than the newest, and copied files keep their old timestamps.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    # The file source requires a plain path to be a directory, but a glob can also match a single file.
    return reader.parquet(f"{str(data_dir).rstrip('/')}/{{{name}}}.parquet")


def publish_parquet(df: DataFrame, path: str) -> None:
    """Export ``df`` as Parquet to ``path``, replacing any previous export.

    Data is written to a sibling staging directory and renamed into place. A previous export is kept as
    ``PATH.replaced-*``; any other content at the path raises ``FileExistsError``. If interrupted, publish
    again to complete the export.
    """
    spark = df.sparkSession
    path = str(path).rstrip("/")
    run_id = unique_name()
    fs, target = hadoop_path(spark, path)
    if (
        fs.exists(target)
        and len(fs.listStatus(target))
        and not fs.exists(target.suffix(f"/{EXPORT_MARKER}"))
    ):
        raise FileExistsError(f"{path} holds something other than an earlier export")
    staging_path = target.suffix(f".draft-{run_id}")
    df.write.parquet(staging_path.toString())
    fs.createNewFile(staging_path.suffix(f"/{EXPORT_MARKER}"))
    is_target_available = not fs.exists(target) or fs.rename(
        target, target.suffix(f".replaced-{run_id}")
    )
    if not (is_target_available and fs.rename(staging_path, target)):
        raise OSError(f"could not move the new export to {path}")
