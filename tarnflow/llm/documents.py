"""Input schema conventions and join keys for document tables.

A document has an integer ``doc_id`` and a ``text``. Both are nullable, and ids need not be unique.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tarnflow.llm.workers import prepare_workers

# Rows with the same key have the same text. Including the id avoids key skew from heavily duplicated texts.
DOC_KEY = ["key_id", "key_hash"]
DOC_KEY_SCHEMA = "key_id long, key_hash long"


def sanitize_text(df: DataFrame, column: str = "text") -> Column:
    """Prepare a text column for tasks by converting nulls to empty strings and replacing invalid UTF-8."""
    prepare_workers(df.sparkSession)
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def key_columns() -> list[Column]:
    """Return the column expressions for :data:`DOC_KEY`, which are never null."""
    return [
        coalesce(doc_id(), lit(0)).alias("key_id"),
        xxhash64(isnull("doc_id"), "text").alias("key_hash"),
    ]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's key, with the original columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(*key_columns(), struct("*").alias("row"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labels(labels: DataFrame, column: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` documents by id hash, returning ``doc_id`` and a ``label`` of 0 or 1.

    Rows with a null id or label are dropped, as are ids with conflicting labels.
    """
    valid_labels = labels.select(
        doc_id(), (col(column).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    label_bounds = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return (
        label_bounds.where("label = highest")
        .drop("highest")
        .orderBy(xxhash64("doc_id"))
        .limit(limit)
    )
