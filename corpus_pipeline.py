"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing ``labels`` and
``benchmark``. Every stage except the last preserves its input columns.

Null and empty texts are never flagged as toxic or contaminated; they are deduplicated to a single document, which
is packed as an end token. Duplicate rows are reduced to one. Null ids and extra columns pass through, long texts
are not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tarnflow.llm.decontamination import drop_contaminated
from tarnflow.llm.near_duplicates import drop_near_duplicates
from tarnflow.llm.packing import pack_pieces
from tarnflow.llm.repeats import remove_repeats
from tarnflow.llm.toxicity import drop_toxic, fit_toxicity
from tarnflow.llm.workspace import Workspace
from tarnflow.session import checkpoint
from tarnflow.sources.files import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the weakly supervised toxicity classifier."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages and recompute ``n_chars``."""
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the resulting chunks into sequences."""
    return pack_pieces(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeats),
    ("decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with Workspace(spark) as workspace:
        for _, stage in STAGES:
            docs = workspace.save(stage(spark, docs, sf_dir))
            workspace.drop(*previous_outputs)
            previous_outputs = [docs]
        return checkpoint(docs)
