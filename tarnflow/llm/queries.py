"""Run the operators with default settings on a directory of ``documents``, ``pages``, ``labels`` and ``benchmark``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from tarnflow.llm.decontamination import find_contamination
from tarnflow.llm.documents import in_fold
from tarnflow.llm.extraction import extract_main_text
from tarnflow.llm.near_duplicates import find_duplicate_classes
from tarnflow.llm.packing import pack_pieces
from tarnflow.llm.perplexity import fit_and_score
from tarnflow.llm.quality import fit_and_score_quality
from tarnflow.llm.repeats import find_repeats
from tarnflow.llm.toxicity import fit_toxicity, score_toxicity
from tarnflow.sources.files import read_table

# (fold, number of folds) that select the labels and the texts held out for evaluation.
HELD_OUT_LABEL_FOLD = (1, 3)
HELD_OUT_TEXT_FOLD = (2, 7)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_pieces(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is toxic, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(*HELD_OUT_LABEL_FOLD)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is high quality, holding out a third of the labels."""
    labels = read_table(spark, data_dir, "labels").where(~in_fold(*HELD_OUT_LABEL_FOLD))
    return fit_and_score_quality(read_table(spark, data_dir, "documents"), labels)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated byte and span counts, and a SHA-256 digest of the remaining bytes."""
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model fitted on the corpus, holding out a seventh of the texts."""
    return fit_and_score(
        read_table(spark, data_dir, "documents"), in_fold(*HELD_OUT_TEXT_FOLD)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_duplicate_classes(read_table(spark, data_dir, "documents"))
