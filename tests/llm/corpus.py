"""Synthetic test documents and edge-case rows that every operator must handle."""

import random
import re
from collections import Counter

import pyarrow as pa

from tarnflow.session import create_small_dataframe

SYLLABLES = "ba che dö fu gi ha jo ké lu mi na po qui ru sa te vo wi yu za".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key_id key_hash row data score label hash node block start ids shard host paths repeats values".split()


def words(seed: object, count: int, max_syllables: int = 3) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, max_syllables)))
        for _ in range(count)
    ]


def generate_text(seed: object, word_count: int, max_syllables: int = 3) -> str:
    return " ".join(words(seed, word_count, max_syllables))


def make_edge_case_rows(
    long_text_words: int = 200_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and duplicate IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (None, generate_text("no id", 60)),
        (None, None),
        (9004, generate_text("twice", 60)),
        (9004, generate_text("twice", 60)),
        (9005, generate_text("one id", 60)),
        (9005, generate_text("two texts", 60)),
        (9006, generate_text("long", long_text_words)),
        (9007, "Ünï\x00code 😀 日本語。ΑΒΓ " + "x" * 70),
        (2**62, "word"),
    ]


def add_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def create_documents_df(spark, rows):
    """Create a multi-partition (doc_id, text) DataFrame with standard metadata and conflicting columns."""
    ids, texts = ([row[index] for row in rows] for index in range(2))
    df = spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )
    metadata_exprs = [
        "nullif('en', if(doc_id % 9 = 0, 'en', '')) AS lang",
        "concat('site', doc_id % 3) AS source",
    ]
    return add_conflicting_columns(
        df.coalesce(1)
        .repartition(3)
        .selectExpr("*", *metadata_exprs, "bigint(length(text)) AS n_chars")
    )


def labels(spark, rows, column):
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, f"doc_id long, {column} int")
    )


def items(spark, rows):
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, "item_id long, text string")
    )


def count_shingles(text: str | None, width: int = 5) -> Counter:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return Counter(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def weighted_jaccard_similarity(left: Counter, right: Counter) -> float:
    return (left & right).total() / max((left | right).total(), 1)
