"""Allow or block URLs using rules, falling back to logistic regression on character n-grams.

Everything here runs in the JVM. The verdict is a single column expression, so classification requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    get,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tarnflow.functions.literals import constant_array
from tarnflow.session import checkpoint_with_metrics

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
NUM_FEATURES = 2**15
MAX_TRAINING_URLS = 100_000
MAX_ITERATIONS = 25
REG_PARAM = 1e-3


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight for each of the ``NUM_FEATURES`` hash buckets."""

    weights: np.ndarray
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        def compute_margin(weights: Column) -> Column:
            # HashingTF buckets integers with the same hash function as Spark SQL.
            indices = transform(
                _hash_char_ngrams(host, path),
                lambda ngram: pmod(F.hash(ngram), lit(len(self.weights))),
            )
            return aggregate(
                indices,
                lit(self.intercept),
                lambda acc, index: acc + get(weights, index),
            )

        # Bind the weights outside the loop so they are read once per row, even before constant folding.
        return 1 / (
            1
            + exp(
                -transform(
                    constant_array([self.weights], "array<double>"), compute_margin
                )[0]
            )
        )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, else empty."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def fit_url_model(
    labelled_urls: DataFrame, max_training_urls: int = MAX_TRAINING_URLS
) -> UrlModel:
    """Fit on at most ``max_training_urls`` distinct rows of ``url`` and the boolean ``blocked``, sampled by hash.

    Rows containing nulls are skipped. If either class is missing, the model predicts the smoothed fraction of
    blocked examples for every URL, which is 0.5 for an empty training set.
    """
    examples = (
        labelled_urls.select("url", col("blocked").cast("double").alias("label"))
        .dropna()
        .distinct()
    )
    examples = examples.orderBy(xxhash64("url", "label")).limit(max_training_urls)
    ngrams = examples.select(
        "label",
        _hash_char_ngrams(url_host(col("url")), url_path(col("url"))).alias("grams"),
    )
    ngrams, metrics = checkpoint_with_metrics(
        ngrams, blocked=count_if(col("label") > 0), all=count("*")
    )
    num_blocked = metrics["blocked"]
    num_allowed = metrics["all"] - metrics["blocked"]
    if not num_blocked or not num_allowed:
        return UrlModel(
            np.zeros(1), float(np.log((num_blocked + 1) / (num_allowed + 1)))
        )
    features = HashingTF(
        numFeatures=NUM_FEATURES, inputCol="grams", outputCol="features"
    ).transform(ngrams)
    model = LogisticRegression(
        maxIter=MAX_ITERATIONS, regParam=REG_PARAM, standardization=False
    ).fit(features)
    return UrlModel(model.coefficients.toArray(), model.intercept)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matching ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule takes precedence; ties prefer the longer host, then the blocking rule. If no rule
    matches, a URL is blocked when its probability exceeds ``threshold``.

    Null URLs and URLs without ``://`` have an empty host and path and are classified by the model. Long URLs are not
    truncated. Duplicate rows get the same verdict. Other columns are ignored, and empty input produces empty output.
    """
    parsed = pages.select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    host, path = col("host"), col("path")
    scored = parsed.withColumns(
        {
            "fits": _match_longest_rule(host, path, rules),
            "chance": model.block_probability(host, path),
        }
    )
    verdict = coalesce(
        "fits.verdict", when(col("chance") > threshold, BLOCK).otherwise(ALLOW)
    )
    probability = col("chance").alias("block_probability")
    return scored.select(
        *parsed.columns, "fits.rule", verdict.alias("verdict"), probability
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    def evaluate_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            len(rule.host + rule.path),
            len(rule.host),
            rule.verdict == BLOCK,
        ),
    )
    return coalesce(
        *map(evaluate_rule, reversed(sorted_rules)),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _hash_char_ngrams(host: Column, path: Column) -> Column:
    """Return the distinct character n-gram hashes of the host and path, each padded with start and end markers."""

    def hash_part(name: str, part: Column) -> Column:
        padded = concat(lit("^"), part, lit("$"))
        # A lookahead finds overlapping n-grams in one scan; substring would rescan from the start for each one.
        ngrams = [
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))"))
            for length in NGRAM_LENGTHS
        ]
        return transform(concat(*ngrams), lambda ngram: F.hash(lit(name), ngram))

    return array_union(hash_part("host", host), hash_part("path", path))
