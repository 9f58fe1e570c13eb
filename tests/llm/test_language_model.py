import math
from collections import Counter, defaultdict
from functools import cache
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tarnflow.llm import language_model, parcels, perplexity
from tarnflow.llm.katz import FALLBACK_DISCOUNT, MAX_DISCOUNTED_COUNT, UNIT, good_turing
from tarnflow.llm.language_model import LanguageModel, fit_language_model
from tarnflow.llm.perplexity import fit_and_score, score_documents
from tarnflow.llm.queries import language_model_scores
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

END, UNKNOWN = "end", "unknown"
ROWS = [
    (doc_id, generate_text(doc_id % 230, doc_id % 41, 1 + doc_id % 2))
    for doc_id in range(300)
]
ROWS += [(301, "Ba BA ba " * 400), *make_edge_case_rows(20_000)]


def tokens(text):
    return [*(text or "").encode().lower().split(), END]


class ReferenceKatzModel:
    """Dictionary-based reference implementation of Katz backoff."""

    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(Counter)
        for history, word in (ngram for text in texts for ngram in self.events(text)):
            for start in range(order):
                self.following[history[start:]][word] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for history, counts in self.following.items():
            counts_of_counts[len(history)].update(counts.values())
        self.given = [
            good_turing([histogram[count] for count in range(MAX_DISCOUNTED_COUNT + 2)])
            for histogram in counts_of_counts
        ]
        self.total, self.weight = cache(
            lambda history: self.following[history].total()
        ), cache(self._weight)

    def events(self, text):
        padded = [END] * (self.order - 1) + tokens(text)
        return [
            (tuple(padded[end - self.order + 1 : end]), padded[end])
            for end in range(self.order - 1, len(padded))
        ]

    def probability(self, history, word):
        if count := self.following[history][word]:
            return (
                count
                - self.given[len(history)][min(count, MAX_DISCOUNTED_COUNT + 1)] / UNIT
            ) / self.total(history)
        return self.weight(history) * (
            self.probability(history[1:], word) if history else 1
        )

    def _weight(self, history):
        seen = self.following[history]
        leftover_mass = 1 - sum(self.probability(history, word) for word in seen)
        return (
            leftover_mass
            / (1 - sum(self.probability(history[1:], word) for word in seen))
            if history
            else leftover_mass
        )

    def row(self, text):
        counts = self.following[()]
        train_tokens = self.total(())
        base_score = sum(
            math.log10((counts[token] + 1) / (train_tokens + len(counts) + 1))
            for token in tokens(text)
        )
        score = sum(math.log10(self.probability(*ngram)) for ngram in self.events(text))
        return (
            len(tokens(text)),
            sum(counts[token] > 0 for token in tokens(text)),
            train_tokens,
            base_score,
            score,
        )


def assert_scores(actual, model, rows):
    actual = actual.select(
        coalesce("doc_id", lit(-1)),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    expected = sorted(
        (-1 if doc_id is None else doc_id, *model.row(text)) for doc_id, text in rows
    )
    for actual_row, expected_row in zip(
        sorted(actual.collect()), expected, strict=True
    ):
        assert tuple(actual_row)[:4] == expected_row[:4]
        assert tuple(actual_row)[4:] == pytest.approx(expected_row[4:], rel=1e-6)


def test_discounts_follow_good_turing():
    discounts = [units / UNIT for units in good_turing([0, 1000, 300, 150, 90, 60, 40])]
    assert discounts[1:3] == pytest.approx(
        [1 - (0.6 - 0.24) / 0.76, 2 - 2 * (0.75 - 0.24) / 0.76], abs=1e-4
    )
    # The total discount equals the number of singleton n-grams.
    assert sum(
        n * discount for n, discount in zip([1000, 300, 150, 90, 60], discounts[1:])
    ) == pytest.approx(1000, abs=0.1)
    assert good_turing([0] * 7)[1:6] == [FALLBACK_DISCOUNT * UNIT] * 5


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_model(spark, order):
    model = ReferenceKatzModel(
        [text for doc_id, text in ROWS if doc_id is None or doc_id % 4], order
    )
    assert_scores(
        fit_and_score(create_documents_df(spark, ROWS), col("doc_id") % 4 == 0, order),
        model,
        ROWS,
    )
    vocabulary = [*model.following[()], UNKNOWN]
    for history, _ in model.events(f"ba ba ba never seen {generate_text(1, 8, 1)}"):
        assert sum(
            model.probability(history, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-9)


@pytest.fixture
def asked(monkeypatch):
    """Record the number of n-grams in each shard lookup request made during scoring."""
    request_sizes = []
    original_lookup = perplexity._answers

    def record_lookup(model, requests, part):
        request_sizes.extend(
            len(parcels.unpack(row.parcel)[0]) for row in requests.collect()
        )
        return original_lookup(model, requests, part)

    monkeypatch.setattr(perplexity, "_answers", record_lookup)
    return request_sizes


def test_only_held_out_texts_are_looked_up(spark, asked):
    scored = fit_and_score(create_documents_df(spark, ROWS), col("doc_id") == 40)
    assert_scores(
        scored,
        ReferenceKatzModel([text for doc_id, text in ROWS if doc_id != 40], 3),
        ROWS,
    )
    # One trigram and one unigram lookup per token and for the start of the text, which every block may request.
    assert 0 < sum(asked) <= 2 * (len(tokens(dict(ROWS)[40])) + 3)


def test_skewed_shard_falls_back_to_lookups(spark, asked, monkeypatch):
    def merge_with_low_limit(*args):
        with mock.patch.object(parcels, "MERGED_AT_ONCE", 25_000):
            return parcels.merge_with_places(*args)

    monkeypatch.setattr(language_model, "merge_with_places", merge_with_low_limit)
    rows = [*ROWS, (401, " ".join(f"word{index} of the" for index in range(20_000)))]
    scored = fit_and_score(create_documents_df(spark, rows), col("doc_id") == 40)
    assert_scores(
        scored,
        ReferenceKatzModel([text for doc_id, text in rows if doc_id != 40], 3),
        rows,
    )
    # Of roughly 85,000 trigrams, only those in the shard containing "of the" are looked up.
    assert 25_000 < sum(asked) < 50_000


@pytest.mark.parametrize(
    ("rows", "held_out"),
    [(make_edge_case_rows(100), True), (make_edge_case_rows(100), False), ([], False)],
)
def test_supports_holding_out_all_or_no_texts(spark, rows, held_out):
    scored = fit_and_score(create_documents_df(spark, rows), lit(held_out))
    assert_scores(
        scored,
        ReferenceKatzModel([] if held_out else [text for _, text in rows], 3),
        rows,
    )


def test_saved_model_scores_unseen_documents(spark, tmp_path):
    fit_language_model(create_documents_df(spark, ROWS[:3]), str(tmp_path / "model"))
    scored = score_documents(
        create_documents_df(spark, ROWS),
        LanguageModel.load(spark, str(tmp_path / "model")),
    )
    assert_scores(scored, ReferenceKatzModel([text for _, text in ROWS[:3]], 3), ROWS)


def test_handles_empty_training_and_scoring_inputs(spark, tmp_path):
    fit_language_model(create_documents_df(spark, []), str(tmp_path / "model"))
    model = LanguageModel.load(spark, str(tmp_path / "model"))
    assert tuple(
        score_documents(create_documents_df(spark, [(1, "a b")]), model).first()
    ) == (1, 3, 0, 0, 0, 0, 1)
    assert score_documents(create_documents_df(spark, []), model).collect() == []


def test_query_outperforms_unigram_baseline_on_held_out_texts(spark, data_root):
    scores = language_model_scores(spark, str(data_root / "sf0.01")).where("held_out")
    model_score, base_score = scores.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < model_score < 0
