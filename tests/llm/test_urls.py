import random
import re

import pytest

from tarnflow.llm.urls import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from tarnflow.session import create_small_dataframe
from tests.llm.corpus import generate_text, add_conflicting_columns

RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(ALLOW, "example.org", "/es/"),
]
RULES.append(UrlRule(ALLOW, "docs.example.org", "/es/"))


def made_up_url(number):
    """Return a synthetic URL and its ``blocked`` label, which a keyword in the host or path indicates."""
    rng = random.Random(number)
    blocked = number % 3 == 0
    topic = rng.choice(
        ["casino", "pills", "jackpot"] if blocked else ["news", "recipes", "library"]
    )
    host, path = (topic, "page") if number % 2 else ("www", topic)
    return (
        f"https://{host}{generate_text(number, 1)}.example/{path}-{rng.randrange(999)}",
        blocked,
    )


def create_pages_df(spark, urls):
    return add_conflicting_columns(
        create_small_dataframe(spark, list(enumerate(urls)), "page_id long, url string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(made_up_url, range(150)),
        (None, True),
        ("https://unlabelled.example/", None),
    ]
    return fit_url_model(
        add_conflicting_columns(
            create_small_dataframe(spark, rows, "url string, blocked boolean")
        )
    )


def test_classifies_unseen_urls_by_host_and_path(spark, model):
    urls, blocked = zip(*map(made_up_url, range(1000, 1300)))
    predictions = classify_urls(create_pages_df(spark, urls), model).collect()
    assert sum(
        (row.verdict == BLOCK) == blocked[row.page_id] for row in predictions
    ) >= 0.97 * len(urls)


def test_applies_longest_matching_rule_and_parses_edge_case_urls(spark, model):
    long_path = "/es/" + "é" * 300_000
    expected = {
        "HTTP://WWW.Example.ORG/es/x?q=/a#b": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://docs.example.org/es/": (
            "docs.example.org",
            "/es/",
            "docs.example.org/es/",
            ALLOW,
        ),
        "http://casinoexample.org/es/pills": (
            "casinoexample.org",
            "/es/pills",
            "org/",
            ALLOW,
        ),
        "http://example.org/ES/\nx://y": ("example.org", "/ES/\nx://y", "org/", ALLOW),
        f"http://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            BLOCK,
        ),
        "http://casino.ÉX.org?x=/es/": ("casino.Éx.org", "", None, BLOCK),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    actual = sorted(
        classify_urls(create_pages_df(spark, [*expected] * 2), model, RULES).collect()
    )
    assert [tuple(row)[1:5] for row in actual] == [*expected.values()] * 2


def test_classification_plan_has_no_python_udf_or_shuffle(spark, model, data_root):
    classified_df = classify_urls(
        spark.read.parquet(str(data_root / "sf0.001" / "pages.parquet")), model, RULES
    )
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange|html", plan)


def test_empty_tables(spark):
    untrained_model = fit_url_model(
        create_small_dataframe(spark, [], "url string, blocked boolean")
    )
    assert tuple(
        classify_urls(create_pages_df(spark, ["http://a/"]), untrained_model).first()
    )[3:] == (None, ALLOW, 0.5)
    assert (
        classify_urls(create_pages_df(spark, []), untrained_model, RULES).collect()
        == []
    )
