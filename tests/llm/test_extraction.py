import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tarnflow.llm.extraction import extract_main_text, rank_host_paths
from tarnflow.llm.html_blocks import ParsedPage
from tarnflow.llm.queries import page_texts
from tarnflow.session import create_small_dataframe
from tests.llm.corpus import generate_text, add_conflicting_columns

# Page template for a synthetic test site.
HTML_TEMPLATE = """<html><head><title>Site</title><style>p > a {{}}</style></head><body>
<header>Site name</header><div class="cookie-notice">We use cookies.</div><ul role=navigation><li>Home</ul>
<div class="page has-sidebar"><div id="post-{0}" class="story color{0}"><h1>Title {0}</h1><p>{1}</p>
<div class="ad">Buy now</div><form><p>Your mail<input></form><section id="comments"><p>{2}</p></section></div>
<div class="more"><p>{2}</p></div></div><aside>{2}</aside><footer>Imprint</footer></body></html>"""


def create_pages_df(spark, rows):
    return add_conflicting_columns(
        create_small_dataframe(
            spark, rows, "page_id long, url string, html string"
        ).repartition(3)
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp; b&#33; &lt;i&gt;&nbsp;&eacute;</p>", "a & b! <i> é"),
        (
            "<p> one\n\t<b>t</b>wo<br>three <p><b>four<P>five",
            "one two three\nfour\nfive",
        ),
        ("<div>a<script>x = '</div><p>no';</script>b<!-- <p>no</p> -->c</div>", "abc"),
        ("<div title=\"a > b\">1 < 2 <img alt='>'> ok</div>", "1 < 2 ok"),
        (
            "<article><header><h1>H</h1></header><div>long body text</div><footer>tags</footer>",
            "H\nlong body text",
        ),
        (
            "<div>before<ul><li>one<li class=ad>no<li>two</ul>after</div>",
            "before\none\ntwo\nafter",
        ),
        (
            "<div><p class=notice>no<p>yes<span hidden>no</span><svg/> too<button>no</button></div>",
            "yes too",
        ),
        (
            "<div><a href=x>a very long list of links</a></div><div class=x>text</div>",
            "text",
        ),
        ("<p>cut off <a href='", "cut off"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>&#" + "9" * 5000 + "; &#xD800;", "\ufffd \ufffd"),
        ("<div class=content-with-sidebar>text</div>", "text"),
        (
            "<form id=page><p>Log in<main><p>text<aside>no</aside></main><p>Imprint</form>",
            "text",
        ),
        (
            "<div class=content-sidebar-wrap><div ROLE='main' class=sidebar-left>text</div><div>no</div></div>",
            "text",
        ),
        (
            "<div hidden><main>a long hidden text</main></div><template><main>no</main></template><p>text",
            "text",
        ),
        (
            "<div>text<div class=cookieBanner>no</div><ol class=commentlist><li><article>no</ol></div>",
            "text",
        ),
        (
            "<h2 id=related-work class=section-header>Related work</h2><p>text",
            "Related work\ntext",
        ),
        (
            "<p style='Visibility: hidden'>no<p style='backface-visibility:hidden'>text",
            "text",
        ),
        ("plain text", "plain text"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_from_single_page(markup, text):
    page = ParsedPage(markup)
    assert page.text_under(page.best_path()) == text


def test_host_level_path_overrides_page_level_path(spark):
    articles = [generate_text(seed, 100) for seed in range(4)] + ["Short."]
    boilerplate = generate_text("more", 20)
    rows = [
        (n, f"https://News.example/{n}", HTML_TEMPLATE.format(n, article, boilerplate))
        for n, article in enumerate(articles)
    ]
    pages = create_pages_df(spark, [*rows, (5, "https://other.example/", rows[4][2])])
    assert list(map(tuple, rank_host_paths(pages).collect())) == [
        ("news.example", ["body>div.has-sidebar.page>div.story"])
    ]
    texts = {row.page_id: row.text for row in extract_main_text(pages).collect()}
    assert [texts[page_id] for page_id in range(5)] == [
        f"Title {n}\n{article}" for n, article in enumerate(articles)
    ]
    assert texts[5] == generate_text("more", 20)


def test_handles_edge_case_pages(spark):
    long_text = generate_text("long", 300_000)
    rows = [
        (1, None, "<p>é😀"),
        (2, "http://a/", None),
        (None, "junk", ""),
        (3, "http://a/", "<nav>only a menu</nav>"),
    ]
    rows += [(4, "http://a/", "<main>twice"), (5, "http://a/", "<div>tied")] * 2 + [
        (6, "http://a/", f"<p>{long_text}")
    ]
    expected_texts = ["é😀", "", "", "", "twice", "tied", "twice", "tied", long_text]
    actual = extract_main_text(create_pages_df(spark, rows)).select(
        "page_id", "url", "text", "n_chars"
    )
    expected = Counter(
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    )
    assert Counter(map(tuple, actual.collect())) == expected
    assert extract_main_text(create_pages_df(spark, [])).collect() == []


def test_query_extracts_article_text_blocks(spark, data_root):
    expected = {}
    for page in pq.read_table(data_root / "sf0.01" / "pages.parquet").to_pylist():
        article = re.sub(
            "<b>|<br>",
            "",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        expected[page["page_id"]] = "\n".join(filter(None, blocks))
    assert {
        row.page_id: row.text
        for row in page_texts(spark, str(data_root / "sf0.01")).collect()
    } == expected
