"""Extract the main text of web pages using the most common content paths for each host.

A single page can be misleading: a short article may appear next to a long list of teasers. Since a host uses only a
few templates, each page votes for its best container path and is then parsed again using its host's top paths.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, length, sort_array, struct

from tarnflow.llm.documents import sanitize_text
from tarnflow.llm.html_blocks import ParsedPage
from tarnflow.llm.urls import url_host
from tarnflow.operators.joins import LookupTable
from tarnflow.operators.ordering import top_n_per_group

MAX_PATHS_PER_HOST = 3
MIN_VOTES = 2
# A lower-ranked path must have at least this fraction of the top path's votes.
RUNNER_UP_RATIO = 0.25


def rank_host_paths(pages: DataFrame) -> DataFrame:
    """Return the top ``paths`` for each ``host`` with enough votes, by descending vote count, then alphabetically."""

    def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = pa.array(
                [ParsedPage(html.as_py()).best_path() for html in batch["html"]],
                pa.string(),
            )
            yield pa.record_batch({"host": batch["host"], "path": paths})

    with_host = pages.select(
        url_host(col("url")).alias("host"), sanitize_text(pages, "html")
    ).where("host != ''")
    votes = (
        with_host.mapInArrow(emit_votes, "host string, path string")
        .dropna()
        .groupBy("host", "path")
        .count()
    )
    candidates = votes.where(col("count") >= MIN_VOTES)
    top_paths = top_n_per_group(
        candidates, ["host"], [desc("count"), "path"], MAX_PATHS_PER_HOST, "place"
    )
    entries = sort_array(collect_list(struct("place", "count", "path")))
    ranked = top_paths.groupBy("host").agg(entries.alias("ranked"))
    selected = F.filter(
        "ranked",
        lambda entry: entry["count"] >= RUNNER_UP_RATIO * col("ranked")[0]["count"],
    )
    return ranked.select("host", selected["path"].alias("paths"))


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Extract each page's main text, returning ``page_id``, ``url``, ``text``, ``n_chars`` and ``content_path``.

    The content path is the host's highest-ranked path that has text on the page, falling back to the page's own
    best path. ``paths`` may be a precomputed result of :func:`rank_host_paths`. Menus, headers, footers, sidebars,
    notices, ads, forms, scripts, styles and comments are removed. Character references are decoded, whitespace
    within a block is collapsed, and blocks are joined with newlines.

    Null or empty HTML produces empty text and a null path. Pages without a host do not vote. Long pages are parsed
    in full. Duplicate rows each vote and are each returned. Other columns are ignored. Empty input produces no rows.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _extract_page_text(html.as_py(), host_paths.as_py() or [])
                for html, host_paths in zip(batch["html"], batch["paths"])
            ]
            arrays = pa.array(
                results, pa.struct({"text": pa.string(), "content_path": pa.string()})
            ).flatten()
            yield pa.record_batch(
                [batch["page_id"], batch["url"], *arrays],
                ["page_id", "url", "text", "content_path"],
            )

    with_host = pages.select(
        col("page_id").cast("long"),
        "url",
        url_host(col("url")).alias("host"),
        sanitize_text(pages, "html"),
    )
    with_paths = LookupTable(
        rank_host_paths(pages) if paths is None else paths, "host"
    ).join(with_host, "left")
    extracted = with_paths.mapInArrow(
        extract_batches, "page_id long, url string, text string, content_path string"
    )
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "content_path",
    )


def _extract_page_text(html: str, host_paths: list[str]) -> tuple[str, str | None]:
    page = ParsedPage(html)
    for path in host_paths:
        if text := page.text_under(path):
            return text, path
    fallback_path = page.best_path()
    return page.text_under(fallback_path) if fallback_path else "", fallback_path
