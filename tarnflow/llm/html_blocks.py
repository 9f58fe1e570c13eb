"""Parse an HTML page into text blocks, each with the tag-class path of its container element."""

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Elements that can be the container of a page's main text.
CONTAINER_TAGS = frozenset("article center div main section td".split())
# Other elements that delimit a text block.
TEXT_BLOCK_TAGS = frozenset(
    """address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre
    summary table tbody tfoot th thead tr ul""".split()
)
# Block elements excluded from the main text, except for an article's own header.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Inline elements that are always excluded from the main text.
WIDGET_TAGS = frozenset(
    "audio button canvas label math noscript object select svg template video".split()
)
# Elements without content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is neither parsed as markup nor rendered as text.
RAW_TEXT_TAGS = ("iframe", "script", "style", "textarea", "title")
# Open elements implicitly closed by each start tag. In addition, any block element closes an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Keywords in a class, id or role that identify menus, sidebars, notices, ads and user comments.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr header masthead
    menu menubar modal nav navbar navigation newsletter notice pagination popup promo related replies reply respond
    share sharing sidebar social sponsor sponsored subscribe toolbar topbar widget widgets""".split()
)
# Content headings. They may have a "header" class or an id derived from their text, such as related-work.
HEADING_TAGS = frozenset("caption h1 h2 h3 h4 h5 h6 th thead".split())
# Keywords in class names that describe the page or its topic, such as has-sidebar.
MODIFIER_KEYWORDS = frozenset("category has layout no tag with".split())
# A container's score comes from its own text plus this fraction of its child containers' scores.
INHERITANCE_RATIO = 0.8
# As in browsers, the content of elements beyond this depth is attached to their parent.
MAX_DEPTH = 256
BODY = 0
# Element content types. The main element counts as text even inside boilerplate, such as a form wrapping the page.
IS_TEXT, IS_FURNITURE, IS_INVISIBLE = range(3)

_MARKUP_RE = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <({"|".join(RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)(?:>|\Z)
    | <[!?/][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_MAIN_ROLE_RE = re.compile(
    r"""(?<![\w-])role\s*=\s*["']?main(?![\w-])""", re.IGNORECASE
)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|(?<!-)visibility\s*:\s*hidden", re.IGNORECASE
)
_WORD_BOUNDARY_RE = re.compile(r"[-_\d]+|(?<=[a-z])(?=[A-Z])")
# Python raises an error when parsing an integer with thousands of digits.
_OVERLONG_CHAR_REF_RE = re.compile(r"&#[0-9]{1000,};?")
_BLOCK_TAGS = CONTAINER_TAGS | TEXT_BLOCK_TAGS | BOILERPLATE_TAGS


class _OpenElement(NamedTuple):
    """An open element and the parser state inherited by its children."""

    tag: str
    path: int
    content: int
    in_link: bool
    article: int | None


class ParsedPage:
    """A page's text blocks, excluding boilerplate. Malformed markup is handled roughly as in a browser.

    A path lists the containers from the body down, such as ``body>div.page>article.post``. Classes and ids that
    contain digits are omitted, so pages built from the same template share the same paths.
    """

    def __init__(self, html: str):
        self._paths: dict[tuple[int, str], int] = {}
        self._steps: list[tuple[int, str]] = [(BODY, "body")]
        self._articles: list[int | None] = [None]
        self._blocks: list[tuple[int, str]] = []
        self._credit: Counter[int] = Counter()
        self._open = [_OpenElement("body", BODY, IS_TEXT, False, None)]
        self._parts = []
        self._link_chars = 0
        offset = 0
        for markup in _MARKUP_RE.finditer(html):
            self._add_text(html[offset : markup.start()])
            offset, (_, closing_slash, tag, attributes) = markup.end(), markup.groups()
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[offset:])
        self._end_block()

    def best_path(self) -> str | None:
        """Return the path with the most non-link text, expanded to its enclosing article, or None if there is none."""
        scores = self._credit.copy()
        for path_id in range(len(self._steps) - 1, BODY, -1):
            scores[self._steps[path_id][0]] += INHERITANCE_RATIO * scores[path_id]
        best_id = max(range(len(self._steps)), key=scores.__getitem__)
        if not scores[best_id]:
            return None
        path_id = self._articles[best_id] or best_id
        steps = []
        while path_id != BODY:
            path_id, step = self._steps[path_id]
            steps.append(step)
        return ">".join(["body", *reversed(steps)])

    def text_under(self, path: str) -> str:
        """Return the text blocks under all containers at ``path``, in document order, one per line."""
        path_id = BODY
        for step in path.split(">")[1:]:
            path_id = self._paths.get((path_id, step))
        subtree_ids = {path_id}
        for child_id, (parent_id, _) in enumerate(self._steps):
            if parent_id in subtree_ids:
                subtree_ids.add(child_id)
        return "\n".join(
            text for container_id, text in self._blocks if container_id in subtree_ids
        )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "hr":
            self._end_block()
            self._end_implied({"p", *IMPLIED_END_TAGS.get(tag, ())})
        elif tag == "br":
            self._parts.append(" ")
        is_empty = (
            tag in VOID_TAGS or tag not in _BLOCK_TAGS and attributes.endswith("/")
        )
        if is_empty or tag in ("html", "head", "body") or len(self._open) >= MAX_DEPTH:
            return
        _, path_id, content_type, in_link, article_id = self._open[-1]
        if (
            content_type == IS_TEXT
            or content_type == IS_FURNITURE
            and _is_main(tag, attributes)
        ):
            step, content_type = _classify_element(
                tag, attributes, article_id is not None
            )
            if tag in CONTAINER_TAGS:
                path_id = self._path(path_id, step)
                article_id = self._articles[path_id] = article_id or (
                    path_id if tag == "article" else None
                )
        self._open.append(
            _OpenElement(tag, path_id, content_type, in_link or tag == "a", article_id)
        )

    def _end(self, tag: str) -> None:
        """Close the innermost open element matching ``tag``. Inline end tags do not cross block boundaries."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                if tag in _BLOCK_TAGS:
                    self._end_block()
                del self._open[depth:]
                return
            if (
                tag not in _BLOCK_TAGS
                and tag not in WIDGET_TAGS
                and self._open[depth].tag in _BLOCK_TAGS
            ):
                return

    def _end_implied(self, tags: set[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                del self._open[depth:]
            elif (
                self._open[depth].tag in _BLOCK_TAGS
                or self._open[depth].tag in WIDGET_TAGS
            ):
                return

    def _path(self, parent_id: int, step: str) -> int:
        if (parent_id, step) not in self._paths:
            self._paths[parent_id, step] = len(self._steps)
            self._steps.append((parent_id, step))
            self._articles.append(None)
        return self._paths[parent_id, step]

    def _add_text(self, source: str) -> None:
        if source and self._open[-1].content == IS_TEXT:
            self._parts.append(
                unescape(_OVERLONG_CHAR_REF_RE.sub("\N{REPLACEMENT CHARACTER}", source))
            )
            self._link_chars += len(self._parts[-1].strip()) * self._open[-1].in_link

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self._blocks.append((self._open[-1].path, text))
            self._credit[self._open[-1].path] += max(0, len(text) - self._link_chars)
        self._parts, self._link_chars = [], 0


@lru_cache(maxsize=1024)
def _classify_element(tag: str, source: str, in_article: bool) -> tuple[str, int]:
    """Return an element's path step and content type."""
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(source)
    }
    classes, ids, roles = (
        re.findall(r"[\w-]+", attributes.get(name, ""))
        for name in ("class", "id", "role")
    )
    step = (
        tag
        + "".join(f"#{name}" for name in _normalize_class_names(ids))
        + "".join(f".{name}" for name in _normalize_class_names(classes))
    )
    if (
        tag in WIDGET_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
    ):
        return step, IS_INVISIBLE

    markers = (
        _find_boilerplate_keywords(
            classes + roles + ([] if tag in HEADING_TAGS else ids)
        )
        | {tag} & BOILERPLATE_TAGS
    )
    if in_article or tag in HEADING_TAGS:
        markers.discard("header")
    return step, IS_FURNITURE if markers and not _is_main(tag, source) else IS_TEXT


def _is_main(tag: str, source: str) -> bool:
    return tag == "main" or tag in CONTAINER_TAGS and bool(_MAIN_ROLE_RE.search(source))


def _find_boilerplate_keywords(names: Iterable[str]) -> set[str]:
    word_sets = [
        {word.lower() for word in _WORD_BOUNDARY_RE.split(name)} for name in names
    ]
    return {
        word
        for words in word_sets
        if MODIFIER_KEYWORDS.isdisjoint(words)
        for word in words & BOILERPLATE_KEYWORDS
    }


def _normalize_class_names(names: Iterable[str]) -> list[str]:
    return sorted({name.lower() for name in names if not re.search(r"\d", name)})
