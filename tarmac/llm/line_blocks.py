"""Main-text extraction from HTML by the distribution of text over lines.

Markup is stripped into one line per block of text; what stands in page furniture (menus, headers, forms, adverts,
comments and the like) leaves blank lines.  Text lengths are summed over a sliding window of lines.  The text surges
where the sum first rises to a share of the page's highest one and dives where it falls to nothing; everything between
a surge and its dive is kept.  Lines in an article or main element weigh more.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tarmac.llm.batches import add_columns

#: Lines summed together; as many blank lines end a stretch of text.
WINDOW = 3
#: A stretch needs this share of the page's highest window sum to count as text surging.
SURGE_SHARE = 0.2
#: Characters that a line in an article or main element counts for besides its own.
ARTICLE_BONUS = 40

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+|[^>]*)>""",
                  re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_RAW = {"script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "textarea", "title", "math"}
_FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "audio", "video", "head"}
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html",
    "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_FURNITURE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo", "promotion",
    "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "masthead", "footer", "comment",
    "comments", "disqus", "replies", "cookie", "cookies", "consent", "gdpr", "notice", "newsletter", "subscribe", "popup",
    "modal", "overlay", "social", "share", "sharing", "related", "recommended", "recommendations", "widget", "login",
    "signup", "search", "toolbar", "pagination", "pager", "copyright", "disclaimer"}
_FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool | None:
    """Whether an element holds page furniture, by its tag, role, id and class names.

    None if only some of its names say so, as in `content-sidebar-wrap` or `post no-comments`.
    """
    if tag in _FURNITURE or tag == "header" and not in_article:
        return True
    doubtful = False
    if tag in ("html", "body", "main") or "=" not in attributes and "hidden" not in attributes:
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "role" and value.lower() in _FURNITURE_ROLES:
            return True
        if name in ("class", "id"):
            parts = {part.lower() for part in _NAME_PART.findall(value)}
            named = parts & _FURNITURE_NAMES or "header" in parts and not in_article
            if named and parts <= _FURNITURE_NAMES | {"header"}:
                return True
            doubtful = doubtful or bool(named)
    return None if doubtful else False


def _text_before(tags: list[re.Match]) -> list[int]:
    """Characters of text before each tag and before the end, without what stands in raw elements."""
    before, raw, at = [0], None, 0
    for tag in tags:
        before.append(before[-1] + (0 if raw else tag.start() - at))
        at, name = tag.end(), (tag[2] or "").lower()
        if raw is None and name in _RAW and tag[1] != "/":
            raw = name
        elif raw == name:
            raw = None
    return before[1:] + before[-1:]


def _holds_main_text(tags: list[re.Match], first: int, last: int, before: list[int], in_article: bool) -> bool:
    """Whether an element holds most of the page's text, or outside articles is or has an article or main element."""
    return 2 * (before[last] - before[first]) > before[-1] or not in_article and any(
        (tag[2] or "").lower() in ("article", "main") for tag in tags[first - 1:last])


class _Lines:
    """The page's lines: text, its length outside links, and whether it stands in an article or main element."""

    def __init__(self) -> None:
        self.texts: list[str] = []
        self.weights: list[int] = []
        self.in_article: list[bool] = []
        self.parts: list[str] = []
        self.weight = 0

    def add(self, text: str, linked: bool) -> None:
        self.parts.append(text)
        if not linked:
            self.weight += len(text.strip())

    def end(self, in_article: bool) -> None:
        if self.parts:
            text = " ".join(html.unescape("".join(self.parts)).split())
            if text:
                self.texts.append(text)
                self.weights.append(self.weight)
                self.in_article.append(in_article)
            self.parts, self.weight = [], 0

    def blank(self) -> None:
        if self.texts and self.texts[-1]:
            self.texts += [""] * WINDOW
            self.weights += [0] * WINDOW
            self.in_article += [False] * WINDOW


def _lines(page: str) -> _Lines:
    """Strip the markup off a page."""
    out, tags = _Lines(), list(_TAG.finditer(page + ">"))  # a tag that is never closed ends with the page
    before = _text_before(tags)
    at, i, articles, links = 0, 0, 0, 0
    while i < len(tags):
        tag = tags[i]
        if tag.start() > at:
            out.add(page[at:tag.start()], links > 0)
        at, i = max(at, tag.end()), i + 1
        if not tag[2]:
            continue
        closing, name = tag[1] == "/", tag[2].lower()
        furniture = not closing and (name in _RAW or name not in _VOID and _is_furniture(name, tag[3], articles > 0))
        if furniture is None:  # a name alone removes nothing that holds the page's text
            furniture = not _holds_main_text(tags, i, _after(tags, i, name), before, articles > 0)
        if furniture:
            out.end(articles > 0) if name in _BLOCKS or name not in _RAW else None
            i = _after(tags, i, name)
            at = tags[i - 1].end() if i <= len(tags) and i > 0 else len(page)
            if i >= len(tags) and not (tags[-1][1] == "/" and tags[-1][2].lower() == name):
                at = len(page)
            if name not in _RAW:
                out.blank()
            continue
        if name in _BLOCKS:
            out.end(articles > 0)
        elif name in ("br", "td", "th"):
            out.parts.append(" ")
        if name in ("article", "main"):
            if articles == (1 if closing else 0):  # what stands outside is a stretch of its own
                out.blank()
            articles = max(articles + (-1 if closing else 1), 0)
        elif name == "a":
            links = 0 if closing else 1
    if at < len(page):
        out.add(page[at:], links > 0)
    out.end(articles > 0)
    return out


def _after(tags: list[re.Match], i: int, name: str) -> int:
    """Index behind the end tag of the element opened before ``i``.

    A raw element ends at its first end tag.  An element that is never closed ends before the next article, main,
    section, footer or body tag, a paragraph or list item also before the next of its kind.
    """
    depth, stop = 1, None
    for k in range(i, len(tags)):
        other = (tags[k][2] or "").lower()
        if other == name:
            if tags[k][1] == "/":
                depth -= 1
            elif name not in _RAW:
                if name in ("p", "li"):
                    return k
                depth += 1
            if not depth:
                return k + 1
        elif stop is None and other in ("article", "main", "section", "footer", "body"):
            stop = k
    return len(tags) if stop is None else stop


def main_text(page: str | None) -> str:
    """The main text of a page: its blocks in page order, joined by blank lines; empty for a page without text.

    Lines in an article or main element weigh enough to surge by themselves; text outside is kept where it surges beside them.
    """
    lines = _lines(page or "")
    texts, inside = lines.texts, lines.in_article
    # Links and short lines of the article itself are text.
    weights = [max(w, len(t)) + ARTICLE_BONUS if i and t else w for t, w, i in zip(texts, lines.weights, inside, strict=True)]
    surge = SURGE_SHARE * max((sum(weights[i:i + WINDOW]) for i in range(len(weights))), default=0)
    weights = [w + surge if i and t else w for t, w, i in zip(texts, weights, inside, strict=True)]
    sums = [sum(weights[i:i + WINDOW]) for i in range(len(weights))]
    kept: list[str] = []
    start = 0
    while start < len(sums):
        end = start
        while end < len(sums) and sums[end] > 0:
            end += 1
        if end > start and max(sums[start:end]) >= surge:
            first = next(i for i in range(start, end) if weights[i])
            kept += [t for t in texts[first:end] if t]
        start = end + 1
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page; a null page has an empty text."""
    added = StructType([StructField("text", StringType()), StructField("n_chars", LongType())])

    def compute(column: pa.Array) -> list[pa.Array]:
        texts = [main_text(page) for page in column.to_pylist()]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return add_columns(pages, "html", added, compute, keep=["page_id", "url"])
