"""Main text of web pages by the distribution of text over lines.

A page becomes lines, one for each block element with text. Menus, forms,
adverts and the like count as one empty line each. Text lengths are summed over
sliding windows of lines; a dive of the sum to zero ends a stretch of text, and
stretches in which it surges past a threshold are the main text. The element that
marks an article is a hint: its edges end stretches too, and its text goes before
other text unless more text surges outside it. A form, or an element whose class
sounds like a menu or a widget, is read all the same if it holds the page's article.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lines summed in a window, and the characters at which a window surges.
WINDOW, SURGE = 3, 86

#: Elements that start and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split())
#: Elements whose text isn't part of an article.
SKIPPED = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe input menu nav noscript object optgroup option "
    "select svg template video".split())
#: Elements that hold characters, not markup, up to their own end tag.
RAW = frozenset("noembed noframes script style textarea title xmp".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in the class, id or role of elements that hold no article text.
HINTS = re.compile(
    r"(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|cookies?|disqus|footer|gdpr|login|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|related|replies|"
    r"share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])", re.IGNORECASE)

#: Those among them that may hold articles of their own, such as comments.
ASIDES = re.compile(r"(?<![a-z])(comments?|disqus|related|replies)(?![a-z])", re.IGNORECASE)
#: Where an article starts, and its heading on pages that mark none.
ARTICLE, HEADING = (re.compile(rf"<({x})(?=[\s/>])", re.IGNORECASE) for x in ("article|main", "h1"))

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)"
    r"(?P<attributes>(?:[^>\"']|\"[^\"]*+\"|'[^']*+'|[\"'])*?)(?:>|\Z)", re.DOTALL)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


def _is_skipped(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in SKIPPED or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main", "article") or "=" not in attributes:
        return "hidden" in attributes.lower().split()
    return any(HINTS.search("".join(m)) for m in _NAMED.findall(attributes))


def _may_hold_article(tag: str, attributes: str) -> bool:
    """Whether a skipped element could be wrapped around a whole page."""
    return (tag == "form" or tag not in SKIPPED and tag != "header") and not any(ASIDES.search("".join(m)) for m in _NAMED.findall(attributes))


def page_lines(page: str) -> list[tuple[str, bool]]:
    """The text of each block in page order, and whether a marked article holds it.

    Each element whose text isn't part of an article is an empty line.
    """
    lines: list[tuple[str, bool]] = []
    parts: list[str] = []
    skipping, depth, article = "", 0, 0
    at = 0
    marks = [m.start() for m in ARTICLE.finditer(page)] or [m.start() for m in HEADING.finditer(page)][:1]
    wrapper = None  # where the text of a skipped element begins that could hold the article

    def holds_article(end: int) -> bool:
        return wrapper is not None and bool(marks) and wrapper <= marks[0] and marks[-1] < end

    def finish() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, article > 0))
        parts.clear()

    while at < len(page) or skipping and holds_article(at):
        token = _TOKEN.search(page, at)
        if not skipping:
            parts.append(page[at:token.start() if token else len(page)])
        if not token:
            if skipping and holds_article(len(page)):
                at, skipping = wrapper, ""
                lines.pop()
                continue
            break
        at = token.end()
        if not token["tag"]:
            continue
        tag, ends = token["tag"].lower(), bool(token["end"])
        if tag in RAW and not ends:
            close = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(page, at)
            at = close.end() if close else len(page)
        elif skipping:
            if tag == skipping:
                depth += -1 if ends else 1
            if not depth:
                skipping = ""
                if holds_article(at):
                    at = wrapper
                    lines.pop()
        elif not ends and _is_skipped(tag, token["attributes"], article > 0):
            finish()
            if tag not in VOID:
                skipping, depth = tag, 1
                wrapper = at if _may_hold_article(tag, token["attributes"]) else None
            lines.append(("", article > 0))
        elif tag in BLOCKS:
            finish()
            if tag in ("article", "main"):
                article = max(0, article + (-1 if ends else 1))
        elif tag in ("br", "td", "th"):
            parts.append(" ")
    finish()
    return lines


def stretches(lines: list[tuple[str, bool]]) -> list[tuple[list[str], bool]]:
    """Lines between dives and edges of marked articles, and whether an article holds them."""
    out: list[tuple[list[str], bool]] = []
    for text, inside in lines:
        if text and (not out or inside != out[-1][1] or not any(out[-1][0][-WINDOW:])):
            out.append(([], inside))
        if out:
            out[-1][0].append(text)
    return out


def main_text(page: str | None) -> str:
    """The main text, its blocks joined by empty lines; null gives an empty text."""
    found = stretches(page_lines(page or ""))
    peaks = [max(sum(map(len, texts[i:i + WINDOW])) for i in range(len(texts))) for texts, _ in found]
    size = {True: 0, False: 0}
    for peak, (texts, inside) in zip(peaks, found):
        size[inside] += sum(map(len, texts)) if inside or peak >= SURGE else 0
    hinted = 0 < size[True] >= size[False]
    able = [inside or not hinted for _, inside in found]
    surge = min(SURGE, max((peak for peak, x in zip(peaks, able) if x), default=0))
    main = [x and peak >= surge for peak, x in zip(peaks, able)]
    # A short stretch of an article belongs to the main text next to it.
    near = [inside and any(main[k] and found[k][1] for k in (i - 1, i + 1) if 0 <= k < len(found)) for i, (_, inside) in enumerate(found)]
    return "\n\n".join(text for chosen, beside, (texts, _) in zip(main, near, found) if chosen or beside for text in texts if text)


def extract_main_text(page: Column) -> Column:
    """Main text of each HTML page.

    Nulls, empty pages and pages without an article give an empty text; equal
    pages give equal texts. Markup that breaks off ends with the page.
    """
    return F.arrow_udf(lambda pages: pa.array([main_text(x) for x in pages.to_pylist()], pa.string()), "string")(page)
