"""The main text of web pages by tag-path ratios."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quotes only count where a value starts; elsewhere they are letters like others.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
                     r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|\Z)", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?""")
_PUNCTUATION = re.compile(r"[.,;:!?、。，]")

# Elements whose content is not HTML text.
_RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that start and end a block of text.
_BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog",
           "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5",
           "h6", "head", "header", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section",
           "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# Elements that a new one of the same kind closes, and what keeps them open.
_CLOSED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
              "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
              "option": ({"option"}, {"select"})}
_CONTAINERS = {"article", "body", "div", "main", "section", "table", "td", "center", "html"}
# Elements, and words of class, id and role, that mark what is not the article.
_ASIDE_TAGS = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "noscript", "select", "svg",
               "template"} | _RAW
_ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
                "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus",
                "footer", "gdpr", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
                "popup", "promo", "related", "respond", "search", "share", "sharing", "sidebar", "signup", "social",
                "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Of these, what is never shown as text, and readers' own words.
_UNSEEN = ("button", "head", "noscript", "select", "svg", "template")
_READERS_WORDS = {"comment", "comments", "disqus", "respond"}
# How sure it is that an element is no part of the article: a loose one may
# turn out to wrap it.
_LOOSE, _FIRM = 1, 2
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Texts whose path scores below this many standard deviations are not content.
THRESHOLD = 0.8
# Part of the content's characters that its container must hold.
_SHARE = 0.8
# Elements nested deeper than this become neighbours, as in browsers.
_DEEPEST = 256


@dataclass
class Element:
    tag: str
    parent: Element | None
    aside: int
    # A number for the tags from the root to the element, and whether one of
    # them is a link.
    path: int
    linked: bool
    depth: int


@dataclass
class Block:
    element: Element
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    @cached_property
    def text(self) -> str:
        return " ".join(unescape("".join(self.pieces)).split())


def _aside(tag: str, attributes: str, parent: Element | None) -> int:
    if tag in _ASIDE_TAGS:
        return _LOOSE if tag == "form" else _FIRM
    marks = set()
    for name, *values in _ATTRIBUTE.findall(attributes):
        if name.lower() == "hidden":
            return _FIRM
        if name.lower() in ("class", "id", "role"):
            marks.update(word.lower() for word in _WORD.findall("".join(values)))
    if marks & _ASIDE_WORDS and tag not in ("html", "body", "article", "main"):
        return _FIRM if marks & _READERS_WORDS else _LOOSE
    # An article may have a header with its title; a page's header is no part of it.
    header = tag == "header" or "header" in marks and tag in ("div", "section")
    return _LOOSE if header and not _inside(parent, "article", "main") else 0


def _inside(element: Element | None, *tags: str) -> bool:
    while element:
        if element.tag in tags:
            return True
        element = element.parent
    return False


def text_blocks(html: str) -> list[Block]:
    """The text of a page in blocks, each with its innermost element.  Tags may
    be left open, closed twice or cut off."""
    current = Element("", None, 0, 0, False, 0)
    blocks, paths = [Block(current)], {}

    def leave(tags: set[str], barriers: set[str]) -> None:
        nonlocal current
        element = current
        while element.parent and element.tag not in tags:
            if element.tag in barriers:
                return
            element = element.parent
        if element.parent:
            current = element.parent

    def add(text: str) -> None:
        if text and (blocks[-1].pieces or not text.isspace()):
            if not blocks[-1].pieces:
                blocks[-1].element = current
            blocks[-1].pieces.append(text)
            if current.linked:
                blocks[-1].linked += len(text)

    place = 0
    while markup := _MARKUP.search(html, place):
        add(html[place:markup.start()])
        place = markup.end()
        closing, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCKS and blocks[-1].pieces:
            blocks.append(Block(current))
        if tag == "br":
            add(" ")
        elif closing:
            leave({tag}, set() if tag in _BLOCKS else _BLOCKS)
        elif tag not in _VOID:
            if tag in _BLOCKS:
                leave({"p"}, _BLOCKS - {"p"})
            if tag in _CLOSED_BY:
                leave(*_CLOSED_BY[tag])
            if tag in _RAW:
                end = re.compile(rf"</{re.escape(tag)}[^>]*>?", re.IGNORECASE).search(html, place)
                place = end.end() if end else len(html)
            else:
                parent = current.parent if current.depth >= _DEEPEST else current
                path = paths.setdefault((parent.path, tag), len(paths) + 1)
                current = Element(tag, parent, _aside(tag, attributes, parent), path, parent.linked or tag == "a",
                                  parent.depth + 1)
    if html[place:].strip() not in ("<", "</"):
        add(html[place:])
    return [block for block in blocks if block.pieces and block.text]


def _smoothed(values: list[float]) -> list[float]:
    padded = [values[0], *values, values[-1]]
    return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]


def path_scores(blocks: list[Block]) -> list[float]:
    """Text length and punctuation per use of a block's tag path, smoothed over
    neighbouring blocks and multiplied."""
    length, marks, uses = defaultdict(int), defaultdict(int), defaultdict(int)
    for block in blocks:
        path, text = block.element.path, block.text
        length[path] += len(text)
        marks[path] += len(_PUNCTUATION.findall(text))
        uses[path] += 1
    paths = [block.element.path for block in blocks]
    lengths = _smoothed([length[p] / uses[p] for p in paths])
    punctuation = _smoothed([marks[p] / uses[p] for p in paths])
    return [a * (1 + b) for a, b in zip(lengths, punctuation)]


def _high(blocks: list[Block]) -> list[bool]:
    """Whether each block's score makes it content."""
    scores = path_scores(blocks)
    least = THRESHOLD * np.std(scores)
    return [score >= least for score in scores]


def _asides(element: Element | None) -> list[Element]:
    """The elements around and including this one that look like no part of
    the article."""
    found = []
    while element:
        if element.aside:
            found.append(element)
        element = element.parent
    return found


def _wrappers(blocks: list[Block]) -> set[int]:
    """Ids of elements that look like no part of the article but hold it: most
    of the content of a page without an article outside them, the page's main
    element, or an article longer than all content outside them."""
    content, loose, articles = [], defaultdict(int), {}
    for block, high in zip(blocks, _high(blocks)):
        size, asides = max(0, len(block.text) - block.linked), _asides(block.element)
        if high and all(element.aside == _LOOSE for element in asides):
            content.append((size, {id(element) for element in asides}))
            for element in asides:
                loose[id(element)] += size
        element = block.element
        while element:
            if element.tag in ("article", "main"):
                articles.setdefault(id(element), [element, 0])[1] += size
            element = element.parent
    wrappers = set()
    if all(_asides(article) for article, _ in articles.values()):
        most = sum(size for size, _ in content) / 2
        wrappers = {element for element, size in loose.items() if size > most}
    if articles:
        article, size = max(articles.values(), key=lambda a: (a[0].tag == "main", a[1]))
        if article.tag == "main" or size > sum(size for size, asides in content if asides <= wrappers):
            wrappers.update(map(id, _asides(article.parent)))
    return wrappers


def _container(blocks: list[Block], content: list[Block]) -> Element | None:
    """The element of the article: the innermost container of most content,
    widened to what encloses it while that adds no list of links."""
    held: dict[int, list] = {}
    for block in content:
        element, size = block.element, len(block.text)
        while element:
            if element.tag in _CONTAINERS or not element.parent:
                held.setdefault(id(element), [element, 0])[1] += size
            element = element.parent
    most = _SHARE * sum(len(block.text) for block in content)
    best = max((e for e, size in held.values() if size >= most), key=lambda e: e.depth)
    outer = best
    while outer:
        if outer.tag in ("article", "main"):
            return outer
        outer = outer.parent
    while best.parent:
        added = [b for b in blocks if _within(b, best.parent) and not _within(b, best)]
        if sum(b.linked for b in added) * 2 > sum(len(b.text) for b in added):
            break
        best = best.parent
    return best


def _within(block: Block, element: Element) -> bool:
    inner = block.element
    while inner and inner.depth > element.depth:
        inner = inner.parent
    return inner is element


def main_text(html: str | None) -> str:
    """The article of a page: its blocks of text joined by line breaks."""
    blocks = [block for block in text_blocks(html or "") if not _inside(block.element, *_UNSEEN)]
    if any(_asides(block.element) for block in blocks):
        wrappers = _wrappers(blocks)
        blocks = [block for block in blocks if all(id(e) in wrappers for e in _asides(block.element))]
    if not blocks:
        return ""
    content = [block for block, high in zip(blocks, _high(blocks)) if high]
    article = _container(blocks, content or blocks)
    return "\n".join(block.text for block in blocks if _within(block, article))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts
    and comments are left out, but never for the name of an element that wraps
    the article itself.  White space inside a block becomes one blank.
    A null page has the empty text; repeated pages repeat; other columns are
    ignored.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                        F.col(html_column).alias("html"))
    return rows.mapInArrow(_extracted, "page_id long, url string, text string, n_chars long")
