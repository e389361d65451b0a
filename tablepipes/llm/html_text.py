"""The main text of web pages, found by how much text a page has for each tag.

The parser of the standard library streams through a page and cuts it into
lines, one for each block of text.  A line's density is its number of
characters for each tag.  After Gaussian smoothing, so that a short paragraph
counts like its surroundings, two clusters of densities tell content from the
rest.  The dense lines show which element holds the article; all blocks of
that element are kept, so no short line is lost.  Menus, footers, adverts and
the like never count, wherever they stand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablepipes.llm.batches import in_slices, to_batch
from tablepipes.tables import read_table

# Elements by their role in HTML.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "td", "th", "time", "tt", "u", "var", "wbr"}
#: Table cells and line breaks separate words, not blocks.
SPACED = {"br", "td", "th"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Parts of a page that are never main text.
SKIPPED = {"aside", "audio", "button", "canvas", "dialog", "footer", "form", "iframe", "menu", "nav", "noscript",
           "object", "script", "select", "style", "svg", "template", "textarea", "title", "video"}
SKIPPED_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar",
                 "navigation", "search"}
#: Names of classes and ids of such parts, alone or at either end of a longer name as in ``cookie-bar``.
SKIPPED_NAMES = {"ad", "ads", "advert", "advertisement", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
                 "cookie", "cookies", "footer", "gdpr", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
                 "notice", "pagination", "popup", "promo", "related", "share", "sidebar", "social", "sponsored",
                 "subscribe", "widget"}
#: Layout names such as ``no-sidebar`` say nothing about the part itself.
LAYOUT_NAMES = {"has", "no", "with", "without"}
#: Open elements that the start of another ends, and the elements in which that happens.
ENDED = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Only their end tags end what is open in a table cell.
TABLE_PARTS = {"table", "tbody", "td", "tfoot", "th", "thead", "tr"}
TAG_BEGIN = re.compile(r"<[A-Za-z/!?]")
#: Standard deviation of the smoothing, in lines.
SPREAD = 1.0

TEXTS = pa.schema([("id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])


def _never_content(tag: str, attributes: dict[str, str | None]) -> bool:
    """Whether an element's tag, role, style or names say that it is no main text."""
    if not attributes:
        return tag in SKIPPED
    if tag in SKIPPED or "hidden" in attributes or (attributes.get("role") or "").lower() in SKIPPED_ROLES:
        return True
    if "display:none" in (attributes.get("style") or "").replace(" ", "").lower():
        return True
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split()
    parts = [name.replace("_", "-").split("-") for name in names]
    ends = {end for part in parts if part[0] not in LAYOUT_NAMES for end in (part[0], part[-1])}
    if tag in {"html", "body", "main", "article"}:
        return tag == "article" and bool(ends & {"comment", "comments"})
    return bool(ends & SKIPPED_NAMES)


class Line(NamedTuple):
    """A block of text, the element that holds it, and what counts for its density."""

    text: str
    element: int
    tags: int
    linked: int
    paragraph: bool


def _closed(html: str) -> str:
    """A page without the comment or tag that its end cuts short; the parser would look for their ends again and again."""
    if html.rfind("<!--") > html.rfind("-->"):
        html += "-->"
    cut = TAG_BEGIN.search(html, html.rfind(">") + 1)
    return html[:cut.start()] if cut else html


class PageLines(HTMLParser):
    """The lines of a page and the elements around them; missing end tags are made up for as browsers do."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        #: Tag and parent of each block element; the first stands for the page.
        self.elements: list[tuple[str, int]] = [("", 0)]
        #: Open elements: tag, number of the block element, whether text in it counts, whether only headings do.
        self.open: list[tuple[str, int, bool, bool]] = [("", 0, True, False)]
        self.times: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.tags = self.linked = 0
        self.feed(_closed(html))
        self.close()
        self._end_line()

    def _end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            _, element, _, headings = self.open[-1]
            block = self.elements[element][0]
            if not headings or block in HEADINGS:
                self.lines.append(Line(text, element, self.tags or 1, self.linked, block == "p" or block in HEADINGS))
        self.pieces, self.tags, self.linked = [], 0, 0

    def _end_element(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element with one of ``tags``, unless one of ``within`` is open inside it."""
        if any(self.times[tag] for tag in tags):
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] in tags:
                    self.times.subtract(tag for tag, *_ in self.open[at:])
                    del self.open[at:]
                    return
                if self.open[at][0] in within:
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in SPACED:
            self.pieces.append(" ")
        if tag not in INLINE:
            self._end_line()
            self._end_element({"p"}, {"table", "td", "th"})
        if tag in ENDED:
            self._end_element(*ENDED[tag])
        if tag in VOID:
            return
        _, element, content, headings = self.open[-1]
        if tag not in INLINE:
            self.elements.append((tag, element))
            element = len(self.elements) - 1
        skipped = _never_content(tag, dict(attrs))
        if tag == "header":  # an article's own header holds its title
            headings, skipped = True, skipped or not (self.times["article"] or self.times["main"])
        self.open.append((tag, element, content and not skipped, headings))
        self.times[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in SPACED:
            self.pieces.append(" ")
        if tag not in INLINE:
            self._end_line()
        self._end_element({tag}, {"table"} - {tag} if tag in TABLE_PARTS else {"table", "td", "th"})

    def handle_data(self, data: str) -> None:
        if self.open[-1][2]:
            self.pieces.append(data)
            self.linked += len(data) if self.times["a"] else 0


def dense_lines(lines: list[Line]) -> np.ndarray:
    """Which lines lie in regions with much text for each tag."""
    density = np.array([len(line.text) / line.tags for line in lines])
    reach = np.arange(-3, 4)
    weights = np.exp(-reach ** 2 / (2 * SPREAD ** 2))
    smooth = np.log1p(np.convolve(np.pad(density, 3), weights / weights.sum(), "valid"))
    threshold, before = smooth.mean(), None
    while threshold != before:  # halfway between the means of the two clusters
        upper = smooth >= threshold
        before = threshold
        if upper.all() or not upper.any():
            break
        threshold = (smooth[upper].mean() + smooth[~upper].mean()) / 2
    return smooth >= before


def _holding_element(page: PageLines, dense: np.ndarray) -> tuple[int, bool]:
    """The element that holds the article, and whether its tag says so."""
    text = [0] * len(page.elements)
    for line, counts in zip(page.lines, dense):
        text[line.element] += len(line.text) * int(counts)
    for number in range(len(text) - 1, 0, -1):
        text[page.elements[number][1]] += text[number]
    holder, named = 0, False
    for tag in ("main", "article"):
        found = [number for number, (name, _) in enumerate(page.elements) if name == tag]
        best = max(found, key=lambda number: (text[number], -number), default=0)
        if found and 2 * text[best] >= text[holder]:
            holder, named = best, True
    if not named:
        for number, (tag, parent) in enumerate(page.elements):
            if number and parent == holder and text[number] == text[0] and tag != "p" and tag not in HEADINGS:
                holder = number
    return holder, named


def main_text(html: str | None) -> str:
    """The text of a page's article, one line for each block; empty if there is none.

    An article's own title counts.  White space within a block, ``<br>`` and
    borders of table cells become one space.  Null counts as an empty page;
    broken markup is read as browsers read it.
    """
    page = PageLines(html or "")
    if not page.lines:
        return ""
    dense = dense_lines(page.lines)
    holder, named = _holding_element(page, dense)
    inside = [number == holder for number in range(len(page.elements))]
    for number, (_, parent) in enumerate(page.elements):
        inside[number] = inside[number] or (number > 0 and inside[parent])
    first, last = np.flatnonzero(dense)[[0, -1]]
    return "\n".join(line.text for at, line in enumerate(page.lines) if inside[line.element] and
                     (named or first <= at <= last or (line.paragraph and 2 * line.linked < len(line.text))))


def extract_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page, repeated ones too: its id, its address, ``text`` and ``n_chars``, the text's code points."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, urls, sources in in_slices(batches, 100):
            texts = [main_text(html) for html in sources]
            yield to_batch(list(zip(ids, urls, texts, map(len, texts))), TEXTS)

    return pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.col(html_col).alias("html")) \
        .mapInArrow(run, "id long, url string, text string, n_chars long") \
        .withColumnsRenamed({"id": id_col, "url": url_col})


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_texts(read_table(spark, folder, "pages"))
