"""Main text of web pages from the text-to-tag ratio of their lines.

The standard library's parser streams over the page; every block starts a new
line. Menus, scripts, comments and the like are left out as they pass. The
ratio of text to tags per line is smoothed with a Gaussian, lines above a
threshold form the content cluster, and the smallest section that holds all of
it is the article, of which short lines are part as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that stay within a line of text; all others end it.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements without article text.
SKIPPED = frozenset("head title script style noscript template svg math canvas iframe object audio video nav aside "
                    "footer form button select textarea dialog menu".split())
# Names that sites give to the same things by class, id or role.
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|disqus|respond|replies|sidebar|side|nav\w*|menu|"
    r"breadcrumbs?|footer|masthead|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|share|sharing|"
    r"social|related|recommended|login|search|complementary|contentinfo)(?:$|[\s_-])", re.I)
# Names that say whether a page has such a thing, not that the element is one.
STATES = re.compile(r"(?:^|(?<=[\s_-]))(?:has|with|without|no)[_-]\S*", re.I)
SIGMA = 1.0
# What can be an article; lists, tables and quotations are parts of one.
SECTIONS = frozenset("page html body div section article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# An article or main element is believed if so much of the cluster lies in such elements.
HELD = 0.8


class PageLines(HTMLParser):
    """Collects lines as (text, tags, element) and the tree of elements they lie in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.parents, self.names = [-1], ["page"]
        self.marked: dict[int, int] = {}  # elements marked by name, and the tags before them
        self.lines: list[tuple[str, int, int]] = []
        self.text: list[str] = []
        self.tags = self.skipping = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.lines.append((text, self.tags, self.open[-1][1]))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag, attrs):
        if self.skipping:
            if tag not in VOID and tag not in INLINE:
                self.open.append((tag, -1))
            return
        self.tags += 1
        if tag in INLINE:
            return
        self.end_line()
        if tag in VOID:
            return
        if tag in ("p", "li", "td", "tr", "h1", "h2", "h3", "h4", "h5", "h6") and self.open[-1][0] in ("p", tag):
            self.open.pop()
        # The id of a heading or paragraph is a link target made from its text.
        by = ("class", "role") if tag == "p" or tag in HEADINGS else ("class", "id", "role")
        marks = STATES.sub("", " ".join(v for k, v in attrs if v and k in by))
        within = {name for name, _ in self.open}
        skipped = tag in SKIPPED or tag == "header" and not within & {"article", "main"}
        if tag not in ("html", "body") and MARKED.search(marks):
            self.marked[len(self.parents)] = self.tags
        self.open.append((tag, len(self.parents)))
        self.parents.append(self.open[-2][1])
        self.names.append(tag)
        if skipped:
            self.skipping = len(self.open)

    def handle_endtag(self, tag):
        if not self.skipping:
            self.tags += 1
            if tag in INLINE:
                return
            self.end_line()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.tags = next((self.marked[x] for _, x in self.open[i:] if x in self.marked), self.tags)
                del self.open[i:]
                break
        if self.skipping > len(self.open):
            self.skipping = 0

    def handle_data(self, data):
        if not self.skipping:
            self.text.append(data)


def article_lines(page: PageLines) -> list[tuple[str, int, int]]:
    """The lines outside marked elements; one that wraps the article itself does not count as marked."""
    if not page.marked:
        return page.lines
    # Comments can be articles too, with a mark; they count only where no other article is.
    named = {i for i, name in enumerate(page.names) if name in ("article", "main")}
    lines = {element for _, _, element in page.lines}
    for articles in (named - page.marked.keys(), named):
        # Each element's outermost article.
        outer = [-1] * len(page.names)
        for element in range(1, len(outer)):
            outer[element] = outer[page.parents[element]]
            if outer[element] < 0 and element in articles:
                outer[element] = element
        if any(outer[element] >= 0 for element in lines):
            break
    inner = [(len(text), outer[element]) for text, _, element in page.lines if outer[element] >= 0]
    least = 0.5 if inner else HELD
    weights = inner or [(len(text), element) for text, _, element in page.lines]
    held = [0] * len(outer)
    for n, element in weights:
        while element >= 0:
            held[element] += n
            element = page.parents[element]
    dropped = [False] * len(outer)
    for element in range(1, len(outer)):
        dropped[element] = dropped[page.parents[element]] or (
            element in page.marked and element not in named and held[element] <= least * held[0])
    return [line for line in page.lines if not dropped[line[2]]]


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """A Gaussian mean over the neighbouring lines."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-reach**2 / (2 * SIGMA**2))
    weight = np.convolve(np.ones(len(ratios) + 6), kernel, "same")[3:-3]
    return np.convolve(np.pad(ratios, 3), kernel, "same")[3:-3] / weight


def main_text(html: str | None) -> str:
    """The article of one page, its blocks joined by line breaks; null or no text gives ''."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    page.lines = article_lines(page)
    if not page.lines:
        return ""
    ratio = smoothed(np.array([len(text) / max(tags, 1) for text, tags, _ in page.lines]))
    content = ratio >= min(ratio.std(), ratio.max())
    named = [name in ("article", "main") for name in page.names]
    for element in range(1, len(named)):
        named[element] |= named[page.parents[element]]
    cluster = [(len(text), element) for (text, _, element), chosen in zip(page.lines, content) if chosen]
    inner = [(n, element) for n, element in cluster if named[element]]
    if sum(n for n, _ in inner) >= HELD * sum(n for n, _ in cluster):
        cluster = inner
    held = np.zeros(len(page.parents), int)
    for _, element in cluster:
        while element >= 0:
            held[element] += 1
            element = page.parents[element]
    # From the page down to the smallest section that still holds the whole cluster.
    article = at = 0
    for element in range(1, len(held)):
        if page.parents[element] == at and held[element] == len(cluster) and page.names[article] not in ("article", "main"):
            at = element
            article = at if page.names[at] in SECTIONS else article
    inside = [i == article for i in range(len(held))]
    for element in range(1, len(held)):
        inside[element] |= inside[page.parents[element]]
    # The title may stand right before the section.
    kept = [inside[element] for _, _, element in page.lines]
    first = kept.index(True)
    while first and page.names[page.lines[first - 1][2]] in HEADINGS:
        first -= 1
        kept[first] = True
    return "\n".join(text for (text, _, _), chosen in zip(page.lines, kept) if chosen)


def extract(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with ``out_col``, the main text of each page; all other columns stay.

    Null or empty pages and pages without text give an empty string. Repeated
    rows are kept, each with its text. The whole page is read, whatever its length.
    """
    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(x.as_py()) for x in batch], pa.string())
    return pages.withColumn(out_col, text_of(F.col(html_col)))
