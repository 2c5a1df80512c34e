"""Main text of web pages by text-to-tag ratio.

A page is read once by the standard library's streaming parser. Its events are
gathered into lines, one per block of the page, each with its text and the
number of tags met. Text inside elements made for something else than the
article (menus, footers, adverts, comments and the like) counts as none. A name
such as "has-sidebar" or a form can also belong to a wrapper around the whole
page, so such a mark is lifted from an element that holds the page's content.
Names count for containers only: a heading "Search" in an article is article text.

Each line's ratio of text to tags is smoothed by a Gaussian over its
neighbours. Runs of lines above a threshold taken from the page itself are the
content. Every article or main part that holds such a run is kept whole, so its
headings and short paragraphs are not lost. Runs outside of them are kept if
they hold more text, and on pages without such parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose start or end breaks a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre search section summary table tbody td tfoot th thead title tr ul".split()
)
# Elements that never hold article text.
OTHER = frozenset("aside button dialog fieldset footer form head header iframe menu nav noscript script search select style svg template textarea title".split())
# Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SECTIONS = frozenset(("article", "main"))
WHOLE = SECTIONS | {"html", "body"}
# Elements of those that some sites wrap around the whole page.
WRAPPERS = frozenset(("fieldset", "form"))
# Elements whose short lines belong to the dense text beside them.
PROSE = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose own name says nothing about them inside an article.
WORDING = HEADINGS | frozenset("a b blockquote code em i mark p pre q span strong table td th tr".split())
# Elements that end where the next one of their kind starts.
REPEATED = frozenset("p li dt dd tr td th option".split())
# Words in class, id or role that mark what is not the article.
OTHER_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|gdpr|header|login|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|widgets?)(?:$|[\s_-])"
)
SPREAD = 1.5  # of the Gaussian, in lines


def hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", "")


def named_other(attrs: dict[str, str]) -> bool:
    """Whether an element's attributes name it as something else than the article."""
    return bool(OTHER_WORDS.search(" ".join(attrs.get(k, "") for k in ("class", "id", "role"))))


NONE, NEVER = 0, -1  # no mark, and that of elements that never hold article text


@dataclass
class Line:
    sections: tuple[int, ...]
    element: str
    tags: int = 0
    parts: list[tuple[int, str]] = field(default_factory=list)  # innermost mark, text
    text: str = ""


class LineReader(HTMLParser):
    """Turns a page's events into lines."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[int, ...], int]] = []  # name, sections and innermost mark around its text
        self.around = [NONE]  # by mark, the next one around it
        self.marked_sections: list[int] = []  # the innermost mark around each section
        self.lines = [Line((), "")]

    def _new_line(self) -> None:
        element, sections, _ = self.open[-1] if self.open else ("", (), ())
        if self.lines[-1].parts:
            self.lines.append(Line(sections, element))
        else:
            self.lines[-1].sections, self.lines[-1].element = sections, element

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in REPEATED and self.open and self.open[-1][0] == tag:
            self.open.pop()
        if tag not in EMPTY:
            _, sections, mark = self.open[-1] if self.open else ("", (), NONE)
            if mark != NEVER:
                found = {k: (v or "").lower() for k, v in attrs}
                plain = tag in WHOLE or tag in HEADINGS or (sections and tag in WORDING)
                if tag in OTHER and tag not in WRAPPERS or hidden(found):
                    mark = NEVER
                elif tag in WRAPPERS or not plain and named_other(found):
                    self.around.append(mark)
                    mark = len(self.around) - 1
                if tag in SECTIONS and mark != NEVER:
                    self.marked_sections.append(mark)
                    sections = (*sections, len(self.marked_sections))
            self.open.append((tag, sections, mark))
        if tag in BLOCKS:
            self._new_line()
        elif tag == "br":
            self.lines[-1].parts.append((NONE, " "))
        self.lines[-1].tags += 1

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1].tags += 1
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break
        if tag in BLOCKS:
            self._new_line()

    def handle_data(self, data: str) -> None:
        self.lines[-1].parts.append((self.open[-1][2] if self.open else NONE, data))

    def visible(self) -> list[bool]:
        """By mark, whether text inside counts, as the marked elements hold the page's content."""
        own, sections = [0] * len(self.around), [0] * len(self.around)
        for line in self.lines:
            for mark, text in line.parts:
                if mark != NEVER:
                    own[mark] += len(text.strip())
        for mark in self.marked_sections:
            sections[mark] += 1
        inside, sections_inside = own.copy(), sections.copy()
        for mark in range(len(self.around) - 1, 0, -1):  # from the inside out
            inside[self.around[mark]] += inside[mark]
            sections_inside[self.around[mark]] += sections_inside[mark]
        seen = [True] + [False] * (len(self.around) - 1)
        text, shown = own[NONE], sections[NONE]  # what counts so far
        for mark in range(1, len(self.around)):  # from the outside in
            if seen[self.around[mark]] and inside[mark] > text * (1 if sections_inside[mark] and not shown else 10):
                seen[mark] = True
                text, shown = text + own[mark], shown + sections[mark]
        return seen


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """Gaussian mean of each ratio and its neighbours."""
    reach = int(3 * SPREAD)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SPREAD) ** 2)
    return np.convolve(np.pad(ratios, reach, mode="edge"), weights / weights.sum(), mode="valid")


def main_text(html: str | None) -> str:
    """The page's main text, one block a line; empty if the page has none."""
    reader = LineReader()
    reader.feed(html or "")
    reader.close()
    visible = reader.visible()
    for line in reader.lines:
        line.text = " ".join("".join(text for mark, text in line.parts if mark != NEVER and visible[mark]).split())
    lines = [line for line in reader.lines if line.text or any(not text.isspace() for _, text in line.parts)]
    if not any(line.text for line in lines):
        return ""
    ratios = np.array([len(line.text) / max(1, line.tags) for line in lines])
    smooth = smoothed(ratios)
    least = min(smooth.mean(), smooth.std() or smooth.mean()) * (1 - 1e-9)  # lines that are all alike pass
    dense = (smooth >= least) & (ratios > 0)
    strong = dense & (ratios >= least)

    whole = {s for line, inside in zip(lines, strong) if inside for s in line.sections}
    within = sum(len(line.text) for line in lines if not whole.isdisjoint(line.sections))
    kept = [not whole.isdisjoint(line.sections) for line in lines]
    for run in runs(lines, dense, strong):
        if sum(len(lines[i].text) for i in run) > within or not whole:
            for i in run:
                kept[i] = True
    return "\n".join(line.text for line, keep in zip(lines, kept) if keep and line.text)


def runs(lines: list[Line], dense: np.ndarray, strong: np.ndarray) -> list[range]:
    """Runs of dense lines outside articles and main parts, without short lines at the ends that are not prose."""
    found, start = [], None
    for i in range(len(lines) + 1):
        inside = i < len(lines) and dense[i] and not lines[i].sections
        if inside and start is None:
            start = i
        elif not inside and start is not None:
            belongs = [k for k in range(start, i) if strong[k] or lines[k].element in PROSE]
            if strong[start:i].any():
                found.append(range(belongs[0], belongs[-1] + 1))
            start = None
    return found


def extract_text(html: Column) -> Column:
    """Column of main texts for a column of pages; NULL counts as an empty page."""

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(h) for h in batch], dtype=object)

    return F.pandas_udf(texts, "string")(html)
