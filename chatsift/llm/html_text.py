"""The main text of web pages, found by how much text their lines hold for each tag."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsift.llm.shared import slices

HIDDEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "select", "textarea", "button"}
AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
SECTIONS = {"article", "main", "section", "div", "body", "td"}
LINES = {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "table", "tr", "th", "pre", "blockquote",
    "figure", "figcaption", "hr", "address", "details", "summary", "fieldset",
}
ARTICLES, ARTICLE = {"article", "main"}, -1  # one section of this number, whatever containers are inside
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Words in class, id and role names that mark what stands beside the text, unless the name only describes the layout, as has-sidebar does.
BESIDE = re.compile(
    r"ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|disqus|respond|cookies?|consent|notices?|popup|modal|"
    r"nav\w*|menu|breadcrumbs?|sidebar|widget|footer|masthead|social|share|sharing|related|newsletter|subscribe|login|search", re.I)
LAYOUT = {"has", "no", "with", "without", "is", "not", "enabled", "disabled", "layout"}
# How far a line stands beside the text: within a form, which can hold a whole page, or for certain.
IN_FORM, BESIDE_TEXT = 1, 2
LONG_LINE = 100


@dataclass
class Line:
    """One block of text: what it says, its tags, and its section: the page's articles, or else the innermost container."""

    text: str
    tags: int
    section: int
    beside: int


class LineReader(HTMLParser):
    """Turns parser events into lines as they come; holds only the open containers."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, int, int, bool, bool]] = [("", 0, 0, False, False)]  # tag, section, beside, hidden, aside in a line
        self.sections, self.parts, self.tags, self.said = 0, [], 0, False

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text and self.said:
            _, section, beside, *_ = self.open[-1]
            self.lines.append(Line(text, self.tags, section, beside))
            self.tags = 0
        self.parts, self.said = [], False

    def handle_starttag(self, tag, attrs):
        block = tag in LINES or tag in SECTIONS or tag in AROUND
        if block:
            self.end_line()
            if self.open[-1][0] in ("p", "li"):  # these need no end tag
                self.open.pop()
        self.tags += 1
        if tag in VOID:
            self.parts.append(" " * (tag == "br"))
            return
        marked = tag not in ("html", "body", "main", "article") and self.is_beside(attrs)
        if marked or tag in SECTIONS or tag in AROUND or tag in HIDDEN:
            _, section, beside, hidden, aside = self.open[-1]
            if tag in ARTICLES:
                section = ARTICLE
                beside = 0 if beside == IN_FORM else beside
            elif tag in SECTIONS and section != ARTICLE:
                self.sections += 1
                section = self.sections
            header = tag == "header" and section == ARTICLE
            if marked and block or tag in AROUND and tag != "form" and not header:
                beside = BESIDE_TEXT
            elif tag == "form":
                beside = max(beside, BESIDE_TEXT if section == ARTICLE else IN_FORM)
            gone = tag in HIDDEN or any(name == "hidden" for name, _ in attrs)
            self.open.append((tag, section, beside, hidden or gone, aside or marked and not block))

    @staticmethod
    def is_beside(attrs) -> bool:
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).split()
        parts = [re.split("[-_]+", name) for name in names]
        return any(k == "hidden" for k, _ in attrs) or any(any(map(BESIDE.fullmatch, own)) and LAYOUT.isdisjoint(map(str.lower, own)) for own in parts)

    def handle_endtag(self, tag):
        if tag in LINES or tag in SECTIONS or tag in AROUND:
            self.end_line()
        self.tags += 1
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break

    def handle_data(self, data):
        if not self.open[-1][3]:
            self.parts.append(data)
            self.said = self.said or not self.open[-1][4] and not data.isspace()  # a line of marked words alone says nothing


def smoothed(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Each value as the Gaussian-weighted mean of its neighbourhood."""
    reach = np.arange(-2, 3)
    weights = np.exp(-0.5 * (reach / sigma) ** 2)
    total = np.convolve(ratios, weights)[2 : len(ratios) + 2]
    return total / np.convolve(np.ones(len(ratios)), weights)[2 : len(ratios) + 2]


def main_text(html: str | None) -> str:
    """The text of a page's content regions, a blank line between blocks; empty if there is none.

    A line's ratio is its characters for each tag since the line before it. The ratios,
    smoothed among the lines of one section, give each section of the page the mean over its characters, and
    two-means clustering of those splits content from the rest, unless the two sides are
    nearly as dense. A section is kept or left as a whole. All that article and main elements hold,
    inner containers and tables included, is one section and always content. What the page marks as standing beside its text
    (menus, headers and footers, adverts, notices, forms, comments) is never content. Marked words within a line of other words stay, and so does an
    article within a form, or a form's long lines if the page has nothing else.
    """
    reader = LineReader()
    reader.feed(html or "")
    reader.close()
    reader.end_line()
    lines = [line for line in reader.lines if not line.beside]
    if not lines and any(len(line.text) >= LONG_LINE for line in reader.lines if line.beside == IN_FORM):
        lines = [line for line in reader.lines if line.beside == IN_FORM]
    if not lines:
        return ""
    sizes = np.array([len(line.text) for line in lines], dtype=float)
    ratios = sizes / np.array([max(1, line.tags) for line in lines])
    names, section = np.unique([line.section for line in lines], return_inverse=True)
    for k in range(len(names)):
        ratios[section == k] = smoothed(ratios[section == k])
    density = np.bincount(section, ratios * sizes) / np.bincount(section, sizes)
    low, high = density.min(), density.max()
    for _ in range(20):
        upper = density >= (low + high) / 2
        if upper.all():
            break
        low, high = density[~upper].mean(), density[upper].mean()
    kept = (density >= ((low + high) / 2 if high > 2 * low else 0)) | (names == ARTICLE)
    return "\n\n".join(line.text for line, s in zip(lines, section) if kept[s])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of each whole html and n_chars, its length in characters.

    A null or empty html gives an empty text; pages of any length are read whole. Repeated rows are read each; columns named text or n_chars
    are replaced; an empty table gives no rows.
    """

    def run(batches):
        for batch in slices(batches, "html", 4 << 20):
            texts = [main_text(h) for h in batch.column("html").to_pylist()]
            new = [pa.array(texts, batch.schema.field("text").type), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *new], batch.schema.names)

    own = pages.select(*[c for c in pages.columns if c not in ("text", "n_chars")], F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars"))
    return own.mapInArrow(run, own.schema)
