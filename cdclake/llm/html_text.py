"""Main text of web pages by text-to-tag ratios.

The standard library's parser feeds events to ``PageReader``, which cuts a page
into blocks (what stands between block-level tags) and counts each block's text
and tags.  The ratios are smoothed with a Gaussian over neighbouring blocks;
blocks above a threshold are content, and the element that holds most of the
content is the region whose blocks are returned, with content of the same element
that borders on it, such as a lead.  Menus, footers, adverts, forms and the like
are told by their tag, role or class and never count; parts whose class has another
sense too, such as "related" or "social", only if they are mostly links.

A NULL, empty or textless page gives an empty text.  Unclosed tags are tolerated.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cdclake.llm.batches import map_texts

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
SKIPPED = frozenset("aside button datalist dialog footer form head iframe menu nav noscript object script select style svg template "
                    "textarea title".split())
SKIPPED_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Words in a class or id that mark such parts where the tag does not.
SKIPPED_WORDS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comments consent cookie cookies disqus "
                          "footer login menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion "
                          "sidebar signup sponsor sponsored subscribe widget".split())
#: Words that also name parts of articles; and "comment", which marks one reader's comment unless it stands at a heading or section.
DOUBTFUL_WORDS = frozenset("related share sharing social".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
REGIONS = frozenset("article body div html main section table tbody td tr".split())
LISTS = frozenset("dl ol ul".split())
TRACKED = REGIONS | SKIPPED | LISTS | {"header"}
#: Elements whose end tag may be left out, and what then ends them besides the end of what is around them.
ENDED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}  # None: any block

_NAME_WORDS = re.compile(r"[^a-z]+")


class PageReader(HTMLParser):
    """Collects blocks as (text, length outside links, tags, enclosing regions)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, tuple[int, ...]]] = []
        self.open: list[tuple[str, bool]] = []  # tracked elements: tag, whether it starts a skipped part
        self.regions: list[int] = []
        self.names: list[str] = ["page"]
        self.skipping = self.links = self.tags = self.linked = 0
        self.doubtful: list[int] = []  # regions that go if they are mostly links
        self.parts: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, max(len(text) - self.linked, 0), self.tags, (0, *self.regions)))
            self.tags = 0
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
        else:
            self.end_block()
            self.links = 0
            if self.open and self.open[-1][0] in ENDED_BY and (ENDED_BY[self.open[-1][0]] is None or tag in ENDED_BY[self.open[-1][0]]):
                self.end_element()
        if tag in VOID or (tag not in TRACKED and not attrs):
            return
        words = set() if tag in HEADINGS else _name_words(attrs)
        skipped = tag in SKIPPED or not words.isdisjoint(SKIPPED_WORDS) or ("comment" in words and tag != "section") or _hidden(attrs) or (
            tag == "header" and not any(t in ("article", "main") for t, _ in self.open))
        doubtful = not words.isdisjoint(DOUBTFUL_WORDS)
        if tag in TRACKED or skipped or doubtful:
            self.open.append((tag, skipped))
            self.skipping += skipped
            if doubtful:
                self.doubtful.append(len(self.names))
            self.regions.append(len(self.names))
            self.names.append(tag)

    def end_element(self) -> str:
        """End the innermost open element."""
        tag, skipped = self.open.pop()
        self.skipping -= skipped
        self.regions.pop()
        return tag

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in INLINE:
            self.links = max(self.links - (tag == "a"), 0)
        else:
            self.end_block()
        if any(t == tag for t, _ in self.open):
            while self.end_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def _name_words(attrs: list[tuple[str, str | None]]) -> set[str]:
    return {word for name, value in attrs if name in ("class", "id") and value for word in _NAME_WORDS.split(value.lower())}


def _hidden(attrs: list[tuple[str, str | None]]) -> bool:
    return any((name == "role" and value in SKIPPED_ROLES) or name == "hidden" or (name == "aria-hidden" and value == "true") for name, value in attrs)


def without_link_lists(page: PageReader, share: float = 0.5) -> list[tuple[str, int, int, tuple[int, ...]]]:
    """The page's blocks, except those of doubtful elements of which ``share`` or more is link text."""
    gone = set()
    for region in page.doubtful:
        own = [(len(text), unlinked) for text, unlinked, _, regions in page.blocks if region in regions]
        if sum(unlinked for _, unlinked in own) <= (1 - share) * sum(size for size, _ in own):
            gone.add(region)
    return [block for block in page.blocks if gone.isdisjoint(block[3])] if gone else page.blocks


def smooth(values: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Gaussian average over neighbours, within the sequence's bounds."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    sums = np.convolve(values, kernel)[reach:reach + len(values)]
    return sums / np.convolve(np.ones(len(values)), kernel)[reach:reach + len(values)]


def main_text(html: str | None, share: float = 0.8) -> str:
    """The article's blocks, joined by an empty line.

    The region is the innermost element that holds ``share`` of the content,
    but never a part of an ``article`` or ``main`` that does.
    """
    page = PageReader()
    page.feed(html or "")
    page.close()
    page.end_block()
    blocks = without_link_lists(page)
    if not blocks:
        return ""
    ratio = np.array([length / max(tags, 1) for _, length, tags, _ in blocks])
    smoothed = smooth(ratio)
    threshold = min(ratio.std(), smoothed.max())
    content = smoothed >= threshold
    weights: dict[int, int] = {}
    total = 0
    for (_, length, _, regions), chosen in zip(blocks, content, strict=True):
        if chosen:
            total += length
            for region in regions:
                weights[region] = weights.get(region, 0) + length
    region = 0
    for k in sorted(weights):  # an element's number is larger than those of the elements around it
        if weights[k] >= share * total and page.names[k] in REGIONS:
            region = k
            if page.names[k] in ("article", "main"):
                break
    inside = [region in regions for _, _, _, regions in blocks]
    first = inside.index(True)
    last = len(inside) - inside[::-1].index(True)
    around = blocks[first][3][max(blocks[first][3].index(region) - 1, 0)]
    if page.names[region] not in ("article", "main") and page.names[around] in ("article", "div", "main", "section"):
        # beside content, half the threshold will do
        borders = lambda k: smoothed[k] >= threshold / 2 and around in blocks[k][3] and blocks[k][1] > 0
        while first and borders(first - 1):
            first -= 1
        while last < len(blocks) and borders(last):
            last += 1
    return "\n\n".join(text for text, _, _, _ in blocks[first:last])


def extract_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with a column ``text``: the main text of each whole page."""
    def compute(column: pa.Array) -> dict[str, pa.Array]:
        return {"text": pa.array([main_text(h) for h in column.to_pylist()], pa.string())}

    return map_texts(pages, html, compute, T.StructType([T.StructField("text", T.StringType())]), keep)
