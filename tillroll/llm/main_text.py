"""The main text of web pages, by classifying flat blocks of text.

A page is cut into text blocks at its block elements. Each block is described by
its number of words and share of linked words, those of the blocks before and
after it, and whether the markup around it names page furniture or an article.
Such names can mislead: an element that holds nearly all of a page's running text
is no furniture, whatever its name.
A decision tree, trained on a small table of labelled blocks, picks the blocks
of the main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A tag ends at the next ">" outside quotes, and no later than at the next "<", so a page is read in one pass.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|object|svg|textarea|select|head)\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^<>]*>",
    re.IGNORECASE | re.DOTALL,
)
# Elements inside a line of text. Every other element starts and ends a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
FURNITURE_ELEMENTS = set("nav aside footer header form button label fieldset menu dialog".split())
# These are furniture however much text they hold.
ALWAYS_FURNITURE = set("nav aside footer button menu dialog comment comments disqus replies".split())
FURNITURE_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer form gdpr header legal login masthead "
    "menu modal nav navbar navigation newsletter notice pagination pager popup promo promoted promotion recommended related replies search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
HIDDEN = re.compile(r"\shidden(?=[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
MAIN_WORDS = 40  # an element with less running text can't be the article
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Blocks of made-up pages, labelled by hand. Per block: words; linked words in a hundred; the same two of the
# block before and the block after; 1 in page furniture; 1 in an article; 1 if it belongs to the main text.
LABELLED_BLOCKS = [
    # an article page with marked-up menu, notice, advert and footer
    (5, 100, 0, 0, 14, 0, 1, 0, 0), (14, 0, 5, 100, 9, 0, 1, 0, 0), (9, 0, 14, 0, 85, 0, 0, 1, 1), (85, 0, 9, 0, 6, 0, 0, 1, 1), (6, 0, 85, 0, 120, 4, 0, 1, 1),
    (120, 4, 6, 0, 2, 0, 0, 1, 1), (2, 0, 120, 4, 12, 0, 0, 1, 1), (12, 0, 2, 0, 0, 0, 1, 0, 0),
    # an article with an advert and reader comments inside
    (40, 5, 8, 0, 11, 0, 0, 1, 1), (11, 0, 40, 5, 60, 0, 1, 1, 0), (60, 0, 11, 0, 35, 0, 0, 1, 1), (35, 0, 60, 0, 48, 0, 1, 1, 0), (48, 0, 35, 0, 0, 0, 1, 1, 0), (3, 100, 60, 0, 4, 100, 0, 1, 0),
    # an old page in plain tables
    (1, 100, 0, 0, 1, 100, 0, 0, 0), (2, 100, 1, 100, 7, 0, 0, 0, 0), (7, 0, 2, 100, 64, 2, 0, 0, 1), (64, 2, 7, 0, 51, 0, 0, 0, 1), (51, 0, 64, 2, 4, 0, 0, 0, 1), (22, 9, 51, 0, 30, 0, 0, 0, 1), (30, 0, 22, 9, 5, 60, 0, 0, 1), (5, 60, 30, 0, 3, 0, 0, 0, 0),
    (3, 0, 5, 60, 0, 0, 0, 0, 0), (4, 0, 1, 100, 2, 100, 0, 0, 0), (8, 75, 4, 0, 9, 80, 0, 0, 0), (9, 80, 8, 75, 6, 90, 0, 0, 0),
    # short articles with headings, one-word answers and captions
    (1, 0, 10, 0, 3, 0, 0, 1, 1), (3, 0, 1, 0, 9, 0, 0, 1, 1), (5, 0, 11, 0, 5, 0, 0, 1, 1), (5, 0, 5, 0, 13, 0, 0, 1, 1), (4, 0, 12, 0, 4, 0, 0, 1, 1), (4, 0, 4, 0, 10, 0, 0, 1, 1),
    (2, 0, 13, 0, 2, 0, 0, 1, 1), (2, 0, 90, 0, 15, 0, 0, 1, 1), (6, 0, 6, 0, 6, 0, 0, 1, 1), (1, 0, 1, 0, 1, 0, 0, 1, 1), (3, 33, 70, 0, 40, 0, 0, 1, 1), (5, 0, 1, 100, 5, 0, 0, 1, 1),
    (5, 80, 5, 0, 5, 100, 0, 1, 0), (2, 100, 12, 0, 1, 0, 0, 1, 0), (4, 100, 3, 0, 2, 0, 0, 1, 0), (3, 0, 4, 0, 3, 0, 1, 1, 0), (10, 0, 5, 0, 1, 0, 1, 0, 0), (15, 0, 1, 100, 5, 0, 1, 0, 0),
    # articles with linked headlines, links between paragraphs, and links right after the end
    (8, 100, 3, 0, 60, 0, 0, 1, 1), (6, 100, 0, 0, 45, 0, 0, 1, 1), (5, 100, 2, 100, 70, 0, 0, 1, 1), (60, 0, 8, 100, 30, 0, 0, 1, 1), (73, 0, 50, 0, 5, 100, 0, 1, 1),
    (5, 100, 73, 0, 0, 0, 0, 1, 0), (35, 0, 64, 0, 4, 100, 0, 1, 1), (64, 0, 60, 0, 4, 100, 0, 0, 1), (28, 0, 70, 0, 6, 100, 0, 0, 1), (90, 3, 6, 0, 3, 100, 0, 0, 1), (4, 100, 64, 0, 3, 100, 0, 0, 0),
    # short headings between the menu and the first paragraph
    (2, 0, 2, 100, 62, 0, 0, 0, 1), (2, 0, 2, 100, 62, 0, 0, 1, 1), (3, 0, 1, 100, 40, 0, 0, 0, 1), (1, 0, 1, 100, 55, 3, 0, 1, 1), (4, 0, 3, 100, 30, 0, 0, 1, 1), (2, 100, 0, 0, 2, 0, 1, 0, 0),
    # a short note, and a long list of links
    (18, 0, 0, 0, 0, 0, 0, 0, 1), (6, 0, 0, 0, 25, 0, 0, 0, 1), (25, 0, 6, 0, 0, 0, 0, 0, 1), (30, 95, 2, 0, 28, 90, 0, 0, 0), (28, 90, 30, 95, 0, 0, 0, 0, 0), (45, 0, 3, 100, 50, 0, 1, 0, 0),
]


@dataclass
class Block:
    words: int
    linked: int
    furniture: bool
    article: bool
    text: str
    named: int = 0  # the innermost element around it that is furniture by its name only; 0 for none

    def running_words(self) -> int:
        """Its words if it is a sentence or more with few links, and not surely furniture."""
        return self.words if self.words >= 10 and 3 * self.linked <= self.words and not self.furniture else 0


@dataclass
class _Element:
    tag: str
    furniture: bool
    article: bool
    named: int


@dataclass
class _Reader:
    """Collects the blocks of one page."""

    blocks: list[Block] = field(default_factory=list)
    pieces: list[tuple[str, bool]] = field(default_factory=list)
    open: list[_Element] = field(default_factory=lambda: [_Element("", False, False, 0)])
    opened: Counter = field(default_factory=Counter)
    around_named: list[int] = field(default_factory=lambda: [0])  # of each such element the next one around it
    links: int = 0

    def end_block(self) -> None:
        text = " ".join("".join(t for t, _ in self.pieces).split())
        if text:
            linked = sum(len(t.split()) for t, in_link in self.pieces if in_link)
            around = self.open[-1]
            words = len(text.split())
            self.blocks.append(Block(words, min(linked, words), around.furniture, around.article, text, around.named))
        self.pieces = []

    def start(self, tag: str, attributes: str) -> None:
        around = self.open[-1]
        names = {n.lower() for value in ATTRIBUTE.findall(attributes) for n in NAME.findall(value)} if attributes else set()
        # An article's own header holds its title.
        own_header = around.article and not around.furniture
        marked = (tag in FURNITURE_ELEMENTS or not names.isdisjoint(FURNITURE_NAMES)) and not (own_header and (tag == "header" or names & FURNITURE_NAMES == {"header"}))
        marked = marked and tag not in ("html", "body", "article", "main")
        furniture = around.furniture or bool(HIDDEN.search(attributes)) or (marked and (tag in ALWAYS_FURNITURE or not names.isdisjoint(ALWAYS_FURNITURE)))
        named = around.named
        if marked and not furniture:
            self.around_named.append(named)
            named = len(self.around_named) - 1
        self.opened[tag] += 1
        self.open.append(_Element(tag, furniture, around.article or tag in ("article", "main"), named))

    def end(self, tag: str) -> None:
        while self.opened[tag]:
            closed = self.open.pop().tag
            self.opened[closed] -= 1
            if closed == tag:
                return

    def settle_names(self) -> None:
        """Decide which elements are furniture as their name says: those that don't hold nearly all running text."""
        own = [0] * len(self.around_named)
        for block in self.blocks:
            own[block.named] += block.running_words()
        inside = own.copy()
        for element in range(len(own) - 1, 0, -1):
            inside[self.around_named[element]] += inside[element]
        outside, furniture = own[0], [False] * len(own)
        for element in range(1, len(own)):
            furniture[element] = furniture[self.around_named[element]] or inside[element] < max(MAIN_WORDS, 4 * outside)
            outside += 0 if furniture[element] else own[element]
        for block in self.blocks:
            block.furniture = block.furniture or furniture[block.named]


def page_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space made single."""
    page, reader, at = page or "", _Reader(), 0
    for found in MARKUP.finditer(page):
        if found.start() > at:
            reader.pieces.append((html.unescape(page[at : found.start()]), reader.links > 0))
        at = found.end()
        if not (tag := (found["tag"] or "").lower()):
            continue
        if tag == "a":
            reader.links = 0 if found["close"] else 1
        elif tag == "br":
            reader.pieces.append((" ", False))
        elif tag not in INLINE:
            reader.end_block()
            reader.links = 0
            if found["close"]:
                reader.end(tag)
            elif tag not in VOID:
                if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and reader.open[-1].tag == tag:
                    reader.end(tag)
                reader.start(tag, found["attributes"])
    reader.pieces.append((html.unescape(page[at:]), reader.links > 0))
    reader.end_block()
    reader.settle_names()
    return reader.blocks


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int):
    """A decision tree by least Gini impurity: a share of ones, or (column, limit, tree up to it, tree above it)."""
    if depth == 0 or labels.min() == labels.max():
        return float(labels.mean())
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, column] <= limit
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, column, float(limit), low
    if best is None:
        return float(labels.mean())
    _, column, limit, low = best
    return column, limit, grow_tree(rows[low], labels[low], depth - 1), grow_tree(rows[~low], labels[~low], depth - 1)


@cache
def block_tree():
    """The tree learned from ``LABELLED_BLOCKS``."""
    table = np.array(LABELLED_BLOCKS, float)
    return grow_tree(table[:, :-1], table[:, -1], depth=6)


def main_text(page: str | None) -> str:
    """The blocks of the main text, joined by line feeds; empty if there are none."""
    blocks, tree = page_blocks(page), block_tree()
    shape = [(0, 0.0), *((b.words, 100.0 * b.linked / b.words) for b in blocks), (0, 0.0)]
    chosen = []
    for before, own, after, block in zip(shape, shape[1:], shape[2:], blocks):
        values, node = (*own, *before, *after, block.furniture, block.article), tree
        while isinstance(node, tuple):
            column, limit, low, high = node
            node = low if values[column] <= limit else high
        if node >= 0.5:
            chosen.append(block.text)
    return "\n".join(chosen)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in ``text_col``, in place of any column of that name.

    A null page counts as empty and gives an empty text.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return pages.withColumn(text_col, extract(F.col(html_col)))
