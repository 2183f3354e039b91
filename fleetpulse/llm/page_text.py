"""The main text of web pages, by a decision tree over flat blocks of text.

A page is cut into blocks at its block-level tags.  Each block is described by
its own and its neighbours' word counts and link densities, and by the kind of
container it stands in.  A decision tree trained on a small table of labelled
pages tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetpulse.llm.page_samples import PAGES
from fleetpulse.llm.tasks import with_results

# A quotation mark opens a value only right after an equals sign.
ATTRIBUTES = r"(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+"
MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)"
    rf"|<(script|style|noscript|template|svg|iframe|object|textarea|select|title)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({ATTRIBUTES})(?:>|\Z)",
    re.S | re.I,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Containers whose closing tag is expected; paragraphs and list items are often left open.
CONTAINERS = frozenset("article aside body button details dialog div dl fieldset figure footer form header html main menu nav ol section table ul".split())
ASIDE = frozenset("aside button dialog fieldset footer header menu nav".split())
MAIN = frozenset(("article", "main"))
# Containers of the article or the whole page: their class names tell its topics and layout.
WHOLE = frozenset(("article", "body", "html", "main"))
# Class names, ids and roles of what isn't main text.  Every part of a name must fit:
# "has-sidebar" is a layout, and "tag-economy" tells what a post is about.
OTHER_PART = (
    r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|byline|[ck]omm?ent(?!ary)[a-z]*|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|header|login|masthead|menu|"
    r"modal|nav[a-z]*|newsletter|notices?|pagination|pager|popup|promo[a-z]*|related|repl(?:y|ies)|responses?|search|share|sharing|sidebar|signup|social|sponsor[a-z]*|subscribe|"
    r"tags?|toolbar|widget)"
)
BEFORE_PART = r"(?:article|bottom|entry|global|left|main|mobile|page|post|primary|right|secondary|site|sub|top|user)"
AFTER_PART = (
    r"(?:area|articles?|author|bar|block|body|bottom|box|buttons?|cloud|container|content|form|icons?|inner|items?|left|links?|list|main|media|meta|outer|panel|posts?|primary|"
    r"right|secondary|section|slot|text|title|top|unit|wrap|wrapper|[0-9]+)"
)
OTHER_NAMES = re.compile(
    rf"(?:^|\s)(?!tag[-_]+(?!cloud|links?\b|list\b))(?:{BEFORE_PART}[-_]+)*{OTHER_PART}(?:[-_]+(?:{OTHER_PART}|{AFTER_PART}))*(?=\s|$)"
)
MAIN_NAMES = re.compile(r"(?:^|[^a-z])(?:article|content|entry|main|post|story|text|body)(?:[^a-z]|$)")
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# A section of the article with just such an id, and no class or role, is about this topic.
TOPIC = re.compile(r"\s*id\s*=\s*[\"']?(?:header|login|menu|navigation|search|sharing|tags|toolbar|widget)[\"']?\s*", re.I)
FEATURES = ("words", "links", "words before", "links before", "words after", "links after", "in other container", "in main container")
DEPTH = 6


@dataclass
class Block:
    text: str
    words: int
    link_words: int
    other: bool
    main: bool
    form: int


def blocks_of(page: str) -> list[Block]:
    """The page's blocks with text, in page order."""
    out: list[Block] = []
    # Open containers: tag, whether it or one around it isn't main text, whether main text is around, and the form.
    open_tags: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]
    form_words = [0]
    pieces: list[str] = []
    linked: list[str] = []
    in_link = False

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            _, other, main, form = open_tags[-1]
            out.append(Block(text, text.count(" ") + 1, len(html.unescape(" ".join(linked)).split()), other, main, form))
            form_words[form] += out[-1].words
        pieces.clear()
        linked.clear()

    def add(text: str) -> None:
        pieces.append(text)
        if in_link:
            linked.append(text)

    at = 0
    for x in MARKUP.finditer(page):
        if x.start() > at:
            add(page[at : x.start()])
        at = x.end()
        tag = (x[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not x[2]
            elif tag == "br":
                pieces.append(" ")
            continue
        end_block()
        if tag not in CONTAINERS:
            continue
        if x[2]:
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i][0] == tag:
                    del open_tags[i:]
                    in_link = False
                    break
        elif not x[4].endswith("/"):
            _, other, main, form = open_tags[-1]
            if tag == "form":
                form = len(form_words)
                form_words.append(0)
            names = " ".join(a or b or c for a, b, c in NAMES.findall(x[4])).lower() if x[4] else ""
            topic = tag == "section" and main and TOPIC.fullmatch(x[4])
            apart = tag in ASIDE or bool(names and tag not in WHOLE and not topic and OTHER_NAMES.search(names))
            open_tags.append((tag, other or apart, main or tag in MAIN or bool(names and MAIN_NAMES.search(names)), form))
    if at < len(page):
        add(page[at:])
    end_block()
    # Some pages stand in one form as a whole; any other form isn't main text.
    for block in out:
        block.other |= block.form > 0 and 2 * form_words[block.form] <= sum(form_words)
    return out


def describe(blocks: list[Block]) -> np.ndarray:
    """A row of features for each block of one page."""
    own = np.array([(b.words, b.link_words / b.words) for b in blocks], float).reshape(-1, 2)
    around = np.zeros((len(blocks) + 2, 2))
    around[1:-1] = own
    return np.column_stack([own, around[:-2], around[2:], [(b.other, b.main) for b in blocks] or np.zeros((0, 2))])


@dataclass
class Node:
    """Splits on one feature, or decides."""

    main: bool
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def decide(self, rows: np.ndarray) -> np.ndarray:
        if self.low is None or self.high is None:
            return np.full(len(rows), self.main)
        low = rows[:, self.feature] <= self.limit
        out = np.empty(len(rows), bool)
        out[low], out[~low] = self.low.decide(rows[low]), self.high.decide(rows[~low])
        return out


def grow(rows: np.ndarray, main: np.ndarray, depth: int = DEPTH) -> Node:
    """A decision tree by the splits that leave the least Gini impurity."""
    node = Node(bool(2 * main.sum() >= len(main)))
    if depth == 0 or main.all() or not main.any():
        return node
    best = len(main) * main.mean() * (1 - main.mean()) - 1e-9
    for feature in range(rows.shape[1]):
        order = np.argsort(rows[:, feature], kind="stable")
        values, ones = rows[order, feature], np.cumsum(main[order])
        n = np.arange(1, len(main))
        left, right = ones[:-1] / n, (ones[-1] - ones[:-1]) / (len(main) - n)
        cost = np.where(values[1:] > values[:-1], n * left * (1 - left) + (len(main) - n) * right * (1 - right), np.inf)
        if len(cost) and cost.min() < best:
            k = int(cost.argmin())
            best, node.feature, node.limit = cost[k], feature, (values[k] + values[k + 1]) / 2
    if node.feature >= 0:
        low = rows[:, node.feature] <= node.limit
        node.low, node.high = grow(rows[low], main[low], depth - 1), grow(rows[~low], main[~low], depth - 1)
    return node


@lru_cache(1)
def trained_tree() -> Node:
    """The tree for the labelled pages: blocks whose text begins with ``+`` there are main text."""
    pages = [blocks_of(x) for x in PAGES]
    main = np.array([b.text.startswith("+") for page in pages for b in page])
    return grow(np.concatenate([describe(x) for x in pages]), main)


def main_text(tree: Node) -> Callable[[pa.Array], dict]:
    def one(page: str | None) -> str:
        blocks = blocks_of(page or "")
        if not blocks:
            return ""
        return "\n".join(b.text for b, main in zip(blocks, tree.decide(describe(blocks)), strict=True) if main)

    def find(pages: pa.Array) -> dict:
        texts = [one(x) for x in pages.to_pylist()]
        return {"text": pa.array(texts, pa.string()), "n_chars": pa.array([len(x) for x in texts], pa.int64())}

    return find


def extract_text(pages: DataFrame, keep: list[str] | None = None, column: str = "html") -> DataFrame:
    """Each page's main text and its number of characters beside ``row``, the page's own columns.

    Blocks are joined by line ends; white space inside a block becomes one
    space, and character references are decoded.  Null and empty pages, and
    pages without main text, have an empty text.  Repeated rows have equal texts.
    """
    return with_results(pages, lambda: main_text(trained_tree()), "text string, n_chars long", keep, column)
