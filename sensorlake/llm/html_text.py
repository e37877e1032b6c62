"""The main text of web pages, chosen by gradient-boosted trees over DOM nodes.

Every element is described by its subtree's text and link density, the words in
its tag and attributes, its depth and its siblings. The model is trained on a
sample of pages that mark their article, with other parts of the page also
moved into the article so that it learns to leave them out there. The most
likely set of kept elements is then found from the leaves up: below a dropped
element everything is dropped.
"""

from __future__ import annotations

import math
import re

from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.boosting import BoostedTrees

# Pages that the model is trained on, at most.
TRAINING_PAGES = 400

# Words in tags, classes, ids and roles that mark page furniture, and those that mark the article.
FURNITURE = frozenset(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs button comment comments complementary consent "
    "contentinfo cookie cookies dialog discussion disqus footer form header menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo promoted related replies reply respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE = frozenset("article articlebody content entry main maincontent post story".split())
# An element that is an article by its tag, or else by a word in its attributes.
ARTICLE_TAG = r"(?i)</(article|main)\s*>"
ARTICLE_WORD = rf"(?i)<[^>]*\s(class|id|role|itemprop)\s*=[^>]*\b({'|'.join(sorted(ARTICLE))})\b"
HIDDEN = frozenset("head script style noscript template svg iframe select textarea button".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section table td th tr ul".split()
)


class Node:
    __slots__ = ("tag", "own", "up", "children", "depth", "chars", "links", "nodes", "texts")

    def __init__(self, tag: str, words: set[str], up: Node | None):
        self.tag, self.up, self.children, self.depth = tag, up, [], up.depth + 1 if up else 0
        self.own = (len(words & FURNITURE), len(words & ARTICLE))
        self.chars, self.links, self.nodes, self.texts = 0, 0, 1, []


class PageParser(HTMLParser):
    """Builds the tree of elements and the page's text pieces, each with its element and block number."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", set(), None)
        self.order, self.pieces, self.block = [self.root], [], 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.block += 1
            if tag == "p" or tag[0] == "h":
                self._close("p")
        if tag in VOID:
            if tag == "br":
                self.pieces.append((self.at, self.block, " "))
            return
        named = " ".join([tag, *(v or "" for k, v in attrs if k in ("class", "id", "role", "itemprop"))])
        self.at = Node(tag, set(re.findall(r"[a-z]+", named.lower())), self.at)
        self.at.up.children.append(self.at)
        self.order.append(self.at)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.block += 1
        self._close(tag)

    def _close(self, tag):
        node = self.at
        while node.up and node.tag != tag:
            if tag == "p" and node.tag in BLOCKS:
                return
            node = node.up
        if node.up:
            self.at = node.up

    def handle_data(self, data):
        self.pieces.append((self.at, self.block, data))


def parse_page(html: str | None) -> PageParser:
    page = PageParser()
    page.feed(html or "")
    page.close()
    for node, _, text in page.pieces:
        node.chars += len(text.strip())
    for node in reversed(page.order):
        node.links += node.chars if node.tag == "a" else 0
        if node.up:
            node.up.chars += node.chars
            node.up.links += node.links
            node.up.nodes += node.nodes
    return page


def node_features(page: PageParser) -> np.ndarray:
    """One row per element, in page order."""
    rows, above = [], {}
    for node in page.order:
        up = node.up
        furniture, article = above[up] if up else (0, 0)
        above[node] = (furniture + node.own[0], article + node.own[1])
        siblings = len(up.children) if up else 1
        rows.append(
            (
                node.own[0],
                node.own[1],
                furniture,
                article,
                node.tag in HIDDEN,
                node.depth,
                math.log1p(node.chars),
                node.links / (node.chars + 1),
                node.chars / node.nodes,
                node.chars / (up.chars + 1) if up else 1.0,
                siblings,
            )
        )
    return np.array(rows, float)


def marked_labels(page: PageParser) -> np.ndarray:
    """1 for elements of the marked article and for those around it, else 0.

    Where no tag marks an article, words in the elements' attributes do.
    """
    inside, keep = {}, {}
    tagged = any(node.tag in ("article", "main") for node in page.order)
    for node in page.order:
        state = inside[node.up] if node.up else 0
        if node.own[0] or node.tag in HIDDEN:
            state = -1
        elif state == 0 and (node.tag in ("article", "main") if tagged else node.own[1]):
            state = 1
        inside[node] = state
        keep[node] = state == 1
    for node in reversed(page.order):
        if keep[node] and node.up and inside[node.up] >= 0:
            keep[node.up] = True
    return np.array([keep[node] for node in page.order], float)


def with_furniture_inside(html: str, turn: int) -> str:
    """The page once more, with what stands around the article also put into it under another name."""
    around = re.sub(r"(?si)^.*?<body[^>]*>|<(article|main)\b.*</\1\s*>|</body>.*$", " ", html)
    name = sorted(FURNITURE)[turn % len(FURNITURE)]
    return re.sub(ARTICLE_TAG, lambda end: f'<div class="{name}"><p>{around}</p></div>{end[0]}', html)


def train(pages: list[str]) -> BoostedTrees | None:
    """The model learned from pages that mark an article; None without any."""
    parsed = [parse_page(h) for i, p in enumerate(pages) for h in (p, with_furniture_inside(p, i))]
    parsed = [p for p in parsed if marked_labels(p).any()]
    if not parsed:
        return None
    return BoostedTrees().fit(
        np.concatenate([node_features(p) for p in parsed]), np.concatenate([marked_labels(p) for p in parsed])
    )


def chances_by_words(features: np.ndarray) -> np.ndarray:
    """Without a model: everything is likely but what is hidden or lies in furniture."""
    return np.where((features[:, [0, 2, 4]] > 0).any(axis=1), 0.1, 0.9)


def kept_nodes(page: PageParser, chances: np.ndarray) -> set[Node]:
    """The likeliest choice in which no element is kept below a dropped one."""
    chances = np.clip(chances, 1e-6, 1 - 1e-6)
    keep = dict(zip(page.order, np.log(chances).tolist()))
    drop = dict(zip(page.order, np.log1p(-chances).tolist()))
    for node in reversed(page.order):
        if node.up:
            keep[node.up] += max(keep[node], drop[node])
            drop[node.up] += drop[node]
    kept = set()
    for node in page.order:
        if (not node.up or node.up in kept) and keep[node] > drop[node] and node.tag not in HIDDEN:
            kept.add(node)
    return kept


def main_text(html: str | None, model: BoostedTrees | None) -> str:
    """Text of the kept elements: one line per block, white space as single blanks."""
    page = parse_page(html)
    features = node_features(page)
    kept = kept_nodes(page, model.predict(features) if model else chances_by_words(features))
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.pieces:
        if node in kept:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def different_pages(found: DataFrame, most: int) -> list[str]:
    """Up to ``most`` different values of ``html``; only hashes are compared over the whole table."""
    chosen = found.select(F.xxhash64("html").alias("hash")).distinct().orderBy("hash").limit(most)
    pages = found.join(F.broadcast(chosen), F.xxhash64("html") == F.col("hash"))
    return [row["html"] for row in pages.groupBy("hash").agg(F.min("html").alias("html")).orderBy("hash").collect()]


def extract_text(pages: DataFrame, html: str = "html", into: str = "main_text") -> DataFrame:
    """``pages`` with the main text in column ``into``; empty for missing or empty pages.

    Trained on up to ``TRAINING_PAGES`` pages of the table that mark an article;
    if none does, only hidden elements and furniture are left out.
    """
    marked = F.col(html).rlike(ARTICLE_TAG) | F.col(html).rlike(ARTICLE_WORD)
    found = pages.where(marked).select(F.col(html).alias("html"))
    model = train(different_pages(found, TRAINING_PAGES))

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, model) for page in pages], dtype=object)

    return pages.withColumn(into, extracted(F.col(html)))
