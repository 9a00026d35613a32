"""The main text of web pages: flat text blocks, kept or dropped by a decision tree.

A page is read as a flat list of text blocks, one between any two block-level tags. Each
block has its number of words and the share of them inside links; with those of the blocks
before and after it, and whether it stands in an article or in a part that never holds main
text (menu, footer, form, advert, comments), a decision tree decides if it is main text. The
tree is trained by Spark on :data:`LABELLED_PAGES`, a small table of labelled blocks.

A null page, or one without main text, gives an empty text. Pages are read one by one: null
ids, repeated rows and further columns change nothing for the others. Unclosed tags, cut-off
pages and markup inside scripts are allowed for.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Where a block stands. A main part inside a wrapper that only seems to be a side part is an article all the same.
ARTICLE, PLAIN, ASIDE, WRAPPER = 1, 0, -1, -2

#: Invented pages for training: (place, words, share of words in links, main text or not) per block, in page order.
LABELLED_PAGES = (
    # a news page with semantic tags
    [(-1, 1, 1.0, 0), (-1, 1, 1.0, 0), (-1, 2, 1.0, 0), (-1, 9, 0.0, 0), (1, 8, 0.0, 1), (1, 64, 0.0, 1), (1, 120, 0.03, 1), (1, 3, 0.0, 1), (1, 41, 0.0, 1), (-1, 14, 0.1, 0)],
    # a very short article
    [(-1, 3, 1.0, 0), (-1, 12, 0.0, 0), (1, 2, 0.0, 1), (1, 1, 0.0, 1), (-1, 9, 0.0, 0)],
    # an article with linked lines and a comment section
    [(-1, 2, 1.0, 0), (1, 5, 0.0, 1), (1, 1, 1.0, 1), (1, 30, 0.5, 1), (1, 6, 1.0, 1), (1, 80, 0.0, 1), (-1, 45, 0.0, 0), (-1, 60, 0.0, 0), (-1, 150, 0.02, 0)],
    # long notices around an article
    [(-1, 70, 0.1, 0), (-1, 35, 0.0, 0), (1, 10, 0.0, 1), (1, 210, 0.0, 1), (1, 18, 0.0, 1), (-1, 90, 0.0, 0)],
    # a plain page without semantic tags: link rows, heading, paragraphs, link rows
    [(0, 1, 1.0, 0), (0, 1, 1.0, 0), (0, 2, 1.0, 0), (0, 7, 0.0, 1), (0, 55, 0.0, 1), (0, 80, 0.05, 1), (0, 4, 0.0, 1), (0, 61, 0.0, 1), (0, 3, 1.0, 0), (0, 2, 1.0, 0), (0, 5, 0.4, 0)],
    # a plain page with short lines between paragraphs
    [(0, 3, 1.0, 0), (0, 25, 0.0, 1), (0, 2, 0.0, 1), (0, 33, 0.0, 1), (0, 12, 0.0, 1), (0, 28, 0.1, 1), (0, 4, 0.8, 0), (0, 3, 1.0, 0)],
    # a plain list of links with captions
    [(0, 2, 1.0, 0), (0, 6, 0.7, 0), (0, 3, 1.0, 0), (0, 2, 0.0, 0), (0, 4, 1.0, 0), (0, 3, 0.0, 0), (0, 5, 1.0, 0), (0, 30, 0.9, 0), (0, 22, 0.6, 0)],
    # one paragraph alone
    [(0, 40, 0.0, 1)],
    [(0, 15, 0.0, 1), (0, 18, 0.0, 1)],
    # short titles between links and paragraphs
    [(0, 1, 1.0, 0), (0, 2, 0.0, 1), (0, 40, 0.0, 1), (0, 50, 0.0, 1), (0, 1, 1.0, 0)],
    [(0, 3, 1.0, 0), (0, 4, 0.0, 1), (0, 70, 0.0, 1), (0, 2, 1.0, 0), (0, 3, 0.0, 0), (0, 2, 1.0, 0)],
    [(0, 2, 1.0, 0), (0, 3, 0.0, 1), (0, 25, 0.1, 1), (0, 45, 0.0, 1), (0, 4, 1.0, 0), (0, 1, 0.0, 0)],
    # a copyright line after links
    [(0, 90, 0.0, 1), (0, 2, 1.0, 0), (0, 3, 1.0, 0), (0, 6, 0.0, 0)],
)
FEATURES = ["place", "words", "links", "words_before", "links_before", "words_after", "links_after"]

_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_CONTAINERS = frozenset("article aside button details dialog div fieldset footer form header li main menu nav ol section select table ul".split())
_ASIDES = frozenset("aside button dialog fieldset footer form menu nav select".split())
#: Words in a class, id or role that mark parts without main text.
_ASIDE_NAMES = re.compile(
    r"(?<![a-z])(?<!has[-_])(?<!with[-_])(?<!no[-_])(ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|login|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo|recommended|related|replies|search|share|sharing|"
    r"sidebar|signup|social|sponsored|sponsor|subscribe|toolbar|widget)(?![a-z])", re.I)
_COMMENT_NAMES = re.compile(r"(?<![a-z])(comments?|repl(y|ies))(?![a-z])", re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|template|noscript|iframe|svg)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?][^>]*+>""", re.I | re.S)


def _place(tag: str, attributes: str, around: int) -> int:
    """Where the text of a container stands, given where the container stands."""
    if around == ASIDE:
        return ASIDE
    names = " ".join(x for m in _NAMED.findall(attributes) for x in m) if "=" in attributes else ""
    if tag in ("article", "main"):
        return ASIDE if _COMMENT_NAMES.search(names) else ARTICLE
    if _ASIDE_NAMES.search(names) or tag in _ASIDES - {"form"} or (tag == "header" and around != ARTICLE):
        return ASIDE
    return WRAPPER if tag == "form" and around != ARTICLE else ASIDE if tag == "form" else around


def blocks(page: str) -> list[tuple[str, int, int, float]]:
    """The text blocks of a page in order: text, place, words, share of words in links."""
    found, open_tags, place, link = [], [], PLAIN, False
    text: list[str] = []
    linked: list[str] = []

    def close() -> None:
        words = "".join(text).split()
        if words:
            n_linked = len("".join(linked).split())
            found.append((" ".join(words), max(place, ASIDE), len(words), min(1.0, n_linked / len(words))))
        text.clear()
        linked.clear()

    def add(piece: str) -> None:
        piece = html.unescape(piece) if "&" in piece else piece
        text.append(piece)
        if link:
            linked.append(piece)

    at = 0
    for tag in _TAG.finditer(page):
        if tag.start() > at:
            add(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            link = not tag[2]
            linked.append(" ")
        elif name == "br":
            add(" ")
        elif name in _BLOCKS or name in _CONTAINERS:
            close()
            link = False
            if name in _CONTAINERS:
                if not tag[2]:
                    open_tags.append((name, place))
                    place = _place(name, tag[4], place)
                elif any(name == x for x, _ in open_tags):
                    while True:
                        last, place = open_tags.pop()
                        if last == name:
                            break
    if at < len(page) and not page.startswith("<", at):
        add(page[at:])
    close()
    return found


def features(sizes: list[tuple[int, int, float]]) -> list[tuple[float, ...]]:
    """Each block's place, words and link share with those of its neighbours (0 beyond the page)."""
    padded = [(0, 0, 0.0), *sizes, (0, 0, 0.0)]
    return [(*now, *before[1:], *after[1:]) for before, now, after in zip(padded, padded[1:], padded[2:])]


def train(spark: SparkSession, pages: tuple = LABELLED_PAGES) -> tuple:
    """The decision tree as nested (feature, threshold, at most, above), with a truth value at each leaf."""
    rows = [(*map(float, f), float(b[3])) for page in pages for f, b in zip(features([b[:3] for b in page]), page)]
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(spark.createDataFrame(rows, [*FEATURES, "label"]).coalesce(1))
    root = DecisionTreeClassifier(maxDepth=8, maxBins=128, seed=1).fit(table)._call_java("rootNode")

    def read(node) -> tuple | bool:
        if node.subtreeDepth() == 0:
            return node.prediction() > 0.5
        return node.split().featureIndex(), node.split().threshold(), read(node.leftChild()), read(node.rightChild())

    return read(root)


def main_text(page: str | None, tree: tuple) -> str:
    """The blocks that the tree takes for main text, one on each line."""
    found, kept = blocks(page or ""), []
    for (text, *_), values in zip(found, features([b[1:] for b in found])):
        node = tree
        while not isinstance(node, bool):
            feature, threshold, low, high = node
            node = low if values[feature] <= threshold else high
        if node:
            kept.append(text)
    return "\n".join(kept)


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in ``text_col``."""
    tree = train(pages.sparkSession)

    @F.pandas_udf("string")
    def read(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([main_text(page if isinstance(page, str) else None, tree) for page in part], dtype=object)

    return pages.withColumn(text_col, read(F.col(html_col).cast("string")))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = extract(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
