"""Main text of web pages: flat text blocks, kept or dropped by a small decision tree.

A page is a row of text blocks. Each is described by its own word count and link density, those
of the blocks before and after it, and where it stands (in an article, in page furniture). The
tree is trained on the labelled table below and applied to every block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

#: Labelled blocks, invented: furniture, article, heading, words and link density of the block,
#: of the one before and of the one after; last, whether it is main text.
LABELLED = (
    # Articles marked as such.
    (0, 1, 1, 6, 0.0, 9, 0.0, 60, 0.0, 1),
    (0, 1, 1, 3, 0.0, 6, 1.0, 12, 0.0, 1),
    (0, 1, 0, 60, 0.0, 6, 0.0, 45, 0.0, 1),
    (0, 1, 0, 4, 0.0, 45, 0.0, 70, 0.0, 1),
    (0, 1, 0, 1, 0.0, 30, 0.0, 8, 0.0, 1),
    (0, 1, 0, 8, 0.0, 70, 0.0, 7, 0.1, 1),
    (0, 1, 0, 25, 0.3, 40, 0.0, 30, 0.0, 1),
    (0, 1, 0, 2, 1.0, 25, 0.0, 40, 0.0, 1),
    (0, 1, 0, 120, 0.0, 2, 0.0, 5, 0.2, 1),
    (0, 1, 0, 10, 0.0, 50, 0.0, 3, 1.0, 1),
    (0, 1, 0, 70, 0.0, 50, 0.0, 2, 1.0, 1),
    (0, 1, 0, 3, 0.0, 2, 1.0, 1, 1.0, 1),
    (0, 1, 0, 15, 0.0, 1, 1.0, 40, 0.0, 1),
    (0, 1, 0, 2, 1.0, 12, 0.5, 3, 1.0, 1),
    (0, 1, 1, 4, 0.0, 1, 1.0, 2, 1.0, 1),
    (0, 1, 0, 5, 0.0, 5, 0.0, 70, 0.0, 1),
    (0, 1, 0, 2, 0.0, 3, 0.0, 2, 0.0, 1),
    (0, 1, 0, 6, 0.0, 8, 0.0, 6, 0.4, 1),
    # Pages without such a mark: long blocks, short ones between them, headings above them.
    (0, 0, 0, 80, 0.0, 7, 0.0, 55, 0.0, 1),
    (0, 0, 0, 55, 0.05, 80, 0.0, 35, 0.0, 1),
    (0, 0, 0, 35, 0.1, 55, 0.0, 4, 1.0, 1),
    (0, 0, 0, 24, 0.0, 35, 0.0, 40, 0.0, 1),
    (0, 0, 0, 6, 0.0, 60, 0.0, 50, 0.0, 1),
    (0, 0, 0, 3, 0.0, 40, 0.0, 64, 0.0, 1),
    (0, 0, 0, 1, 0.0, 30, 0.0, 45, 0.0, 1),
    (0, 0, 0, 2, 0.0, 25, 0.0, 3, 0.0, 1),
    (0, 0, 0, 3, 0.0, 2, 0.0, 3, 0.0, 1),
    (0, 0, 0, 2, 0.0, 4, 0.0, 35, 0.0, 1),
    (0, 0, 0, 70, 0.0, 50, 0.0, 2, 1.0, 1),
    (0, 0, 0, 21, 0.0, 45, 0.0, 1, 1.0, 1),
    (0, 0, 0, 48, 0.0, 1, 1.0, 1, 1.0, 1),
    (0, 0, 0, 24, 0.0, 3, 0.0, 2, 0.0, 1),
    (0, 0, 0, 19, 0.0, 2, 1.0, 5, 0.0, 1),
    (0, 0, 0, 22, 0.0, 1, 0.0, 24, 0.0, 1),
    (0, 0, 1, 7, 0.0, 2, 1.0, 80, 0.0, 1),
    (0, 0, 1, 4, 0.0, 44, 0.0, 52, 0.0, 1),
    (0, 0, 1, 5, 0.0, 3, 0.0, 30, 0.0, 1),
    (0, 0, 0, 7, 0.0, 1, 1.0, 2, 1.0, 0),
    (0, 0, 0, 9, 0.0, 6, 1.0, 5, 0.0, 0),
    (0, 0, 0, 3, 0.0, 2, 0.0, 4, 0.5, 0),
    (0, 0, 0, 2, 1.0, 2, 1.0, 2, 1.0, 0),
    (0, 0, 0, 1, 1.0, 60, 0.0, 1, 1.0, 0),
    (0, 0, 0, 12, 0.9, 50, 0.0, 11, 0.9, 0),
    (0, 0, 0, 40, 0.8, 30, 0.0, 45, 0.7, 0),
    (0, 0, 1, 2, 0.0, 3, 1.0, 4, 1.0, 0),
    (0, 0, 1, 2, 1.0, 2, 1.0, 3, 1.0, 0),
    # Menus, headers, footers, sidebars, notices, adverts, forms and comments.
    (1, 0, 0, 1, 1.0, 0, 0.0, 1, 1.0, 0),
    (1, 0, 0, 9, 0.0, 1, 1.0, 6, 0.0, 0),
    (1, 0, 0, 60, 0.0, 40, 0.0, 50, 0.0, 0),
    (1, 0, 0, 30, 0.0, 70, 0.0, 0, 0.0, 0),
    (1, 0, 1, 3, 0.0, 60, 0.0, 40, 0.0, 0),
    (1, 1, 0, 45, 0.0, 60, 0.0, 30, 0.0, 0),
    (1, 1, 0, 4, 0.5, 50, 0.0, 60, 0.0, 0),
    (1, 1, 1, 2, 0.0, 80, 0.0, 20, 0.0, 0),
)

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span"
    " strike strong sub sup time tt u var wbr br img".split()
)
_UNSEEN = frozenset("head script style title template noscript button select textarea svg iframe".split())
#: What may stand in a head. Anything else ends it, since its end tag may be left out.
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
_FURNITURE = frozenset("nav footer aside menu dialog header".split())
#: What ends a button that was left open.
_ENDS_BUTTON = frozenset("article main section p h1 h2 h3 h4 h5 h6".split())
#: Parts of class names, ids and roles that page furniture goes by.
_HINT = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo"
    r"|cookies?|disqus|footer|gdpr|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination"
    r"|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar"
    r"|widgets?)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names that tell what a page has or what state it is in, not what the element is.
_STATE = re.compile(
    r"(?:\S*[_-])?(?:has|no|with|without)[_-]\S+|\S+[_-](?:open|opened|closed|enabled|disabled|on|off)(?!\S)",
    re.IGNORECASE,
)


class Block(NamedTuple):
    text: str
    furniture: bool
    article: bool
    heading: bool
    link_density: float


class _Blocks(HTMLParser):
    """Collects the text blocks of one page. Inline elements do not end a block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[list[str]] = []  # block elements: tag, what they stand for
        self.around: list[list[list[str]]] = []  # of each block: the open elements with a hint
        self.told = False  # whether an article has had running text
        self.parts: list[str] = []
        self.linked: list[str] = []
        self.in_link = False

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            kinds = {kind for _, kind in self.open}
            linked = sum(len(x.split()) for x in self.linked)
            tag = self.open[-1][0] if self.open else ""
            heading = bool(re.fullmatch("h[1-6]", tag))
            self.told |= "article" in kinds and not heading and not kinds & {"furniture", "hinted"}
            self.around.append([x for x in self.open if x[1] == "hinted"])
            self.blocks.append(
                Block(
                    text,
                    "furniture" in kinds,
                    "article" in kinds,
                    heading,
                    min(1.0, linked / len(text.split())),
                )
            )
        self.parts, self.linked = [], []

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self.end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag == "a":
            self.in_link = True
        if tag in _INLINE:
            return
        self.flush()
        self.in_link = False
        if tag in _VOID:
            return
        if self.open and (self.open[-1][0] == "p" or self.open[-1][0] == "button" and tag in _ENDS_BUTTON):
            self.open.pop()  # a block ends an open paragraph
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        hinted = _HINT.search(_STATE.sub(" ", names))
        in_article = any(kind == "article" for _, kind in self.open)
        kind = ""
        if tag in _UNSEEN:
            kind = "unseen"
        elif tag in ("article", "main"):
            kind = "article"
            if not self.told and (tag == "main" or not hinted):
                self.cancel_hints()
        elif tag in _FURNITURE and not (tag == "header" and in_article):
            kind = "furniture"
        elif hinted or tag == "form":
            kind = "hinted"
        if tag == "h1":
            self.cancel_forms()
        if tag not in ("html", "body"):
            self.open.append([tag, kind])

    def cancel_hints(self) -> None:
        """What is around the page's main article is no furniture, whatever its name.

        Later articles may be teasers or comments, and so may those with a hint of their own.
        """
        for element in self.open:
            if element[1] == "hinted":
                element[1] = ""

    def cancel_forms(self) -> None:
        """A form around the page's main heading is no furniture: some frameworks put one around every page."""
        for element in self.open:
            if element[0] == "form":
                element[1] = ""

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Of the elements that hide text, only drawings can end in their start tag.
        if tag != "svg":
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag in _INLINE:
            return
        self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if any(kind == "unseen" for _, kind in self.open):
            return
        self.parts.append(data)
        if self.in_link:
            self.linked.append(data)


def page_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order; white space inside a block is one space."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    # A hint may have been cancelled after the block.
    return [
        x._replace(furniture=x.furniture or any(kind == "hinted" for _, kind in around))
        for x, around in zip(parser.blocks, parser.around, strict=True)
    ]


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row per block, with the columns of the labelled table."""
    own = np.array([(len(x.text.split()), x.link_density) for x in blocks], float)
    padded = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    place = np.array([x[1:4] for x in blocks], float)
    return np.hstack([place, own, padded[:-2], padded[2:]])


class Node(NamedTuple):
    """Rows with ``features[column] <= limit`` go to `low`; leaves have equal sides."""

    column: int
    limit: float
    low: Node | bool
    high: Node | bool


def grow_tree(features: np.ndarray, labels: np.ndarray) -> Node | bool:
    """A decision tree that splits by least Gini impurity until its leaves are pure."""
    if labels.all() or not labels.any():
        return bool(labels[0])
    best = None
    for column in range(features.shape[1]):
        values = np.unique(features[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = features[:, column] <= limit
            cost = sum(s.sum() * labels[s].mean() * (1 - labels[s].mean()) for s in (low, ~low))
            if best is None or cost < best[0] - 1e-12:
                best = cost, column, limit, low
    if best is None:  # equal rows with both labels
        return bool(labels.mean() >= 0.5)
    _, column, limit, low = best
    sides = [grow_tree(features[s], labels[s]) for s in (low, ~low)]
    return Node(column, float(limit), *sides)


def is_main(tree: Node | bool, row: list[float]) -> bool:
    while isinstance(tree, Node):
        tree = tree.low if row[tree.column] <= tree.limit else tree.high
    return tree


def extract_text(html: str | None, tree: Node | bool) -> str:
    """The main text of a page, its blocks joined by an empty line; empty without any."""
    blocks = page_blocks(html or "")
    if not blocks:
        return ""
    rows = block_features(blocks).tolist()
    return "\n\n".join(x.text for x, row in zip(blocks, rows, strict=True) if is_main(tree, row))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its ``n_chars`` for every row of `pages`."""
    table = np.array(LABELLED, float)
    tree = grow_tree(table[:, :-1], table[:, -1] > 0)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = pd.Series([extract_text(x, tree) for x in batch.html], batch.index, dtype=object)
            yield batch[["page_id", "url"]].assign(text=text, n_chars=[len(x) for x in text])

    schema = "page_id bigint, url string, text string, n_chars bigint"
    return pages.select("page_id", "url", "html").mapInPandas(extract, schema)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
