"""Main text of web pages from flat text blocks and a decision tree.

A page is read as a flat row of text blocks. A block is described by its number
of words and the share of them in links, the same of the blocks before and
after it, and whether it stands in an element that is marked as the page's
content or as something beside it. A decision tree, trained on a small table of
labelled blocks, says which blocks belong to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled blocks: words and link density of the block before, of the block
# itself and of the one after it; place (1: in the content element, -1: in an
# element beside it, 0: neither); whether it belongs to the article.
LABELLED_BLOCKS = """
 0 0.0    6 0.0    60 0.0   1  1
 6 0.0   60 0.0    45 0.1   1  1
60 0.0    2 0.0    30 0.0   1  1
30 0.0    1 0.0     0 0.0   1  1
 1 1.0    9 0.0    80 0.0   1  1
80 0.0   12 0.9    40 0.0   1  1
 4 0.0    3 1.0     5 0.0   1  1
12 0.1  150 0.0     1 0.0   1  1
 0 0.0    1 1.0     1 1.0  -1  0
 1 1.0    1 1.0     1 1.0  -1  0
 1 1.0   12 0.0     8 0.0  -1  0
 8 0.0   40 0.0    60 0.0  -1  0
50 0.0   90 0.0    70 0.0  -1  0
60 0.0    9 0.1     0 0.0  -1  0
70 0.0   35 0.2    20 0.0  -1  0
20 0.0    5 0.0     6 0.0  -1  0
 0 0.0    8 0.0    55 0.0   0  1
 8 0.0   55 0.0    70 0.0   0  1
55 0.0   70 0.1    25 0.0   0  1
70 0.1   25 0.0    48 0.0   0  1
48 0.0    6 0.0    52 0.0   0  1
52 0.0   33 0.2     2 1.0   0  1
40 0.0    4 0.0    62 0.0   0  1
 0 0.0   12 0.0    11 0.0   0  1
12 0.0   11 0.0    14 0.0   0  1
11 0.0   14 0.1    12 0.0   0  1
 9 0.0   10 0.0     8 0.0   0  1
14 0.0   12 0.0     0 0.0   0  1
12 0.0    8 0.0     0 0.0   0  1
60 0.0    9 0.0     0 0.0   0  1
13 0.0    7 0.0     0 0.0   0  1
12 0.0    6 0.0     2 1.0   0  1
14 0.0    5 0.0     0 0.0   0  1
15 0.0   10 0.0     2 1.0   0  1
 3 1.0   13 0.0    12 0.0   0  1
 2 1.0   24 0.0    44 0.1   0  1
 0 0.0    2 1.0     1 1.0   0  0
 1 1.0    3 1.0     2 1.0   0  0
 2 1.0    2 0.9     4 1.0   0  0
 3 1.0    5 0.0     2 1.0   0  0
 2 1.0    6 0.0     3 0.0   0  0
33 0.2    2 1.0     3 1.0   0  0
 3 0.0    5 0.2     0 0.0   0  0
60 0.0    8 0.8     9 0.7   0  0
 9 0.7   18 0.9     6 1.0   0  0
 5 0.0    4 0.0     3 0.0   0  0
"""

FLOW_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr html li main nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
CONTENT_TAGS = frozenset({"article", "main"})
BESIDE_TAGS = frozenset("nav aside footer form dialog fieldset menu".split())
HIDDEN_TAGS = frozenset("script style noscript template svg title textarea select button iframe object canvas audio video".split())
# Words in the class, id or role of elements that stand beside the content. A name such as "has-sidebar" or
# "content-sidebar-wrap" tells how a page is laid out and may well surround the article.
LAYOUT_WORDS = frozenset("has with without no custom content main primary layout".split())
BESIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu "
    "modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split())
# Elements whose names describe the whole page.
PAGE_TAGS = frozenset({"html", "body"})
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())


def names_beside(attrs: list[tuple[str, str | None]]) -> set[str]:
    """The words that mark an element as one beside the content."""
    names = [re.findall("[a-z]+", name) for key, value in attrs if key in ("class", "id", "role") for name in (value or "").lower().split()]
    return {word for words in names if not LAYOUT_WORDS.intersection(words) or len(words) == 1 for word in words
            if word in BESIDE_NAMES or word == "header"}


class BlockReader(HTMLParser):
    """Collects the text blocks of a page as (text, words, words in links, place)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, int]] = []
        self.parts: list[str] = []
        self.linked, self.link, self.hidden = 0, 0, ""

    def _place(self) -> int:
        return self.open[-1][1] if self.open else 0

    def end_block(self) -> None:
        words = "".join(self.parts).split()
        if words:
            self.blocks.append((" ".join(words), len(words), min(self.linked, len(words)), self._place()))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            return
        if tag in HIDDEN_TAGS:
            self.hidden = tag
        elif tag == "a":
            self.link += 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag in FLOW_TAGS:
            self.end_block()
            if tag not in VOID_TAGS:
                names = set() if tag in PAGE_TAGS else names_beside(attrs)
                place = self._place()
                if tag in BESIDE_TAGS or names - {"header"} or (place <= 0 and (tag == "header" or "header" in names)):
                    place = -1
                elif tag in CONTENT_TAGS and place == 0:
                    place = 1
                if tag not in ("p", "li", "html", "body") or place != self._place():
                    self.open.append((tag, place))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS or tag not in HIDDEN_TAGS:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.hidden = "" if tag == self.hidden else self.hidden
        elif tag == "a":
            self.link = max(0, self.link - 1)
        elif tag in FLOW_TAGS:
            self.end_block()
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k][0] == tag:
                    del self.open[k:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.link:
                self.linked += len(data.split())


def page_blocks(html: str) -> list[tuple[str, int, int, int]]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.blocks


def block_features(blocks: list[tuple[str, int, int, int]]) -> np.ndarray:
    """Words and link density before, here and after, and the place, of each block."""
    own = np.array([(words, linked / words) for _, words, linked, _ in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    place = np.array([b[3] for b in blocks], float).reshape(-1, 1)
    return np.hstack((np.vstack((edge, own[:-1])), own, np.vstack((own[1:], edge)), place))


def grow_tree(features: np.ndarray, labels: np.ndarray) -> tuple | float:
    """A decision tree: (feature, threshold, tree up to it, tree above it), or the share of label 1 in a leaf."""
    share = float(labels.mean())
    best = (2 * len(labels) * share * (1 - share) - 1e-9, None)
    for feature in reversed(range(features.shape[1])):
        values = np.unique(features[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = features[:, feature] <= threshold
            impurity = sum(2 * len(y) * y.mean() * (1 - y.mean()) for y in (labels[low], labels[~low]))
            if impurity < best[0]:
                best = (impurity, (feature, float(threshold), low))
    if best[1] is None:
        return share
    feature, threshold, low = best[1]
    return feature, threshold, grow_tree(features[low], labels[low]), grow_tree(features[~low], labels[~low])


def in_article(tree: tuple | float, features: np.ndarray) -> np.ndarray:
    """Which rows of ``features`` the tree takes for parts of the article."""
    if not isinstance(tree, tuple):
        return np.full(len(features), tree >= 0.5)
    feature, threshold, low, high = tree
    return np.where(features[:, feature] <= threshold, in_article(low, features), in_article(high, features))


def labelled_tree(table: str = LABELLED_BLOCKS) -> tuple | float:
    """The tree grown from a table of labelled blocks and from the same blocks in a content element, which all belong to the article."""
    rows = np.array([line.split() for line in table.strip().splitlines()], float)
    inside = rows.copy()
    inside[:, -2:] = 1
    rows = np.vstack((rows, inside))
    return grow_tree(rows[:, :-1], rows[:, -1])


def main_text(html: str, tree: tuple | float) -> str:
    """The article's blocks in page order, one a line."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    return "\n".join(b[0] for b, chosen in zip(blocks, in_article(tree, block_features(blocks))) if chosen)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Every row's ``page_id``, ``url``, main ``text`` and its length ``n_chars`` in code points.

    Null and empty pages, and pages without an article, have an empty text.
    Repeated rows are all returned. Other columns are ignored; an empty table
    gives an empty result.
    """
    tree = labelled_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", tree) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col(id_col).cast("long"), F.col(url_col).cast("string"), F.col(html_col)) \
        .mapInArrow(extract, "page_id long, url string, text string, n_chars long")
