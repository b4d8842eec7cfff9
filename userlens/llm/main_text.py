"""The main text of web pages, from flat text blocks and a decision tree.

A page is read as a flat list of text blocks.  Each block is described by its
number of words, the share of them inside links, what the elements around it
are called, and the same of the blocks before and after it.  A decision tree
trained on the labelled blocks below tells the article from the rest.

Names of classes mislead at times: the element around a whole page may be
called "content-with-sidebar".  So a name like sidebar does not count for an
element that holds the page's title and most of its running text, and the tree
also learns from the labelled pages without any names, where only the sizes
and links of a block and its neighbours can tell.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from userlens.llm.tokens import other_fields
from userlens.llm.words import byte_slices
from userlens.sources.tables import table_path

#: Elements whose content is never text of the page.
HIDDEN = {"head", "script", "style", "noscript", "template", "svg", "math", "iframe", "object", "select", "textarea",
          "button", "canvas", "audio", "video", "datalist"}
#: Elements that stay within a block of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr", "param"}
#: Elements that browsers close by themselves, so their end is no sign of where they end.
LOOSE = {"p", "li", "dt", "dd", "option", "tr", "td", "th", "thead", "tbody", "tfoot"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
FURNITURE = {"nav", "header", "footer", "aside", "form", "dialog", "menu"}
#: Parts of class names, ids and roles that stand for what surrounds an article, or for the article.
FURNITURE_NAMES = set("""
    ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog disclaimer disqus footer form gdpr header masthead menu modal nav navbar navigation
    newsletter notice notification notifications pager pagination popup promo promoted recommended related reply replies
    respond search share sharing sidebar signup skip social sponsor sponsored subscribe tags toc toolbar warning widget
""".split())
ARTICLE_NAMES = set("article articlebody body content entry main page post story text".split())
WORDS = re.compile(r"[a-z]+")
#: Further versions of each labelled page to learn from.
VARIANTS = 10
#: Words outside links from which a block is running text.
RUNNING_TEXT = 10

#: Labelled blocks of invented pages, one page between blank lines: 1 for main text, the elements around the block
#: with their class names, its words and its linked words.
LABELLED = """
0 nav ul li 1 1
0 nav ul li 2 2
0 nav ul li 1 1
0 div.ad 9 0
1 article h1 9 0
1 article p 62 0
1 article p 3 0
1 article p 120 2
1 article p 1 0
0 footer 8 0

0 header div.logo 3 3
0 header nav a 4 4
0 div.cookie-notice p 31 2
1 main h1 7 0
1 main p 48 1
1 main h2 3 0
1 main p 85 6
1 main ul li 12 0
1 main ul li 6 6
1 main blockquote p 22 0
0 main section.comments h3 2 0
0 main section.comments p 44 0
0 main section.comments p 8 0
0 aside.sidebar h3 2 0
0 aside.sidebar ul li 7 7
0 footer p 15 4

0 div.menu ul li 2 2
0 div.menu ul li 1 1
0 div.breadcrumbs 4 3
1 div.post-content h2 6 0
1 div.post-content p 71 0
1 div.post-content p 14 0
1 div.post-content p 5 0
0 div.post-content div.share 5 5
0 div.related-posts li 8 8
0 div.related-posts li 9 9
0 div.comment-list div 36 0
0 form.search 2 0
0 div.footer 12 2

0 table td 2 2
0 table td 1 1
0 table td 2 2
1 h1 6 0
1 div 90 3
1 div 40 0
1 div 11 0
1 div 65 1
0 div 6 6
0 div 3 2
0 div 4 4

0 ul li 2 2
0 ul li 3 3
1 p 55 0
1 p 8 0
1 p 33 2
1 p 70 0
0 p 5 5
0 p 2 2

0 header.masthead h1 4 4
0 div.newsletter form 14 0
1 article header h1 8 0
1 article section p 39 0
1 article section h3 2 0
1 article section p 2 0
1 article table td 1 0
1 article table td 2 1
1 article section p 4 4
0 article aside.promo p 26 3
1 article section p 77 5
0 article footer.tags 5 5
0 article div.comments p 58 1
0 aside p 49 0
0 footer div 30 12

0 nav 5 5
1 article p 2 0
0 footer 6 1

0 div.banner 12 0
1 div.entry p 18 0
0 div.sidebar p 60 0
0 div.notice p 40 0

0 nav li 1 1
1 main article h1 3 0
1 main article p 5 5
1 main article p 9 0
0 section.related a 6 6

0 div.top 14 0
1 article p 30 0
1 article p 4 0
1 article p 50 2
0 div.lower 25 0
0 div 7 1

1 div 45 0

1 p 150 2

0 nav li 1 1
0 nav li 1 1
1 article h1 11 0
1 article p 75 0
1 article p 1 0
1 article p 9 0
1 article p 120 0
1 article p 1 0
1 article p 14 0
1 article p 1 0
1 article p 22 0
1 article p 5 0
1 article p 103 0
0 footer 11 0

1 div.content h2 10 0
1 div.content p 30 0
1 div.content p 2 0
1 div.content p 6 0
1 div.content p 2 0
1 div.content p 18 0
1 div.content p 3 0
1 div.content p 44 0

1 div 70 1
1 div 3 0
1 div 52 0
0 div 2 2
0 div 3 3
0 div 2 0
0 div 3 3
0 div 2 2

0 div 2 2
0 div 1 1
0 div 3 0
0 div 2 2
1 div 38 0
1 div 2 0
1 div 90 4
0 div 4 4
0 div 2 0
0 div 3 3

0 div p 31 0
1 main p 12 0
1 main div p 45 0
0 section p 40 0
"""


class Block(NamedTuple):
    """A text block with its features, those of its neighbours not yet included."""

    text: str
    words: int
    linked: float
    furniture: int
    article: int
    heading: int


class Element(NamedTuple):
    """An element around blocks, with what it holds: running words (outside links) and titles."""

    parent: int
    tag: str
    names: str
    words: int
    titles: int


def named(names: str, known: set[str]) -> bool:
    return any(word in known for word in WORDS.findall(names.lower()))


def surroundings(elements: list[Element]) -> list[tuple[int, int]]:
    """Whether each element is (within) page furniture, and (within) an article.  Parents come first.

    A header within an article holds its title, so it is part of it.  The
    names of the page as a whole and of articles say nothing about furniture,
    nor do those of an element with a title and most of the page's words.
    """
    found: list[tuple[int, int]] = []
    most = max((e.words for e in elements), default=0) / 2
    for e in elements:
        furniture, article = found[e.parent] if e.parent >= 0 else (0, 0)
        page = e.tag in ("html", "body")
        if e.tag in ("article", "main") or (not page and named(e.names, ARTICLE_NAMES)):
            article = 1
        if e.tag in FURNITURE:
            furniture |= not (e.tag == "header" and article)
        elif not page and e.tag not in ("article", "main") and not (e.titles and e.words > most):
            furniture |= named(e.names, FURNITURE_NAMES)
        found.append((int(furniture), article))
    return found


class BlockReader(HTMLParser):
    """Collects a page's text blocks and the elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, int, int, int]] = []
        self.elements: list[Element] = []
        self.path: list[int] = []
        self.open: Counter[str] = Counter()
        self.hidden = ""
        self.heading = self.links = self.title = 0
        self.parts: list[str] = []
        self.linked = self.words = self.titles = 0

    def end_block(self) -> None:
        words = " ".join("".join(self.parts).split())
        if words:
            n = words.count(" ") + 1
            self.found.append((words, n, self.linked, self.heading, self.path[-1] if self.path else -1))
            self.words += max(0, n - self.linked)
            self.titles += self.title and self.linked < n
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden and not (self.hidden == "head" and tag == "body"):
            return
        self.hidden = ""
        if tag in HIDDEN:
            self.hidden = tag
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE:
            self.end_block()
            self.links = 0
            self.heading, self.title = int(tag in HEADINGS), int(tag == "h1")
            if tag not in VOID and tag not in LOOSE:
                names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
                self.elements.append(Element(self.path[-1] if self.path else -1, tag, names, self.words, self.titles))
                self.path.append(len(self.elements) - 1)
                self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.hidden = "" if tag == self.hidden else self.hidden
        elif tag == "a":
            self.links = 0
        elif tag not in INLINE:
            self.end_block()
            self.heading = self.title = 0
            while self.open[tag]:
                if self.leave_element() == tag:
                    break

    def leave_element(self) -> str:
        """Close the innermost element: what it holds came since it was opened."""
        place = self.path.pop()
        e = self.elements[place]
        self.elements[place] = e._replace(words=self.words - e.words, titles=self.titles - e.titles)
        self.open[e.tag] -= 1
        return e.tag

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.linked += self.links and len(data.split())

    def blocks(self) -> list[Block]:
        """All blocks, once the page is read to its end."""
        self.end_block()
        while self.path:
            self.leave_element()
        around = [*surroundings(self.elements), (0, 0)]
        return [Block(text, n, min(1.0, linked / n), *around[place], heading) for text, n, linked, heading, place in self.found]


def page_blocks(html: str) -> list[Block]:
    """The page's text blocks in order, white space in each turned into single spaces."""
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    return reader.blocks()


def block_features(blocks: list[Block]) -> np.ndarray:
    """A row per block: its own features and those of the blocks before and after it.

    The last own feature tells whether the page has an article that the
    block is not part of.
    """
    own = np.array([block[1:] for block in blocks], float).reshape(-1, 5)
    own = np.column_stack([own, (own[:, 3] == 0) & (own[:, 3] == 1).any()])
    edge = np.zeros((1, 6))
    return np.hstack([own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:]])


def labelled_blocks(seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the labelled table.

    Each page comes as it is, and several times with other sizes of its
    blocks, half of these without the names around them.  Running text that
    only its name tells from an article, such as a comment, is then left out.
    """
    rng = np.random.default_rng(seed)
    features, labels = [], []
    for page in LABELLED.strip().split("\n\n"):
        lines = [line.split() for line in page.split("\n")]
        for variant in range(1 + VARIANTS):
            blocks, telling = [], []
            for label, *path, words, linked in lines:
                around = (0, 0)
                for tag, _, names in (x.partition(".") for x in path):
                    if tag not in LOOSE and variant % 2 == 0:
                        outer = Element(-1, "article" if around[1] else "div", "", 0, 0)
                        around = tuple(map(max, around, surroundings([outer, Element(0, tag, names, 0, 0)])[1]))
                size = max(1, round(int(words) * (rng.uniform(0.6, 1.6) if variant else 1)))
                blocks.append(Block("", size, int(linked) / int(words), *around, int(path[-1] in HEADINGS)))
                telling.append(variant % 2 == 0 or label == "1" or int(words) - int(linked) < RUNNING_TEXT)
            features.append(block_features(blocks)[telling])
            labels += [int(line[0]) for line, kept in zip(lines, telling, strict=True) if kept]
    return np.vstack(features), np.array(labels)


def grow_tree(features: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | bool:
    """A leaf's answer, or (feature, limit, tree up to the limit, tree above it), split where Gini impurity falls most."""
    if depth == 0 or labels.min() == labels.max():
        return bool(labels.mean() >= 0.5)
    best = (labels.var() * len(labels) - 1e-9, None)
    for feature in range(features.shape[1]):
        values = np.unique(features[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = features[:, feature] <= limit
            best = min(best, (labels[low].var() * low.sum() + labels[~low].var() * (~low).sum(), (feature, limit)),
                       key=lambda x: x[0])
    if best[1] is None:
        return bool(labels.mean() >= 0.5)
    feature, limit = best[1]
    low = features[:, feature] <= limit
    return feature, limit, grow_tree(features[low], labels[low], depth - 1), grow_tree(features[~low], labels[~low], depth - 1)


def classify(tree: tuple | bool, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if row[feature] <= limit else high
    return tree


def main_text(html: str, tree: tuple | bool) -> str:
    """The blocks that the tree takes for main text, joined by single spaces."""
    blocks = page_blocks(html)
    return " ".join(b.text for b, row in zip(blocks, block_features(blocks).tolist(), strict=True) if classify(tree, row))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Every row's other columns with ``text`` and ``n_chars``, its length in characters.

    Pages that are NULL or empty or have no main text give an empty text.
    Broken markup is read as far as it goes.  Repeated rows stay.  Input
    columns named text or n_chars are replaced.
    """
    new = [StructField("text", StringType()), StructField("n_chars", LongType())]
    others = other_fields(pages, html, [f.name for f in new])
    kept = [f.name for f in others]
    tree = grow_tree(*labelled_blocks())

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in byte_slices(batch, html):
                texts = [main_text(page or "", tree) for page in rows.column(html).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*[rows.column(c) for c in kept], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    [*kept, *[f.name for f in new]])

    return pages.select(*[f"`{c}`" for c in kept], html).mapInArrow(extract, StructType([*others, *new]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(spark.read.parquet(table_path(folder, "pages")).select("page_id", "url", "html"))
