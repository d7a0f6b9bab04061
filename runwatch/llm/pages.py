"""Main text of web pages: flat text blocks, classified by their length and links and those of their neighbours."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

from runwatch.llm.tables import map_arrow

# Elements that begin and end a block of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split())
HIDDEN = set("head title script style noscript template svg canvas iframe object select textarea button".split())
# Elements, and words in classes, ids and roles, that mark what surrounds an article.
ASIDE = set("nav header footer aside form menu dialog".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disqus footer header "
    "menu modal nav navbar navigation newsletter notice popup promo related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# Those of them for what readers write, which can be longer than the article.
READERS = set("comment comments disqus replies".split())
HOLDS = ("has-", "with-", "without-", "no-")
# Elements that the start of another one ends, if their end tag was left out, and the elements beyond which it doesn't.
_CELLS, _ROWS = ("td", "th"), ("td", "th", "tr")
_GROUPS = (*_ROWS, "caption", "thead", "tbody", "tfoot")
ENDED_BY = {
    "li": (("li",), {"ul", "ol", "menu"}), "dt": (("dt", "dd"), {"dl"}), "dd": (("dt", "dd"), {"dl"}),
    "td": (_CELLS, {"table"}), "th": (_CELLS, {"table"}), "tr": ((*_ROWS, "caption"), {"table"}),
    "thead": (_GROUPS, {"table"}), "tbody": (_GROUPS, {"table"}), "tfoot": (_GROUPS, {"table"}),
    "option": (("option",), {"select", "datalist"}), "optgroup": (("option", "optgroup"), {"select"}),
}
ENDS_PARAGRAPH = set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li "
    "main menu nav ol p pre section summary table ul".split())
PARAGRAPH_WITHIN = {"button", "caption", "object", "table", "td", "template", "th"}
IN_HEAD = set("base head link meta noscript script style template title".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())

# Labelled blocks: words and share of linked words of the block, the one before and the one after (none: 0 words);
# 1 if marked as aside, -1 if in an article or main element, else 0; main text.
LABELLED = [
    # Text and headings, in articles and without any mark.
    (40, 0, 12, 0, 55, 0, 0, 1), (3, 0, 60, 0, 45, 0, 0, 1), (9, 0, 8, 0, 70, 0, 0, 1), (1, 0, 35, 0, 9, 0.1, 0, 1),
    (120, 0.05, 80, 0, 90, 0, 0, 1), (25, 0.2, 30, 0, 14, 0, 0, 1), (2, 0, 0, 0, 0, 0, 0, 1), (6, 0, 1, 0, 50, 0, 0, 1),
    (5, 0, 1, 1, 40, 0, 0, 1), (8, 0, 2, 1, 12, 0, 0, 1), (2, 0, 1, 1, 3, 0, 0, 1), (20, 0, 3, 1, 25, 0, 0, 1),
    (6, 0, 50, 0, 2, 1, 0, 1), (14, 0, 30, 0, 1, 1, 0, 1), (3, 0, 2, 0, 3, 1, 0, 1), (20, 0, 40, 0, 0, 0, 0, 1),
    (35, 0, 2, 1, 1, 1, 0, 1), (60, 0.05, 3, 1, 0, 0, 0, 1), (45, 0, 0, 0, 2, 1, 0, 1), (35, 0, 1, 1, 0, 0, 0, 1),
    (4, 0, 2, 1, 1, 1, -1, 1), (3, 0, 1, 1, 0, 0, -1, 1), (10, 0, 0, 0, 2, 1, -1, 1), (14, 0.1, 3, 1, 2, 1, -1, 1), (8, 0, 1, 1, 0, 0, -1, 1),
    # Short lines that other text stands before or after.
    (8, 0, 1, 0, 0, 0, 0, 1), (12, 0, 2, 0, 0, 0, 0, 1), (5, 0, 3, 0, 0, 0, 0, 1), (20, 0, 2, 0, 0, 0, 0, 1),
    (14, 0, 1, 0, 2, 0, 0, 1), (9, 0.1, 2, 0, 1, 0, 0, 1), (20, 0, 3, 0, 2, 0, 0, 1), (11, 0, 0, 0, 0, 0, 0, 1),
    (14, 0, 1, 0, 2, 1, 0, 1), (9, 0, 2, 0, 1, 1, 0, 1), (3, 0, 3, 0, 3, 1, 0, 1), (20, 0, 3, 0, 2, 1, 0, 1),
    (14, 0, 1, 1, 2, 0, 0, 1), (9, 0.1, 2, 1, 1, 0, 0, 1), (20, 0, 3, 1, 2, 0, 0, 1), (3, 0, 3, 1, 3, 0, 0, 1),
    (20, 0.1, 0, 0, 1, 0, 0, 1), (11, 0, 0, 0, 2, 0, 0, 1), (4, 0, 0, 0, 3, 0, 0, 1),
    # Text before long lists of links or a paragraph with many.
    (30, 0, 40, 0, 30, 1, 0, 1), (10, 0, 10, 0, 12, 1, 0, 1), (18, 0, 3, 0, 60, 1, 0, 1), (100, 0, 1, 1, 40, 1, 0, 1), (60, 0, 80, 0, 100, 1, 0, 1),
    (5, 0, 2, 1, 40, 0.4, 0, 1), (8, 0, 0, 0, 30, 0.4, 0, 1), (12, 0, 3, 1, 20, 1, -1, 1), (8, 0, 30, 1, 60, 1, -1, 1), (40, 0, 0, 0, 30, 1, 0, 1), (10, 0, 0, 0, 30, 1, -1, 1),
    # Copyright lines and notices without a mark: short, with links or nothing on both sides.
    (8, 0, 1, 1, 0, 0, 0, 0), (12, 0, 2, 1, 0, 0, 0, 0), (5, 0, 3, 1, 0, 0, 0, 0), (20, 0, 2, 1, 0, 0, 0, 0),
    (14, 0, 1, 1, 2, 1, 0, 0), (9, 0.1, 2, 1, 1, 1, 0, 0), (3, 0, 3, 1, 3, 1, 0, 0), (20, 0, 3, 1, 2, 1, 0, 0),
    (20, 0.1, 0, 0, 1, 1, 0, 0), (11, 0, 0, 0, 2, 1, 0, 0), (4, 0, 0, 0, 3, 1, 0, 0),
    (10, 0, 30, 1, 30, 1, 0, 0), (10, 0, 60, 1, 0, 0, 0, 0), (15, 0, 0, 0, 30, 1, 0, 0), (4, 0, 30, 1, 1, 1, 0, 0), (18, 0, 2, 1, 60, 1, 0, 0),
    # Marked blocks and lists of links.
    (1, 1, 1, 1, 1, 1, 1, 0), (2, 1, 1, 1, 9, 0, 1, 0), (9, 0, 1, 1, 7, 0, 1, 0), (12, 0.1, 40, 0, 0, 0, 1, 0),
    (45, 0, 30, 0, 20, 0, 1, 0), (4, 0, 60, 0, 3, 0.5, 1, 0), (120, 0, 60, 0, 40, 0, 1, 0), (6, 0, 12, 0, 30, 0, 1, 0),
    (1, 1, 2, 1, 1, 1, 0, 0), (3, 1, 2, 1, 4, 1, 0, 0), (5, 1, 4, 0.9, 60, 0, 0, 0), (2, 1, 50, 0, 2, 1, 0, 0),
    (40, 1, 40, 0, 30, 0, 0, 0), (2, 1, 2, 1, 3, 1, -1, 0), (4, 1, 3, 1, 5, 1, -1, 0), (3, 1, 6, 1, 2, 1, -1, 0), (12, 1, 9, 1, 14, 1, -1, 0),
    # Headings and paragraphs of an article that are links as a whole.
    (3, 1, 40, 0, 30, 0, -1, 1), (6, 1, 0, 0, 50, 0, -1, 1), (5, 1, 2, 1, 40, 0, -1, 1), (30, 1, 60, 0, 45, 0, -1, 1), (8, 1, 35, 0, 0, 0, -1, 1),
    (4, 1, 1, 1, 12, 0, -1, 1), (25, 1, 5, 0, 2, 1, -1, 1), (15, 1, 70, 0, 3, 1, -1, 1),
    # The same outside of articles.
    (1, 1, 0, 0, 1, 0, 0, 0), (1, 1, 1, 0, 0, 0, 0, 0), (3, 1, 40, 0, 30, 0, 0, 0), (6, 1, 0, 0, 50, 0, 0, 0), (5, 1, 2, 1, 40, 0, 0, 0),
    (30, 1, 60, 0, 45, 0, 0, 0), (8, 1, 35, 0, 0, 0, 0, 0), (4, 1, 1, 1, 12, 0, 0, 0), (25, 1, 5, 0, 2, 1, 0, 0), (15, 1, 70, 0, 3, 1, 0, 0),
]


class _Part:
    """An article, a main element or one marked as aside, with the unlinked words that it holds."""

    def __init__(self, within: _Part | None, aside: bool = False, firm: bool = False, article: bool = False, main: bool = False):
        self.within, self.aside, self.firm, self.article, self.main = within, aside, firm, article, main
        self.words = self.unsure = self.plain = 0  # all; outside firm asides; outside all asides
        self.longest = self.plain_article = 0  # longest article outside firm asides, and outside all asides

    def add_to_outer(self) -> None:
        outer = self.within
        outer.words += self.words
        outer.main |= self.main
        if self.aside and self.firm:
            return
        outer.unsure += self.unsure
        outer.longest = max(outer.longest, self.unsure if self.article else self.longest)
        if not self.aside:
            outer.plain += self.plain
            outer.plain_article = max(outer.plain_article, self.plain if self.article else self.plain_article)

    def wraps_page(self) -> bool:
        """Whether this aside holds what the page, or the part around it, is about."""
        outer = self.within
        if self.main:
            return True
        if self.firm:
            return not outer.plain_article and 10 * self.words > 9 * outer.words
        if self.longest >= outer.longest and self.longest > outer.plain and 10 * self.longest > outer.unsure:
            return True
        return not outer.plain_article and 2 * self.unsure > outer.unsure and self.unsure > 2 * outer.plain


class _Blocks(HTMLParser):
    """Collects text blocks as [text, words, linked words, marked as aside, in an article or main element]."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[list] = []
        self._parts = [_Part(None)]
        self._open: list[tuple[str, bool, _Part]] = [("", False, self._parts[0])]  # element, hidden, innermost part
        self._pieces: list[tuple[str, bool]] = []
        self._linked = False
        self._count = Counter()  # of open elements

    def _end_block(self) -> None:
        text = " ".join("".join(piece for piece, _ in self._pieces).split())
        if text:
            linked = sum(len(piece.split()) for piece, link in self._pieces if link)
            n, part = text.count(" ") + 1, self._open[-1][2]
            self.found.append([text, n, linked, part])
            part.words += max(0, n - linked)
        self._pieces = []

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._end_block()
        self._end_implied(tag)
        if tag == "br":
            self._pieces.append((" ", False))
        if tag in VOID:
            return
        if tag == "a":  # a link ends where the next one starts; a named place is none
            self._linked = any(k == "href" for k, _ in attrs)
        # A name like has-sidebar tells what an element holds, not what it is.
        named = {w for k, v in attrs if k in ("class", "id", "role") and v for name in v.lower().replace("_", "-").split()
                 if not name.startswith(HOLDS) for w in name.split("-")} & ASIDE_WORDS
        _, hidden, part = self._open[-1]
        hidden = hidden or tag in HIDDEN or any(k == "hidden" for k, _ in attrs)
        # The header of an article or of the main part holds its title.
        element = tag in ASIDE and not (tag == "header" and (self._count["article"] or self._count["main"]))
        aside = element or bool(named) and tag not in ("html", "body", "article", "main")
        if aside or tag in ("article", "main"):
            part = _Part(part, aside, element and tag != "form" or bool(named & READERS), tag == "article", tag == "main")
            self._parts.append(part)
        if tag in BLOCKS or hidden or aside:
            self._open.append((tag, hidden, part))
            self._count[tag] += 1

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self._end_block()
        if tag == "a":
            self._linked = False
        if self._count[tag]:
            self._close(next(i for i in range(len(self._open) - 1, 0, -1) if self._open[i][0] == tag))

    def _end_implied(self, tag: str) -> None:
        """Closes what the start of ``tag`` ends."""
        if self._open[-1][0] == "head" and tag not in IN_HEAD or self._count["head"] and tag == "body":
            self.handle_endtag("head")
        if tag in ENDS_PARAGRAPH:
            self._end_nearest(("p",), PARAGRAPH_WITHIN)
        if tag in ENDED_BY:
            self._end_nearest(*ENDED_BY[tag])

    def _end_nearest(self, tags: tuple[str, ...], within: set[str]) -> None:
        """Closes the outermost open element of ``tags`` inside the nearest of ``within``."""
        if not any(self._count[t] for t in tags):
            return
        found = 0
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] in within:
                break
            if self._open[i][0] in tags:
                found = i
        if found:
            self._close(found)

    def _close(self, i: int) -> None:
        self._count.subtract(t for t, _, _ in self._open[i:])
        del self._open[i:]

    def handle_data(self, data):
        if self._open[-1][0] == "head" and data.strip():
            self.handle_endtag("head")
        if not self._open[-1][1]:
            self._pieces.append((data, self._linked))

    def blocks(self, html: str) -> list[list]:
        self.feed(html)
        self.close()
        self._end_block()
        for part in self._parts:
            part.unsure = part.plain = part.words
        for part in self._parts[:0:-1]:  # inner ones first
            part.add_to_outer()
        outside, inside = {self._parts[0]: False}, {self._parts[0]: False}
        for part in self._parts[1:]:
            outside[part] = outside[part.within] or part.aside and not part.wraps_page()
            inside[part] = inside[part.within] or not part.aside
        return [[text, n, linked, outside[part], inside[part]] for text, n, linked, part in self.found]


def features(blocks: list[list]) -> list[tuple[float, ...]]:
    """Words and link density of each block and its neighbours, and whether it is marked as aside (1) or main text (-1)."""
    own = [(0.0, 0.0), *((float(n), linked / n) for _, n, linked, *_ in blocks), (0.0, 0.0)]
    return [(*own[i + 1], *own[i], *own[i + 2], 1.0 if b[3] else -float(b[4])) for i, b in enumerate(blocks)]


def train(spark: SparkSession, labelled: list[tuple] = LABELLED) -> tuple:
    """A decision tree over labelled blocks, as nested (feature, threshold, below, above) with labels at its leaves."""
    table = spark.createDataFrame([(Vectors.dense(row[:-1]), float(row[-1])) for row in labelled], ["features", "label"])
    model = DecisionTreeClassifier(maxDepth=8, seed=0).fit(table)

    def nested(node):
        if node.subtreeDepth() == 0:
            return node.prediction() == 1
        split = node.split()
        return split.featureIndex(), split.threshold(), nested(node.leftChild()), nested(node.rightChild())

    return nested(model._java_obj.rootNode())


def main_text(html: str, tree) -> str:
    """Text of the blocks that the tree takes for main text, one a line."""
    blocks = _Blocks().blocks(html)
    kept = []
    for block, values in zip(blocks, features(blocks)):
        node = tree
        while isinstance(node, tuple):
            feature, threshold, below, above = node
            node = below if values[feature] <= threshold else above
        if node:
            kept.append(block[0])
    return "\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of each page of (page_id, url, html): page_id, url, text, n_chars.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out.  An element marked as one of these that
    holds the page's article, or most of its text, only wraps the page and
    counts as unmarked.  White space within a block becomes one blank.  A null
    page is empty.
    """
    tree = train(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", tree) for html in batch["html"]]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                  names=["page_id", "url", "text", "n_chars"])

    return map_arrow(pages.select("page_id", "url", "html"), run, "page_id long, url string, text string, n_chars long")
