"""Extract the main text of web pages.

A page is read as a flat sequence of text blocks. Each block is described by its number
of words and its link density (the share of words inside links), the same for the blocks
before and after it, and by where it stands: in an element that is named or marked as a
menu, advert, comment or the like, or in one that holds an article. A decision tree
trained on the labelled pages below tells main text from the rest.

Null and empty pages have no text. Unclosed elements end with the one around them, an
unclosed comment or script reaches to the end of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetidy.llm.shared import read_table

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)",
    re.DOTALL,
)
#: Elements whose content is not page text.
HIDDEN = frozenset("script style title noscript template textarea select button svg iframe object math canvas audio video".split())
#: Elements that run inside a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that group blocks and so can mark them.
GROUPING = frozenset("address article aside blockquote body center details dialog div dl fieldset figure footer form header main menu nav ol section table ul".split())
SIDE_ELEMENTS = frozenset("aside dialog fieldset footer form header menu nav".split())
SIDE_NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widgets?)(?:[^a-z]|$)"
)
#: Names that only tell how a page is laid out, and headers of the article itself.
LAYOUT_NAMES = re.compile(
    r"(?:^|[^a-z])(?:has|with|no|without|layout|open|closed|collapsed)(?:[^a-z]|$)|^(?:article|content|entry|main|post|story)[-_]+header$"
)
#: Words that side elements have in their names beside what they are.
WRAPPER_WORDS = frozenset("area article bar block body bottom box btn button buttons center container content entry form group icons inner items left link links list main outer page panel post posts right row section site slot stories thread top wrap wrapper".split())
_MARKING = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


@dataclass
class Block:
    text: str
    words: int
    link_density: float
    #: 1 inside an article, -1 inside a side element, else 0.
    place: int


def names_side(marks: str, in_article: bool = False) -> bool:
    """Whether one of the classes, ids and roles of an element names a side element.

    Within an article a section about a search or a history may be named after it, so there
    the name must consist of such words only, and headers belong to the article."""

    def is_side(mark: str) -> bool:
        if not SIDE_NAMES.search(mark) or LAYOUT_NAMES.search(mark):
            return False
        parts = [part for part in re.split(r"[^a-z]+", mark) if part not in WRAPPER_WORDS | {""}]
        return not in_article or parts != ["header"] and all(map(SIDE_NAMES.search, parts))

    return any(map(is_side, marks.split()))


def text_blocks(page: str | None) -> list[Block]:
    """The blocks of text of a page in their order, character references decoded."""
    page, blocks = page or "", []
    parts: list[str] = []
    linked: list[str] = []
    # Name and place, and whether an article inside would show that the place is wrong: a
    # side element known by its name only, before any article, may be the whole layout.
    around: list[tuple[str, int, bool]] = [("", 0, True)]
    article_seen = False
    is_open: Counter[str] = Counter()
    in_link, at = False, 0

    def end_block() -> None:
        words = "".join(parts).split()
        if words:
            links = len("".join(linked).split())
            blocks.append(Block(" ".join(words), len(words), min(1.0, links / len(words)), around[-1][1]))
        parts.clear()
        linked.clear()

    while at < len(page):
        tag = _TAG.search(page, at)
        text = html.unescape(page[at : tag.start() if tag else len(page)])
        parts.append(text)
        if in_link:
            linked.append(text)
        if not tag:
            break
        at, name = tag.end(), (tag["name"] or "").lower()
        if not name:
            continue
        if name in HIDDEN and not tag["end"] and not tag["rest"].endswith("/"):
            close = re.compile(rf"</{name}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(page, at)
            at = close.end() if close else len(page)
            parts.append(" ")
        elif name == "a":
            in_link = not tag["end"]
            linked.append(" ")
        elif name == "br":
            parts.append(" ")
        elif name not in INLINE:
            end_block()
            in_link = False
            if name in GROUPING and tag["end"]:
                while is_open[name]:
                    is_open[closed := around.pop()[0]] -= 1
                    if closed == name:
                        break
            elif name in GROUPING:
                _, place, doubtful = around[-1]
                marks = " ".join("".join(m) for m in _MARKING.findall(tag["rest"])).lower()
                if name == "main" or name == "article" and (place == 0 or place < 0 and doubtful) and not names_side(marks):
                    place, doubtful, article_seen = 1, False, True
                elif name != "body" and (names_side(marks, place == 1) or name in SIDE_ELEMENTS and not (name == "header" and place == 1)):
                    doubtful = (doubtful or place == 0) and not article_seen and (name == "form" or name not in SIDE_ELEMENTS)
                    place = -1
                around.append((name, place, doubtful))
                is_open[name] += 1
    end_block()
    return blocks


def features(blocks: Sequence[Block]) -> list[tuple[float, ...]]:
    """Words, link density and place of every block, and the first two of its neighbours."""
    edge = Block("", 0, 0.0, 0)
    return [
        (b.words, b.link_density, before.words, before.link_density, after.words, after.link_density, b.place)
        for before, b, after in zip([edge, *blocks], blocks, [*blocks[1:], edge])
    ]


_LONG = "A plain sentence of the article that goes on for a good while so that it reads like running text. "

#: Invented pages for training, as pieces of markup; 1 marks main text, 0 the rest.
LABELLED_PAGES: tuple[tuple[tuple[str, int], ...], ...] = (
    (
        ("<nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li><li><a href='/s'>Sport today</a></li></ul></nav>", 0),
        ("<div class='ad'>Buy two lamps and get one free this week only.</div>", 0),
        ("<article><h1>Rain at last</h1>", 1),
        (f"<p>{_LONG * 3}</p><p>Yes.</p><p>{_LONG}</p><p>See the <a href='/m'>weather map</a>.</p><h2>More</h2><p>Short end.</p>", 1),
        ("</article><footer>Copyright of the paper, all rights reserved, printed in town.</footer>", 0),
    ),
    (
        ("<header>The Daily Page</header>", 0),
        ("<main><h1>One line</h1><p>No.</p><p>Nothing more to say.</p>", 1),
        ("<div id='comments'><p>First reader: I liked this very much and will read the next one as well.</p><p>Me too.</p></div>", 0),
        ("</main><aside><p>Most read stories of the month and of the year are listed here for you.</p></aside>", 0),
    ),
    (
        ("<div><a href='/'>Start</a> <a href='/a'>About us</a> <a href='/c'>Contact</a></div>", 0),
        (f"<div><p>{_LONG * 2}</p><p>{_LONG * 4}</p><p>{_LONG} <a href='/x'>Source</a></p></div>", 1),
        ("<div><a href='/t'>Terms of use</a> <a href='/p'>Privacy</a></div>", 0),
        ("<div>Top</div>", 0),
    ),
    (
        ("<div>Menu</div><div><a href='/1'>One</a></div><div><a href='/2'>Two</a></div>", 0),
        (f"<h1>A title of several words</h1><p>{_LONG * 3}</p><p>{_LONG}</p>", 1),
        ("<div class='cookie-notice'><p>We use cookies to make this page work and to count its readers every day.</p></div>", 0),
        ("<section class='sidebar widget'><p>Other readers also looked at these stories from the last few days.</p></section>", 0),
        ("<form><p>Leave your address and we will write to you once a week with all the news.</p></form>", 0),
    ),
    (
        ("<div class='content has-sidebar'><div class='article-header'><h1>Title of the long story</h1></div>", 1),
        (f"<p>{_LONG * 3}</p><p>{_LONG * 2}</p>", 1),
        ("<div class='sidebar'><p>Other readers also looked at these stories from the last few days.</p></div></div>", 0),
    ),
    # Pages that begin or end with their text, down to a single paragraph.
    (("<article><h1>Rain</h1><p>It rained.</p>", 1),),
    ((f"<article><p>{_LONG}</p>", 1),),
    (("<article><p>Rain.</p></article>", 1),),
    ((f"<p>{_LONG}</p>", 1),),
    (("<p>One short paragraph and no more.</p>", 1),),
    ((f"<h1>Rain</h1><p>{_LONG}</p><p>{_LONG * 2}</p>", 1),),
    ((f"<h1>Rain</h1><p>{_LONG}</p><p>It stopped.</p>", 1),),
    (
        ("<nav><a href='/'>Home</a></nav>", 0),
        (f"<main><h1>Rain</h1><p>{_LONG}</p><p>{_LONG} <a href='/m'>Map</a></p>", 1),
    ),
    (
        ("<div><a href='/'>Start</a> <a href='/a'>About us</a></div>", 0),
        (f"<div><h1>Rain</h1><p>{_LONG * 2}</p><p>{_LONG}</p></div>", 1),
    ),
)


@dataclass(frozen=True)
class TreeNode:
    """A split (``feature`` at most ``limit`` goes left) or, without children, a verdict."""

    keep: bool
    feature: int = 0
    limit: float = 0.0
    left: TreeNode | None = None
    right: TreeNode | None = None

    def keeps(self, row: Sequence[float]) -> bool:
        node = self
        while node.left and node.right:
            node = node.left if row[node.feature] <= node.limit else node.right
        return node.keep


def train_tree(spark: SparkSession, pages: Sequence[Sequence[tuple[str, int]]] = LABELLED_PAGES) -> TreeNode:
    """Fit the decision tree to labelled pages. Blocks are labelled by finding how many
    of them each piece of markup adds."""
    rows = []
    for page in pages:
        described, done = features(text_blocks("".join(markup for markup, _ in page))), 0
        for i, (_, label) in enumerate(page, start=1):
            upto = len(text_blocks("".join(markup for markup, _ in page[:i])))
            rows += [(float(label), Vectors.dense(row)) for row in described[done:upto]]
            done = upto
    table = spark.createDataFrame(rows, ["label", "features"])
    root = DecisionTreeClassifier(maxDepth=6, maxBins=64, seed=1).fit(table.coalesce(1))._call_java("rootNode")

    def copied(node) -> TreeNode:
        keep = node.prediction() == 1.0
        if node.getClass().getSimpleName() == "LeafNode":
            return TreeNode(keep)
        return TreeNode(keep, node.split().featureIndex(), node.split().threshold(), copied(node.leftChild()), copied(node.rightChild()))

    return copied(root)


def main_text(page: str | None, tree: TreeNode) -> str:
    """The main blocks of a page, with an empty line between them."""
    blocks = text_blocks(page)
    return "\n\n".join(b.text for b, row in zip(blocks, features(blocks)) if tree.keeps(row))


def main_text_of(page: Column, tree: TreeNode) -> Column:
    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, tree) for p in pages], dtype=object)

    return extracted(page)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", main_text_of(F.col("html"), train_tree(spark)).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
