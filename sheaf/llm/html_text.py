"""The main text of web pages.

A page becomes a flat list of text blocks.  Parts that say what they are, such
as menus, notices or comments, go first.  A decision tree, trained on a table of
labelled blocks, then decides from the word counts and link densities of a block
and its neighbours, and from whether an article element holds it, which blocks
are main text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.llm.decision_tree import Node, fit, predict
from sheaf.llm.words import chunks
from sheaf.sources.tables import read_table

#: Elements that are part of a line of text; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text.
RAW = frozenset("script style template noscript svg math iframe object textarea title select".split())
ARTICLE = {"main": 1, "article": 2}
ASIDE = frozenset("nav header footer aside form head menu dialog button fieldset".split())
#: Words in class, id and role that name parts around an article.
ASIDE_NAMES = re.compile(
    r"(?<![a-z])(?<!has-)(?<!no-)(?<!with-)(?:ads?|adverts?|advertisement|adsense|sponsor(?:ed)?|promo(?:tion)?|banner|nav|navbar|navigation|menu|breadcrumbs?|"
    r"sidebar|widget|footer|masthead|(?:site|page)-?header|cookies?|consent|gdpr|notice|alert|popup|modal|newsletter|subscribe|"
    r"signup|login|search|comments?|commentlist|replies|disqus|related|recommended|share|sharing|social|copyright|complementary|"
    r"contentinfo)(?![a-z])")

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/<>]*)([^<>]*)>""", re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)

#: What pages without an article element consist of, in page order: words of a block, share of them in links,
#: number of such blocks, whether they are main text.
PARTS = [
    ((1, 4), (0.0, 1.0), (0, 2), False),    # name of the site
    ((1, 4), (0.9, 1.0), (3, 12), False),   # menu
    ((3, 14), (0.0, 0.0), (1, 1), True),    # title
    ((20, 150), (0.0, 0.2), (1, 4), True),  # paragraphs
    ((1, 25), (0.0, 0.3), (0, 1), True),    # heading or short paragraph
    ((20, 150), (0.0, 0.2), (1, 4), True),
    ((5, 18), (0.8, 1.0), (2, 8), False),   # links to other pages
    ((1, 5), (0.9, 1.0), (0, 6), False),
    ((3, 14), (0.0, 0.5), (0, 2), False),   # last line
]
LABELLED_PAGES = 90


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """Features of the blocks of made-up pages (see :func:`_features`), and which are main text."""
    rng = random.Random(1)
    rows, answers = [], []
    for page in range(LABELLED_PAGES):
        if page % 3 == 0:  # an article element holds main text of any length, also single words and links
            sizes = [rng.randint(1, rng.choice([3, 20, 150])) for _ in range(12)]
            blocks = [(n, round(n * rng.choice([0, 0, 0.2, 1])), 1) for n in sizes]
            main = [True] * len(blocks)
        else:
            parts = [(rng.randint(*words), rng.uniform(*linked), is_main)
                     for words, linked, times, is_main in PARTS if is_main or rng.random() < 0.7  # no page has everything
                     for _ in range(rng.randint(*times))]
            blocks = [(n, round(n * share), 0) for n, share, _ in parts]
            main = [is_main for *_, is_main in parts]
        rows.append(_features(blocks))
        answers += main
    return np.vstack(rows), np.array(answers)


def _features(blocks: list[tuple[int, int, int]]) -> np.ndarray:
    """Words and link density of the block before, of each block and of the one after, and whether it is in an article.

    A block is given by its words, its words inside links and the last of these.
    """
    words, linked, inside = np.array(blocks, float).T
    own = np.stack([words, linked / words], axis=1)
    none = np.zeros((1, 2))
    return np.hstack([np.vstack([none, own[:-1]]), own, np.vstack([own[1:], none]), inside[:, None]])


@cache
def block_classifier() -> Node:
    return fit(*labelled_blocks(), depth=6)


def _kind(name: str, attributes: str, outer: int) -> int:
    """-1 for a part around an article, else what :data:`ARTICLE` says of the elements around; a part keeps all it holds."""
    if outer < 0 or name in ASIDE:
        return -1
    if attributes:
        names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()
        if (names and name not in ("html", "body") and ASIDE_NAMES.search(names)) or HIDDEN.search(attributes):
            return -1
    return max(outer, ARTICLE.get(name, 0))


def text_blocks(html: str) -> list[tuple[str, int, int, int]]:
    """Blocks in page order: text, words, words inside links, kind of element."""
    blocks: list[tuple[str, int, int, int]] = []
    parts: list[str] = []
    linked: list[str] = []
    stack: list[tuple[str, int]] = [("", 0)]
    in_link = False
    at = 0

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((text, text.count(" ") + 1, len(" ".join(linked).split()), stack[-1][1]))
        parts.clear()
        linked.clear()

    while at < len(html):
        tag = TAG.search(html, at)
        piece = html[at : tag.start() if tag else len(html)]
        if piece:
            piece = unescape(piece)
            parts.append(piece)
            if in_link:
                linked.append(piece)
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        closing, attributes = tag[1] or tag[4], tag[3] or tag[6] or ""
        if name == "a":
            in_link = not closing
        if name in RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        if name == "br":
            parts.append(" ")
        kind = 0 if closing or name in EMPTY else _kind(name, attributes, stack[-1][1])
        opened = any(x == name for x, _ in stack)
        if name in INLINE and (not opened if closing else kind == stack[-1][1] or name in EMPTY):
            continue
        end_block()
        if closing:
            if opened:
                while stack.pop()[0] != name:
                    pass
        elif name not in EMPTY:
            if stack[-1][0] == "p":  # a paragraph ends where the next block begins
                stack.pop()
                kind = _kind(name, attributes, stack[-1][1])
            stack.append((name, kind))
    end_block()
    return blocks


def main_text(html: str, tree: Node) -> str:
    """The blocks that are main text, one per line."""
    blocks = [b for b in text_blocks(html) if b[3] >= 0]
    within = [sum(b[1] for b in blocks if b[3] >= level) for level in (1, 2)]
    # The article is the innermost element that holds most of the text; a page may have none.
    level = 2 if 2 * within[1] > within[0] else 1 if within[0] else 0
    blocks = [b for b in blocks if b[3] >= level]
    if not blocks:
        return ""
    found = predict(tree, _features([(words, linked, level > 0) for _, words, linked, _ in blocks]))
    return "\n".join(b[0] for b, main in zip(blocks, found) if main)


def _extract(batches: Iterator[pa.RecordBatch], tree: Node) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "html"):
        texts = [main_text(html or "", tree) for html in chunk["html"].to_pylist()]
        yield pa.RecordBatch.from_pydict(dict(zip(chunk.schema.names, chunk.columns)) | {"text": pa.array(texts, pa.string())})


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of each page as ``text`` (replaced if it exists).

    ``pages`` needs ``html``.  Blocks are joined by a line feed; white space
    within a block becomes one space.  A null or empty page, and one without
    main text, has an empty text.  Each row is extracted on its own.
    """
    tree = block_classifier()
    ready = pages.withColumns({"html": F.col("html").cast("string"), "text": F.lit("")})
    return ready.mapInArrow(lambda batches: _extract(batches, tree), ready.schema)


def html_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address and main text of every page."""
    pages = extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
