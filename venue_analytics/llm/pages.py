"""Main text of web pages by tag-path ratios.

Text nodes with the same path of tags from the root look alike on the page.
For every path the mean text length and punctuation of its nodes are taken,
smoothed along the page and fused; paths above the page's threshold hold the
content.  The element around them is the article, and all its blocks are
kept, short paragraphs and headings too, save those that markup names as
something else (menus, notices, comments, adverts).  Such a name is only a hint: an
element that holds most of the page's content is its article, whatever it is called.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|</([a-zA-Z][^\s/>]*)[^>]*>|<[!?/][^>]*>?|<[a-zA-Z][^>]*\Z",
                    re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Tags without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose inside is not page text.
RAW = frozenset("script style title noscript template textarea iframe svg math object".split())
#: Elements that flow within a line; all others start a new block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: Elements that never belong to an article's text.
ASIDE = frozenset("nav footer aside form button select dialog menu".split())
#: Words in class, id or role that mark other parts of a page.
OTHER = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|discussions?|disqus|footer|gdpr|guestbook|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|talkback|toolbar|widget)(?:$|[\s_-])", re.I)
#: What readers wrote; it counts as the article only where a page has nothing else.
READERS = re.compile(r"comment|disqus|repl(?:y|ies)|discussion|talkback|guestbook", re.I)
SECTIONS = frozenset("html body main article section div td".split())
HEADINGS = frozenset("h1 h2 h3".split())
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")


@dataclass
class _Element:
    tag: str
    path: str
    parent: int
    other: bool
    in_article: bool


def _blocks(page: str) -> tuple[list[_Element], list[tuple[int, str]]]:
    """The page's elements, and its pieces of text as (element, text); an empty text ends a block."""
    elements, pieces = [_Element("", "", -1, False, False)], []
    open_, at = [0], 0
    while True:
        token = _TOKEN.search(page, at)
        text = page[at:token.start() if token else len(page)]
        if text:
            pieces.append((open_[-1], html.unescape(text)))
        if token is None:
            return elements, pieces
        at = token.end()
        tag, closing = (token[1] or "").lower(), (token[3] or "").lower()
        if (tag or closing) and (tag or closing) not in INLINE:
            pieces.append((open_[-1], ""))
        if closing:
            for depth in range(len(open_) - 1, 0, -1):
                if elements[open_[depth]].tag == closing:
                    del open_[depth:]
                    break
                if closing in INLINE and elements[open_[depth]].tag not in INLINE:
                    break  # a stray end tag closes no block
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag and tag not in VOID:
            if tag not in INLINE:  # a new block ends an open paragraph, an item the one before it
                ends = {"p"} | ({tag} if tag in ("li", "dt", "dd", "tr", "td", "th", "option") else set())
                for depth in range(len(open_) - 1, 0, -1):
                    name = elements[open_[depth]].tag
                    if name in ends:
                        del open_[depth:]
                        break
                    if name not in INLINE:
                        break
            up = elements[open_[-1]]
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(token[2] or ""))
            other = tag in ASIDE or (tag == "header" and not up.in_article) or (
                tag not in ("html", "body") and bool(OTHER.search(names)))
            elements.append(_Element(tag, f"{up.path}/{tag}" + (f".{names}" if names else ""), open_[-1], other,
                                     up.in_article or tag == "article"))
            if len(open_) < 500:  # deeper markup stays in its parent
                open_.append(len(elements) - 1)


def _content(elements: list[_Element], nodes: list[tuple[int, str]]) -> np.ndarray:
    """Which text nodes lie on content paths."""
    paths: dict = {}
    of = np.array([paths.setdefault(elements[e].path, len(paths)) for e, _ in nodes])
    count = np.bincount(of)
    length = np.bincount(of, [len(t) for _, t in nodes]) / count
    marks = np.bincount(of, [len(_PUNCTUATION.findall(t)) for _, t in nodes]) / count
    fused = np.log1p(length[of]) * (1 + np.log1p(marks[of]))
    window = np.array([1.0, 2, 4, 2, 1])
    smooth = np.convolve(fused, window, "same") / np.convolve(np.ones(len(fused)), window, "same") if len(fused) >= 5 else fused
    per_path = np.bincount(of, smooth) / count
    return per_path[of] >= smooth.mean() - smooth.std()


def _set_aside(elements: list[_Element], nodes: list[tuple[int, str]]) -> None:
    """Spread the marks of other parts to all that is inside them, save those that hold the page's content."""
    if any(e.other for e in elements) and nodes:
        inside, beside, plain = [0] * len(elements), 0, False
        within = [False] * len(elements)
        for i, e in enumerate(elements):  # children follow parents
            within[i] = e.other or (i > 0 and within[e.parent])
        for (e, text), content in zip(nodes, _content(elements, nodes)):
            plain = plain or not within[e]
            inside[e] += len(text) * bool(content)
            beside += len(text) * bool(content and not within[e])
        for i in range(len(elements) - 1, 0, -1):
            inside[elements[i].parent] += inside[i]
        for i, e in enumerate(elements):
            holds_most = 2 * inside[i] > inside[0] and 5 * beside <= inside[i]
            if e.other and holds_most and e.tag not in ASIDE - {"form"} and not (plain and READERS.search(e.path.rsplit("/", 1)[-1])):
                e.other = False
    for e in elements[1:]:
        e.other = e.other or elements[e.parent].other


def main_text(page: str | None) -> str:
    """The article's text: blocks in page order, white space turned into single blanks.

    Null, empty and text-free pages give an empty string.  Unclosed and
    truncated markup is read as browsers do.
    """
    elements, pieces = _blocks(page or "")
    _set_aside(elements, [(e, t) for e, t in pieces if t.strip()])
    nodes = [(e, t) for e, t in pieces if t.strip() and not elements[e].other]
    if not nodes:
        return ""
    content = _content(elements, nodes)
    weight: dict = {}
    for (e, t), c in zip(nodes, content):
        if c:
            weight[e] = weight.get(e, 0) + len(t)
    total = sum(weight.values())
    for e in range(len(elements) - 1, 0, -1):  # children follow parents
        if e in weight:
            weight[elements[e].parent] = weight.get(elements[e].parent, 0) + weight[e]
    depth = lambda e: elements[e].path.count("/")
    around = max((e for e, w in weight.items() if elements[e].tag in SECTIONS and w > total / 2), key=depth, default=0)
    up = around
    while up > 0:  # an article element is the whole article
        if elements[up].tag == "article":
            around = up
        up = elements[up].parent

    def inside(e: int, of: int) -> bool:
        while e > of:
            e = elements[e].parent
        return e == of

    while around > 0 and elements[around].tag != "article":  # take in headings that stand beside the text
        beside = [e for e, _ in nodes if not inside(e, around) and inside(e, elements[around].parent)]
        if not beside or not all(elements[e].tag in HEADINGS for e in beside):
            break
        around = elements[around].parent
    kept = "".join(t or " " for e, t in pieces if not t or (not elements[e].other and inside(e, around)))
    return " ".join(kept.split())


def extract_text(pages: DataFrame, markup: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of the whole ``markup`` column."""
    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None)

    return pages.withColumn(name, text(F.coalesce(F.col(markup), F.lit(""))))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length."""
    pages = extract_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
