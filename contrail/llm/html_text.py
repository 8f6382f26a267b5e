"""Main text of web pages by the ratio of text and punctuation along tag paths.

A page is read into text nodes, each with the path of tags from the root.  Menus,
forms, adverts and the like, where markup names them, are left out.  For each
remaining path the mean text length and the mean punctuation of its nodes are
smoothed over neighbouring paths and multiplied.  Paths at or above a share of
the page's standard deviation are content.  The main text is all content, and
everything left in the element around it, so that short paragraphs and titles
of an article stay.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.store import table

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)", re.S)
# what follows the name of a tag, up to its end; a quote that is never closed is a character like others
_REST = re.compile(r"""((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""")
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？；：]")

# elements without an end tag
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# elements whose content is not markup
_RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
# elements that are never part of the main text
_ASIDE = frozenset(
    "nav footer aside form button select dialog menu script style noscript template iframe svg annotation annotation-xml textarea title head object canvas audio video".split()
)
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar toolbar form".split())
# first words of class names and ids that mark such parts
_ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related replies reply respond "
    "search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
# words that may follow them in an article, where "related-posts" is a list of links but "related-work" a chapter
_ASIDE_PARTS = frozenset(
    "area articles banner bar block body box button buttons container content count form group header heading icon icons inner input item items label "
    "link links list message overlay panel posts row section slot stories text thread title toggle unit wrap wrapper".split()
)
# words that may stand before them
_PLACES = frozenset("site page main top bottom left right global user reader post blog cms js inline sticky".split())
# elements that run on within a line of text
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
    "button canvas iframe noscript script select style svg template "
    "circle clippath defs desc ellipse g image line lineargradient marker mask path pattern polygon polyline radialgradient rect stop symbol text textpath title tspan use "
    "math annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace "
    "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
# a new element of the key ends an open element of the values
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_SCOPES = frozenset("ul ol dl table body article section div main blockquote".split())
_HOLDERS = frozenset(("article", "main"))


def _is_aside(tag: str, attributes: str, within: bool) -> bool:
    """Whether markup says that an element isn't main text; ``within``: it stands in an article."""
    if tag in _ASIDE or tag == "header" and not within:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "role" and value in _ASIDE_ROLES:
            return True
        if name in ("class", "id"):
            for word in value.split():
                parts = [p for p in re.split(r"[-_]+", word) if p]
                while len(parts) > 1 and parts[0] in _PLACES:
                    parts = parts[1:]
                if parts and parts[0] in _ASIDE_NAMES and not (
                    within and (parts[0] == "header" or any(p not in _ASIDE_PARTS and p not in _ASIDE_NAMES and not p.isdigit() for p in parts[1:]))
                ):
                    return True
    return False


class _Node:
    """An open element: the number of its path of tags, the elements above it, and whether it is left out."""

    __slots__ = ("aside", "depth", "held", "path", "tag", "up")

    def __init__(self, tag: str, up: _Node | None, aside: bool, paths: dict[tuple[int, str], int]):
        self.tag, self.up = tag, up
        self.depth = up.depth + 1 if up else 0
        self.path = paths.setdefault((up.path if up else -1, tag), len(paths))
        self.aside = aside or bool(up and up.aside)
        self.held = tag in _HOLDERS or bool(up and up.held)


def _blocks(html: str) -> list[tuple[_Node, str]]:
    """Text blocks in page order with the element that each begins in."""
    paths: dict[tuple[int, str], int] = {}
    top = _Node("", None, False, paths)
    found: list[tuple[_Node, str]] = []
    parts: list[str] = []
    begun: _Node | None = None
    stack, at = [top], 0
    loose = False

    def close() -> None:
        nonlocal begun
        if begun is not None:
            if text := " ".join(unescape("".join(parts)).split()):
                found.append((begun, text))
            parts.clear()
            begun = None

    def add(text: str) -> None:
        nonlocal begun
        if text and not stack[-1].aside:
            if begun is None and not text.isspace():
                begun = stack[-1]
            if begun is not None:
                parts.append(text)

    while m := _TAG.search(html, at):
        add(html[at : m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        rest = None if loose else _REST.match(html, at)
        if rest:
            attributes, at = rest[1], rest.end()
        else:
            # from here on all tags end at the next ">", so that no part of a broken page is searched again and again
            loose, end = True, html.find(">", at)
            if end < 0:
                at = m.start()
                break
            attributes, at = html[at:end], end + 1
        if tag not in _INLINE:
            close()
        elif tag == "br":
            add(" ")
        if m[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
                if stack[i].tag in _SCOPES and tag not in _SCOPES and tag not in ("html", "head"):
                    break
            continue
        if tag in _VOID:
            continue
        if tag not in _INLINE:
            ends = _ENDS.get(tag, ()) + ("p",)
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in ends:
                    del stack[i:]
                    break
                if stack[i].tag in _SCOPES:
                    break
        if tag == "body":
            del stack[1:]
        node = _Node(tag, stack[-1], _is_aside(tag, attributes, stack[-1].held), paths)
        if tag in _RAW:
            end = re.compile(f"</{tag}[\\s/>]", re.I).search(html, at)
            if not node.aside:
                add(html[at : end.start() if end else len(html)])
            at = end.start() if end else len(html)
            if not end:
                break
        if not attributes.endswith("/") or tag not in ("svg", "math", "path", "mspace", "mprescripts"):
            stack.append(node)
    add(html[at:])
    close()
    return found


def _smoothed(x: np.ndarray) -> np.ndarray:
    """Gaussian means over neighbouring paths."""
    if len(x) < 2:
        return x
    around = np.exp(-0.5 * np.arange(-2, 3) ** 2)
    return np.convolve(np.pad(x, 2), around, "valid") / np.convolve(np.pad(np.ones(len(x)), 2), around, "valid")


def main_text(html: str) -> str:
    """The main text of a page, a line for each block."""
    found = _blocks(html)
    if not found:
        return ""
    sums: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0])
    for node, text in found:
        s = sums[node.path]
        s[0] += 1
        s[1] += len(text)
        s[2] += len(_PUNCTUATION.findall(text))
    n, length, marks = np.array(list(sums.values()), float).T
    score = _smoothed(length / n) * (1 + _smoothed(marks / n))
    content = {p for p, s in zip(sums, score.tolist(), strict=True) if s >= 0.5 * score.std()}
    # the article with most of the content's text or else the innermost element with all of it; short blocks in there stay too
    weight: dict[_Node, int] = {}
    total = 0
    for node, text in found:
        up: _Node | None = node
        while up is not None and up not in weight:
            weight[up] = 0
            up = up.up
        if node.path in content:
            total += len(text)
            weight[node] += len(text)
    outwards = sorted(weight, key=lambda x: -x.depth)
    for x in outwards:
        if x.up is not None:
            weight[x.up] += weight[x]
    articles = [x for x in weight if x.tag in _HOLDERS and weight[x] and 2 * weight[x] >= total]
    blocks = [x for x in weight if x.tag in _SCOPES and weight[x] and weight[x] == total]
    inner = min(articles, key=lambda x: (weight[x], -x.depth)) if articles else min(blocks, key=lambda x: -x.depth, default=None)
    within = {inner}
    for x in reversed(outwards):
        if x.up in within and x.up is not None:
            within.add(x)
    return "\n".join(text for node, text in found if inner is None or node.path in content or node in within)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a in range(0, len(batch), 256):
            part = batch.slice(a, 256)
            texts = [main_text(x.as_py()) for x in part.column("html")]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extracted(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, url_col, text, n_chars)`` for every row; pages without main text, NULL ones too, have an empty text."""
    given = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    found = given.mapInArrow(_extract, "page_id long, url string, text string")
    return found.select(F.col("page_id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    return extracted(table(spark, tables, "pages"))
