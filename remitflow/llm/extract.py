"""The main text of web pages, found by scoring the tree of elements.

Every block of text passes points for its length and commas to the elements
around it. Elements full of links lose points, and so does text in elements that are
boilerplate by their tag or class. The best element is kept with the siblings that
belong to the same article, but for the boilerplate inside it. An element around the
article stays whatever its class says, so a wrapper named after its sidebar loses nothing.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes noscript template svg".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that end an open paragraph, list item or the like when they begin.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
BOILERPLATE_TAGS = frozenset("nav footer aside form button select dialog menu object audio video canvas".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion "
    "related respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_TAG = re.compile(
    r"<!--(?:(?!-->).)*+(?:-->|$)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>",
    re.DOTALL,
)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: What text in boilerplate is worth when the best element is looked for.
DOUBTFUL_SHARE = 0.1
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)


class Element:
    """An element of the page; ``doubtful``: it or an element around it, inside of any article, is boilerplate."""

    __slots__ = ("tag", "parent", "hidden", "boilerplate", "doubtful", "in_article", "kept", "points", "chars", "linked")

    def __init__(self, tag: str, parent: "Element | None", attributes: str = ""):
        self.tag, self.parent = tag, parent
        article = tag in ("article", "main")
        self.in_article = article or (parent is not None and parent.in_article)
        self.hidden = parent is not None and (parent.hidden or (tag not in ("html", "body") and bool(_HIDDEN.search(attributes))))
        self.boilerplate = _boilerplate(tag, attributes, self.in_article)
        self.doubtful = self.boilerplate or (parent is not None and parent.doubtful and not article)
        self.kept = False
        self.points, self.chars, self.linked = 0.0, 0, 0


def _boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in BOILERPLATE_TAGS or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    names = {w for m in _NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
    return not BOILERPLATE_WORDS.isdisjoint(names)


def _within(element: Element | None, tags: tuple[str, ...]) -> Element | None:
    """The outermost element with one of ``tags`` around ``element`` or at it."""
    found = None
    while element is not None:
        if element.tag in tags:
            found = element
        element = element.parent
    return found


def text_blocks(page: str) -> tuple[list[tuple[Element, str]], list[Element]]:
    """The blocks of text of a page in order, each with its element, and all elements in order, the root first."""
    root = at = Element("", None)
    elements, unclosed = [root], Counter()
    blocks: list[tuple[Element, str]] = []
    run: list[str] = []
    owner, linked, links, here = root, 0, 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            blocks.append((owner, text))
            owner.chars += len(text)
            owner.linked += min(linked, len(text))
        linked = 0

    def close(element: Element) -> None:
        nonlocal at, links
        end = element.parent
        while at is not end:
            links -= at.tag == "a"
            unclosed[at.tag] -= 1
            at = at.parent

    while True:
        found = _TAG.search(page, here)
        if not at.hidden and (piece := page[here : found.start() if found else len(page)]):
            if not run:
                owner = at
            run.append(piece)
            linked += len(piece) * (links > 0)
        if not found:
            break
        here = found.end()
        tag = found[2] or found[5]
        if not tag:
            continue
        tag, closing = tag.lower(), bool(found[1] or found[4])
        if tag in BLOCKS:
            flush()
        elif tag in ("br", "td", "th"):
            run.append(" ")
        if closing:
            if not unclosed[tag]:
                continue
            up = at
            while up is not root and up.tag != tag:
                # a closing tag reaches no further than the block around it
                up = root if up.tag in BLOCKS and tag not in BLOCKS else up.parent
            if up is not root:
                close(up)
            continue
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.IGNORECASE).search(page, here)
            here = end.end() if end else len(page)
            continue
        if tag in VOID:
            continue
        ended = ENDS.get(tag, ()) if tag not in BLOCKS or tag in ENDS else ("p",)
        up = at if ended else root
        while up is not root and up.tag not in ended and (up.tag not in BLOCKS and up.tag not in ("td", "th")):
            up = up.parent
        if up.tag in ended:
            close(up)
        at = Element(tag, at, found[3] or found[6] or "")
        elements.append(at)
        unclosed[tag] += 1
        links += tag == "a"
    flush()
    return blocks, elements


def main_text(page: str | None) -> str:
    """The blocks of the main text, joined by empty lines; an empty text for a page that is null or has none."""
    blocks, elements = text_blocks(page or "")
    scored: dict[int, Element] = {}
    for element, text in blocks:
        sure = DOUBTFUL_SHARE if element.doubtful else 1
        while element.tag not in BLOCKS and element.parent is not None:
            element = element.parent
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (len(text) >= 25) * sure
        around = element.parent or element
        for share in (1.0, 0.5, 0.25):
            around.points += share * points
            scored[id(around)] = around
            if around.parent is None:
                break
            around = around.parent
    if not blocks:
        return ""
    for element in reversed(elements[1:]):  # what an element holds counts for those around it
        element.parent.chars += element.chars
        element.parent.linked += element.linked
    worth = lambda e: e.points * (1 - e.linked / max(e.chars, 1))
    best = max(scored.values(), key=worth)
    whole = _within(best, ("article",)) or _within(best, ("main",))
    if whole is None and best.parent is not None:
        # an article without an element of its own: its parts are siblings with a fair share of the points
        others = [e for e in scored.values() if e.parent is best.parent and e is not best]
        if any(worth(e) >= 0.2 * worth(best) for e in others):
            best = best.parent
    best = whole or best
    for element in elements:
        element.kept = element is best or (element.parent is not None and element.parent.kept and not element.boilerplate)
    return "\n\n".join(text for element, text in blocks if element.kept)


def extracted_text(page: str) -> Column:
    """The main text of the column ``page``; see main_text."""

    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in column], pa.string())

    return F.arrow_udf(extract, "string")(F.col(page))
