"""Extracts the main text of web pages by a minimum cut.

A page becomes a row of text blocks. A linear classifier over a block's containers, class names,
links and length says how costly it is to call the block content or boilerplate; these costs are
the capacities to two terminals. Neighbouring blocks are tied, the more closely the nearer they
are in the page's tree, so a short line between paragraphs goes with them. The maximum flow
between the terminals then separates content from boilerplate at the least total cost.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
HIDDEN = "script style noscript template svg iframe object title select textarea button".split()
#: Elements that end the block before them.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: An open element that a new one of the same group ends.
ENDED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
#: Elements and words in class names or ids that mark boilerplate, and those that mark content.
BOILERPLATE_TAGS = set("nav aside footer form menu dialog".split())
BOILERPLATE_WORDS = set(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification "
    "overlay pagination pager popup promo promoted promotion recommended related replies reply respond share sharing "
    "sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
CONTENT_TAGS = {"article", "main"}
CONTENT_WORDS = set("article body content entry main post story text".split())
#: Weights of the classifier; a positive sum speaks for content.
BOILERPLATE, CONTENT_TAG, CONTENT_WORD, TEXT_TAG, PER_WORD, LINKED, BASE = -12.0, 5.0, 1.5, 1.0, 0.05, -4.0, -1.5
MOST_WORDS = 40
#: Ties of neighbours: any two, and what shared containers add.
ADJACENT, SIBLINGS = 0.2, 0.6
#: A boilerplate mark around over half of a page's text is void if that is so many times the unmarked text.
PREVAILS = 3
_SCALE = 1000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>" + "|".join(HIDDEN) + r")(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^\"'>]++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class _Element:
    """An open element. ``mark`` is the nearest container marked as boilerplate, maybe itself."""

    __slots__ = ("tag", "parent", "score", "linked", "in_content", "mark")

    def __init__(self, tag: str, attributes: str, parent: _Element | None):
        self.tag, self.parent = tag, parent
        self.linked = tag == "a" or bool(parent and parent.linked)
        self.in_content = tag in CONTENT_TAGS or bool(parent and parent.in_content)
        words = {w.lower() for found in _NAMES.findall(attributes) for w in _WORD.findall(" ".join(found))} if attributes else set()
        # Class names of an article tell its layout or topic ("has-sidebar"), not that it is boilerplate.
        named = words & BOILERPLATE_WORDS and tag not in CONTENT_TAGS and tag not in ("html", "head", "body")
        self.mark = parent.mark if parent else None
        score = CONTENT_TAG if tag in CONTENT_TAGS else CONTENT_WORD if words & CONTENT_WORDS else 0.0
        if tag in BOILERPLATE_TAGS or (tag == "header" and not self.in_content) or named:
            self.mark = _Mark(self.mark, score)
            score = 0.0
        self.score = score + (parent.score if parent else 0.0)


class _Mark:
    """A container marked as boilerplate; ``chars`` counts its text outside links."""

    __slots__ = ("above", "depth", "chars", "own_chars", "unmarked_score", "void", "score")

    def __init__(self, above: _Mark | None, unmarked_score: float):
        self.above, self.depth = above, above.depth + 1 if above else 1
        self.chars = self.own_chars = 0
        self.unmarked_score, self.void, self.score = unmarked_score, False, 0.0


def text_blocks(html: str) -> list[tuple[str, _Element, float]]:
    """Blocks in page order: text, container, and the share of its characters inside links."""
    blocks, parts, linked = [], [], 0
    at = root = _Element("html", "", None)
    block = root

    def finish() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((text, block, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) if at.linked else 0

    begin = 0
    for token in _TOKEN.finditer(html):
        add(html[begin : token.start()])
        begin = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag in BLOCKS:
            finish()
        if token["end"]:
            opened = at
            while opened.parent and opened.tag != tag and (tag in BLOCKS or opened.tag not in BLOCKS):
                opened = opened.parent
            if opened.tag == tag and opened.parent:
                at = opened.parent
        elif tag not in VOID:
            if tag in BLOCKS:
                ended, opened = ENDED_BY.get(tag, {"p"}), at
                while opened.parent and (opened.tag in ended or opened.tag not in BLOCKS):
                    if opened.tag in ended:
                        at = opened.parent
                    opened = opened.parent
            at = _Element(tag, token["rest"], at)
        if tag in BLOCKS:
            block = at
            while block.tag not in BLOCKS and block.parent:
                block = block.parent
    add(html[begin:])
    finish()
    return blocks


def source_side(supply: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    ``supply`` > 0 is a node's capacity from the source, < 0 its capacity to the sink; ``edges``
    (a, b, capacity) work both ways. Flow is pushed along shortest open paths.
    """
    room: list[dict[int, int]] = [{} for _ in supply]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    left = list(supply)
    while True:
        via = {i: -1 for i, units in enumerate(left) if units > 0}
        queue, end = deque(via), None
        while queue and end is None:
            a = queue.popleft()
            for b, capacity in room[a].items():
                if capacity and b not in via:
                    via[b] = a
                    if left[b] < 0:
                        end = b
                        break
                    queue.append(b)
        if end is None:
            return [i in via for i in range(len(supply))]
        path = [end]
        while via[path[-1]] >= 0:
            path.append(via[path[-1]])
        units = min(left[path[-1]], -left[end], *(room[a][b] for b, a in zip(path, path[1:], strict=False)))
        left[path[-1]] -= units
        left[end] += units
        for b, a in zip(path, path[1:], strict=False):
            room[a][b] -= units
            room[b][a] += units


def weigh_marks(blocks: list[tuple[str, _Element, float]]) -> None:
    """Set the score of every boilerplate mark; marks around the page's main text are void.

    A page-wide form or a wrapper named after its sidebar says nothing about the text inside. So a
    mark is void if it holds most of the page's text, or the page's articles when none is unmarked,
    unless there is much unmarked text beside it.
    """
    marks: dict[_Mark, None] = {}
    articles: dict[str, dict[_Mark | None, None]] = {tag: {} for tag in CONTENT_TAGS}
    seen: set[_Element] = set()
    total = unmarked = 0
    for text, container, linked in blocks:
        chars = round(len(text) * (1 - linked))
        total += chars
        mark = container.mark
        if mark:
            mark.own_chars += chars
        else:
            unmarked += chars
        while mark and mark not in marks:
            marks[mark] = None
            mark = mark.above
        at = container
        while at and at not in seen:
            seen.add(at)
            if at.tag in CONTENT_TAGS:
                articles[at.tag][at.mark] = None
            at = at.parent
    outer_first = sorted(marks, key=lambda m: m.depth)
    for mark in reversed(outer_first):
        mark.chars += mark.own_chars
        if mark.above:
            mark.above.chars += mark.chars
    for mark in outer_first:
        if 2 * mark.chars > total and mark.chars > PREVAILS * unmarked and (not mark.above or mark.above.void):
            mark.void = True
            unmarked += mark.own_chars
    around = articles["article"] or articles["main"]
    fewest = min((m.depth if m else 0 for m in around), default=0)
    for mark in around:
        while mark and mark.depth <= fewest:
            mark.void = mark.void or mark.chars > unmarked
            mark = mark.above
    for mark in outer_first:
        mark.score = (mark.unmarked_score if mark.void else BOILERPLATE) + (mark.above.score if mark.above else 0.0)


def main_text(html: str | None) -> str:
    """The content blocks of a page, joined by line feeds; empty if there are none."""
    blocks = text_blocks(html or "")
    weigh_marks(blocks)
    costs, ties = [], []
    for at, (text, container, linked) in enumerate(blocks):
        score = BASE + container.score + (container.mark.score if container.mark else 0.0)
        score += LINKED * linked + PER_WORD * min(MOST_WORDS, text.count(" ") + 1)
        score += TEXT_TAG if container.tag in ("p", "h1", "h2", "h3", "blockquote", "pre") else 0.0
        costs.append(round(_SCALE * score))
        if at:
            near = container.parent is blocks[at - 1][1].parent or container is blocks[at - 1][1]
            ties.append((at - 1, at, round(_SCALE * (ADJACENT + SIBLINGS * near))))
    content = source_side(costs, ties)
    return "\n".join(text for (text, _, _), kept in zip(blocks, content, strict=True) if kept)


def main_text_column(html: Column) -> Column:
    """:func:`main_text` of every page; a null page gives an empty text."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None) if len(pages) else pages.astype("object")

    return extract(html)
