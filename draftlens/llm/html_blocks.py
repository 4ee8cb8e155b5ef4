"""Leaf blocks of a web page: runs of text between block-level tags, with where they stand."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style noscript template svg math iframe object select textarea title".split())
# The head may lack its end tag: text or any tag but these ends it.
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
ASIDE = frozenset("nav header footer aside form".split())  # by their meaning no main text
# End tags that may be left out: such a tag ends the open ones listed, up to the element that holds them.
_CELLS = frozenset("td th".split())
_ROWS = _CELLS | {"tr", "caption"}
_GROUPS = _ROWS | {"thead", "tbody", "tfoot"}
ENDS_OPEN = {
    "li": (frozenset({"li"}), frozenset({"ul", "ol", "menu"})),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl"})), "dd": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "td": (_CELLS, frozenset({"tr", "table"})), "th": (_CELLS, frozenset({"tr", "table"})),
    "tr": (_ROWS, frozenset({"table"})),
    "thead": (_GROUPS, frozenset({"table"})), "tbody": (_GROUPS, frozenset({"table"})), "tfoot": (_GROUPS, frozenset({"table"})),
}
_NAMES = re.compile(r"[a-z]+")


@dataclass(eq=False)
class Element:
    """``path``: tags, and the words of class, id and role, of it and all around it; elements opened inside
    have numbers from ``number`` up to ``end``; ``own``: characters outside links of the blocks next to each other in it."""

    tag: str
    parent: Element | None
    path: frozenset[str]
    number: int
    end: int | None = None
    own: int = 0


@dataclass
class Block:
    """``linked``: characters in links; ``place``: whether it stands before, in or after the element that
    holds the most text, those of ``ASIDE`` not counted."""

    text: str
    element: Element
    linked: int
    place: str = ""

    @property
    def path(self) -> frozenset[str]:
        return self.element.path


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", None, frozenset(), 0)]
        self.count = Counter()  # open elements by tag
        self.number = 0
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.linked = self.in_link = self.hidden = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            element = self.open[-1]
            linked = min(self.linked, len(text))
            if element.path.isdisjoint(ASIDE):
                (element.parent or element).own += len(text) - linked
            self.blocks.append(Block(text, element, linked))
        self.text, self.linked = [], 0

    def end_head(self) -> None:
        if self.open[-1].tag == "head":
            self.handle_endtag("head")

    def close_top(self) -> str:
        element = self.open.pop()
        element.end = self.number
        self.count[element.tag] -= 1
        self.hidden -= element.tag in HIDDEN
        return element.tag

    def end_open(self, tags: frozenset[str], holders: frozenset[str]) -> None:
        """Close the outermost open one of ``tags`` that is still inside the nearest of ``holders``."""
        if not any(self.count[tag] for tag in tags):
            return
        found = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in holders:
                break
            if self.open[i].tag in tags:
                found = i
        while found is not None and len(self.open) > found:
            self.close_top()

    def handle_starttag(self, tag, attrs):
        if tag == "body" and self.count["head"]:
            self.handle_endtag("head")
        elif tag not in IN_HEAD:
            self.end_head()
        if tag in INLINE:
            self.in_link += tag == "a"
            if tag == "br":
                self.text.append(" ")
            return
        self.end_block()
        if tag in VOID:
            return
        if self.open[-1].tag == "p" or self.open[-1].tag == tag == "option":
            self.close_top()
        if tag in ENDS_OPEN:
            self.end_open(*ENDS_OPEN[tag])
        words = [w for name, value in attrs if name in ("class", "id", "role") and value for w in _NAMES.findall(value.lower())]
        around = self.open[-1]
        names = {tag, *(f".{w}" for w in words)}
        self.number += 1
        # Elements that add no name share the set of the one around them, so deep nesting takes no more memory.
        self.open.append(Element(tag, around, around.path if names <= around.path else around.path | names, self.number))
        self.count[tag] += 1
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag):
        if tag in INLINE:
            self.in_link = max(0, self.in_link - (tag == "a"))
            return
        self.end_block()
        self.in_link = 0
        if self.count[tag]:
            while self.close_top() != tag:
                pass

    def handle_data(self, data):
        if data.strip():
            self.end_head()
        if not self.hidden:
            self.text.append(data)
            self.linked += len(data) * (self.in_link > 0)


def leaf_blocks(html: str | None) -> list[Block]:
    """The visible text blocks of a page in order, references decoded and white space made single.

    Scripts, styles, comments and the head give none. Unclosed and cut-off pages are read as far
    as they go; null has no blocks.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    if parser.blocks:
        home = max((b.element.parent or b.element for b in parser.blocks), key=lambda e: e.own)
        end = parser.number if home.end is None else home.end
        for block in parser.blocks:
            at = block.element.number
            block.place = "before" if at < home.number else "in" if at <= end else "after"
    return parser.blocks
