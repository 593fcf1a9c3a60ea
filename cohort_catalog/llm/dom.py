"""Lenient, linear-time HTML parser that builds a tree of block elements and text nodes."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from html import unescape
from typing import NamedTuple

ROOT, TEXT = "#root", "#text"

# Element categories based on the HTML standard.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var".split()
)
_IGNORED_TAGS = frozenset("img link meta source wbr".split())
_CHILDLESS_TAGS = frozenset(
    "area base br col embed head hr html input param track".split()
)
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?", re.I)
    for tag in "iframe noscript script style svg template textarea title".split()
}
_CLOSED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.S,
)
# Python refuses to parse integers with thousands of digits. No valid code point is that large.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Node(NamedTuple):
    """An element with its raw `attributes`, or a `text` block with `n_linked` characters of link text."""

    parent: int
    depth: int
    tag: str
    attributes: str = ""
    text: str = ""
    n_linked: int = 0


def parse(
    html: str, is_standalone: Callable[[str], bool] = lambda attributes: False
) -> list[Node]:
    """Parse HTML into nodes in document order, root first. Scripts, styles and comments are dropped.

    Within a text block, character references are decoded and whitespace is collapsed. `<br>` ends a block.
    An inline element at the start of a block gets its own node if `is_standalone` accepts its attributes.
    """
    builder = _TreeBuilder()
    pos = int(html.startswith("\N{BYTE ORDER MARK}"))
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag == "a":
            builder.in_link = not closing and "href" in attributes.lower()
        if tag in _NON_RENDERED_END_PATTERNS:
            if not closing and not attributes.endswith("/"):
                end_tag = _NON_RENDERED_END_PATTERNS[tag].search(html, pos)
                pos = end_tag.end() if end_tag else len(html)
        elif closing:
            if tag not in _INLINE_TAGS or builder.n_open[tag]:
                builder.close(tag)
        elif tag in _INLINE_TAGS:
            if (
                "class" in attributes
                and builder.is_between_blocks()
                and is_standalone(attributes)
            ):
                builder.open(tag, attributes)
        elif tag and tag not in _IGNORED_TAGS:
            builder.open(tag, attributes)
    builder.add_text(html[pos:])
    builder.end_block()
    return builder.nodes


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(-1, 0, ROOT)]
        self.in_link = False
        self._path = [0]
        self.n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._n_linked = 0

    def add_text(self, raw: str) -> None:
        if self._pieces or raw.strip():
            text = (
                unescape(
                    _OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw)
                )
                if "&" in raw
                else raw
            )
            self._pieces.append(text)
            self._n_linked += len(text.strip()) if self.in_link else 0

    def is_between_blocks(self) -> bool:
        return not self._pieces

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.nodes.append(
                    Node(
                        self._path[-1],
                        len(self._path),
                        TEXT,
                        "",
                        text,
                        min(self._n_linked, len(text)),
                    )
                )
            self._pieces, self._n_linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        self.end_block()
        if tag not in _CHILDLESS_TAGS:
            while self.nodes[self._path[-1]].tag in ("p", *_CLOSED_BY.get(tag, ())):
                self._pop()
            self.nodes.append(Node(self._path[-1], len(self._path), tag, attributes))
            self._path.append(len(self.nodes) - 1)
            self.n_open[tag] += 1
        elif tag == "input":
            self.nodes.append(Node(self._path[-1], len(self._path), tag))

    def close(self, tag: str) -> None:
        self.end_block()
        if self.n_open[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag = self.nodes[self._path.pop()].tag
        self.n_open[tag] -= 1
        # An unclosed link ends with its enclosing paragraph, list item, cell or container.
        self.in_link &= tag not in ("p", "li", "td", "div", "nav")
        return tag
