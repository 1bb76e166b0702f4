"""Parse HTML into a tree of block elements and their text blocks. Malformed markup is accepted."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their effect on text extraction: block tags start a new block, void tags
# have no content, and the content of non-content tags is never extracted.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre "
    "section summary table td th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)

# The open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}>?"
    r"(.*?)(?:</\1\b[^>]*>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes such as "has-sidebar" or "tag-social" describe related content, not the element's role.
_QUALIFIER = re.compile(r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*")
_GENERATED_NAME = re.compile(r"\w*\d[a-z]\w*")
# Character references this long are invalid and can exceed Python's digit limit for parsing ints.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{1000,};?")
# As in browsers, elements nested deeper than this become siblings. Their text is kept.
_MAX_DEPTH = 100


class Shape(NamedTuple):
    """An element's subtree structure, with identical child shapes deduplicated."""

    label: str
    children: tuple[Shape, ...]


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element. ``names`` holds the words in its class, id, role and itemprop attributes."""

    tag: str
    label: str
    names: frozenset[str] = frozenset()
    is_silent: bool = False
    parent: Element | None = None
    children: list[Element] = field(default_factory=list)
    shape: Shape | None = None

    def lineage(self) -> Iterator[Element]:
        element = self
        while element:
            yield element
            element = element.parent


class TextBlock(NamedTuple):
    element: Element
    text: str
    linked_chars: int


class Page:
    """A parsed page. ``elements`` (root first) and ``blocks`` are in document order."""

    def __init__(self, html: str):
        self.title = ""
        self.elements = [Element("body", "body")]
        self.blocks: list[TextBlock] = []
        self._open, self._open_tags = self.elements[:], {}
        self._pending = []
        self._linked_chars = 0
        self._link_depth = 0
        parts = _MARKUP.split(html)
        self._add_text(parts[0])
        for raw_tag, raw, slash, tag, attributes, text in zip(
            *(parts[n::6] for n in range(1, 7))
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            elif raw and not self.title and raw_tag.lower() == "title":
                self.title = raw
            if text:
                self._add_text(text)
        while len(self._open) > 1:
            self._close()
        self._end_block()
        for element in reversed(self.elements):
            shapes = dict.fromkeys(child.shape for child in element.children)
            element.shape = Shape(element.label, tuple(shapes))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close()
            self._end_block()
        elif tag == "br":
            # A single <br> is whitespace, and two in a row end the block.
            if self._pending[-1:] == ["\n"]:
                self._end_block()
            self._pending.append("\n")
        elif tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)
        if tag in VOID_TAGS or (tag not in BLOCK_TAGS and attributes.endswith("/")):
            return
        is_excluded = (
            self._open[-1].is_silent
            or tag in NON_CONTENT_TAGS
            or _is_hidden(tag, attributes)
        )
        if is_excluded or tag in BLOCK_TAGS:
            parent = self._open[min(len(self._open) - 1, _MAX_DEPTH)]
            element = Element(
                tag, *_extract_label_and_names(tag, attributes), is_excluded, parent
            )
            self._open.append(element)
            self._open_tags[tag] = self._open_tags.get(tag, 0) + 1
            if not is_excluded:
                parent.children.append(element)
                self.elements.append(element)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags.get(tag):
            while self._close().tag != tag:
                pass

    def _close(self) -> Element:
        self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return element

    def _add_text(self, text: str) -> None:
        if self._open[-1].is_silent:
            return
        if "&" in text:
            text = unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text))
        if not text.isspace():
            self._pending.append(text)
            self._linked_chars += len(text) if self._link_depth else 0
        elif self._pending and not self._pending[-1].isspace():
            self._pending.append(" ")

    def _end_block(self) -> None:
        if self._pending and not self._open[-1].is_silent:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append(TextBlock(self._open[-1], text, self._linked_chars))
            self._pending, self._linked_chars = [], 0


def _values(attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }


def _is_hidden(tag: str, attributes: str) -> bool:
    if ("hidden" not in attributes and "none" not in attributes) or tag in (
        "html",
        "body",
    ):
        return False
    values = _values(attributes)
    return "hidden" in values or bool(_INVISIBLE.search(values.get("style", "")))


@lru_cache(maxsize=4096)
def _extract_label_and_names(tag: str, attributes: str) -> tuple[str, frozenset[str]]:
    """Return an element's label and the words in its identifying attributes.

    The label is the tag plus the first class or the id, without any numeric suffix, since that
    may vary between pages.
    """
    values = _values(attributes)
    raw_names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    primary_name = re.sub(r"[-_]\d+$", "", "".join(raw_names.split()[:1]))
    semantic_names = _GENERATED_NAME.sub("", _QUALIFIER.sub("", raw_names))
    words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", semantic_names)
    return f"{tag}.{primary_name}", frozenset(map(str.lower, words))
