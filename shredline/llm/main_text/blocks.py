"""Parse possibly malformed HTML into a tree of block elements whose leaves are visible text blocks."""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np

from shredline.llm.main_text.markup import (
    CONTENT_NAMES,
    FORM_CONTROL_TAGS,
    DOCUMENT_TAGS,
    BOILERPLATE_NAMES,
    GROUP,
    GROUP_OF_TAG,
    HEADER_NAMES,
    IMPLIED_END_TAGS,
    RAW_TEXT_TAGS,
    HIDDEN_TAGS,
    VOID_TAGS,
)

# Hints derived from an element's class, id, role and itemprop. The highest value takes precedence.
UNNAMED, NAMED, CONTENT_HINT, HEADER_HINT, FURNITURE_HINT = HINTS = range(5)

_HINT_OF_WORD = {
    **dict.fromkeys(CONTENT_NAMES, CONTENT_HINT),
    **dict.fromkeys(HEADER_NAMES, HEADER_HINT),
    **dict.fromkeys(BOILERPLATE_NAMES, FURNITURE_HINT),
}
_MARKUP = re.compile(
    rf"""<(?: ({"|".join(RAW_TEXT_TAGS)}) (?=[\s/>]) .*? (?: </\1[^>]*+>? | \Z )
            | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?: "[^"]*+" | '[^']*+' )?+ )*+) >?
            | !-- (?: -?> | .*? (?: --!?> | \Z ) )
            | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Forest(NamedTuple):
    """Block trees for multiple pages, with each page's nodes in document order starting at its root.

    Attributes:
        parent: Index of the parent node. A root is its own parent.
        depth: Number of ancestors.
        end: Exclusive end index of the node's subtree.
        group: Element category, or ``text``.
        hint: Hint derived from the class, id, role and itemprop attributes.
        style: Id shared by elements with the same tag and class.
        linked: Number of characters in a text block that are inside links.
        controls: Number of form controls directly inside an element.
        text: Text of each leaf, or the empty string for elements.
    """

    parent: np.ndarray
    depth: np.ndarray
    end: np.ndarray
    group: np.ndarray
    hint: np.ndarray
    style: np.ndarray
    linked: np.ndarray
    controls: np.ndarray
    text: list[str]

    def pages(self) -> np.ndarray:
        """Return the page index of each node."""
        return np.cumsum(self.depth == 0) - 1

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values`` over each node's subtree, including the node itself."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def count_above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors that are set in ``mask``, including the node itself."""
        return np.cumsum(
            mask - np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        )

    def texts_of(self, mask: np.ndarray) -> list[str]:
        """Return each page's text blocks selected by ``mask``, joined with newlines."""
        page_indices = self.pages()
        lines: list[list[str]] = [[] for _ in range(page_indices[-1] + 1)]
        for node in np.flatnonzero(mask & (self.group == GROUP["text"])):
            lines[page_indices[node]].append(self.text[node])
        return list(map("\n".join, lines))


def parse_pages(pages: Iterable[str | None]) -> Forest:
    """Parse full pages in linear time, decoding character references and collapsing whitespace."""
    builder = _ForestBuilder()
    for html in pages:
        builder.add_page(html or "")
    return Forest(*np.array(builder.nodes, np.int64).T.copy(), builder.texts)


class _OpenElement(NamedTuple):
    """Parser stack entry: an open tag, the block node that owns its text, and the state that text inherits."""

    tag: str
    node: int
    unseen: bool = False
    linked: bool = False
    hint: int = UNNAMED


class _ForestBuilder:
    _DEPTH, _END, _CONTROLS = map(Forest._fields.index, ("depth", "end", "controls"))

    def __init__(self) -> None:
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self._stack: list[_OpenElement] = []
        self._levels: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[tuple[str, _OpenElement]] = []
        self._styles: dict[tuple[str, str], int] = {}

    def add_page(self, html: str) -> None:
        root = len(self.nodes)
        self.nodes.append([root, 0, 0, GROUP["root"], UNNAMED, 0, 0, 0])
        self.texts.append("")
        self._stack = [_OpenElement("", root)]
        parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        self._text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag and (tag := tag.lower()) not in DOCUMENT_TAGS:
                self._end(tag) if closing else self._start(tag, attributes)
            self._text(text)
        self._close_from(1)
        self._flush()
        self.nodes[root][self._END] = len(self.nodes)

    def _text(self, text: str) -> None:
        if text and not self._stack[-1].unseen:
            self._pieces.append((_unescape_html(text), self._stack[-1]))

    def _start(self, tag: str, attributes: str) -> None:
        group = GROUP_OF_TAG.get(tag)
        if (
            group
            and self._levels["p"]
            and not self._stack[-1].unseen > self._stack[self._levels["p"][-1]].unseen
        ):
            self._close_from(self._levels["p"][-1])
        if tag in IMPLIED_END_TAGS:
            close_level, scope_level = map(self._innermost, IMPLIED_END_TAGS[tag])
            if close_level > scope_level:
                self._close_from(close_level)
        parent = self._stack[-1]
        self.nodes[parent.node][self._CONTROLS] += tag in FORM_CONTROL_TAGS
        is_hidden, is_link, hint, classes = (
            _classify_element(tag, attributes)
            if attributes
            else (False, False, UNNAMED, "")
        )
        in_hidden_subtree = parent.unseen or is_hidden or tag in HIDDEN_TAGS
        if (group or tag in ("br", "hr")) and not in_hidden_subtree:
            self._flush()
        if tag in VOID_TAGS or not group and attributes.endswith("/") and not is_link:
            return
        node = parent.node
        inline_hint = max(hint, parent.hint)
        if group and not in_hidden_subtree:
            style = self._styles.setdefault((tag, classes), len(self._styles) + 1)
            node = self._add(parent.node, group, hint, style)
            inline_hint = UNNAMED
        self._levels[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag, node, in_hidden_subtree, parent.linked or is_link, inline_hint
            )
        )

    def _end(self, tag: str) -> None:
        """Close an element and its open descendants. Inline formatting tags never close a block."""
        if self._levels[tag]:
            level = self._levels[tag][-1]
            element = self._stack[level]
            parent = self._stack[level - 1]
            if (
                element.node == self._stack[-1].node
                or element.node != parent.node
                or element.unseen
                or element.linked
            ):
                self._close_from(level)
        elif tag in ("p", "br"):
            self._flush()

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            [self._levels[tag][-1] for tag in tags if self._levels[tag]], default=0
        )

    def _close_from(self, level: int) -> None:
        while len(self._stack) > level:
            if (node := self._stack[-1].node) != self._stack[-2].node:
                self._flush()
                self.nodes[node][self._END] = len(self.nodes)
            self._levels[self._stack.pop().tag].pop()

    def _flush(self) -> None:
        """Flush the buffered fragments into a text node, unless they are only whitespace."""
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        if text := " ".join("".join([fragment for fragment, _ in fragments]).split()):
            link_chars = sum(
                [
                    len(fragment.strip())
                    for fragment, element in fragments
                    if element.linked
                ]
            )
            hint = min(
                [
                    element.hint
                    for fragment, element in fragments
                    if not fragment.isspace()
                ]
            )
            self._add(
                self._stack[-1].node,
                GROUP["text"],
                hint,
                0,
                min(link_chars, len(text)),
                text,
            )

    def _add(
        self,
        parent: int,
        group: int,
        hint: int,
        style: int,
        link_chars: int = 0,
        text: str = "",
    ) -> int:
        node = len(self.nodes)
        self.nodes.append(
            [
                parent,
                self.nodes[parent][self._DEPTH] + 1,
                node + 1,
                group,
                hint,
                style,
                link_chars,
                0,
            ]
        )
        self.texts.append(text)
        return node


def _classify_element(tag: str, attributes: str) -> tuple[bool, bool, int, str]:
    """Parse an element's attributes and return ``(is_hidden, is_link, hint, classes)``."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = (
        "hidden" in values
        or "style" in values
        and bool(_INVISIBLE_STYLE.search(values["style"]))
    )
    names = " ".join(
        [values[name] for name in ("class", "id", "role", "itemprop") if name in values]
    )
    hint = max(
        [_HINT_OF_WORD.get(word.lower(), NAMED) for word in _NAME_WORD.findall(names)],
        default=UNNAMED,
    )
    return is_hidden, tag == "a" and "href" in values, hint, values.get("class", "")


def _unescape_html(text: str) -> str:
    """Decode HTML character references. Overlong decimal ones become U+FFFD to avoid Python's int digit limit."""
    return unescape(
        re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text)
        if "&#" in text
        else text
    )
