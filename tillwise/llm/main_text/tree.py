"""Lenient HTML parser that builds an element tree over a page's text segments. Parses any input in linear time."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

# HTML tag categories: void elements, elements that render no page text, and block elements that start a new line.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist dialog iframe noscript object rp select svg template video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address blockquote details dl figure hgroup ol p pre table ul".split()
)
ITEM_TAGS = frozenset(
    "caption dd dt figcaption legend li summary tbody tfoot th thead tr".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center div fieldset footer form header main menu nav section td".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | ITEM_TAGS | CONTAINER_TAGS

# Open blocks that each start tag implicitly closes, since their end tags are optional in HTML. Any block closes a <p>.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(BLOCK_TAGS, {"p"}),
    **dict.fromkeys([*HEADING_TAGS, "p"], {"p", *HEADING_TAGS}),
    "li": {"p", "li"},
    **dict.fromkeys(["dd", "dt"], {"p", "dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
}

# Matches a comment, a raw text element, a tag, or a declaration. End of input terminates any of them.
_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(noembed|noframes|script|style|textarea|title)(?=[\s>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<[!?/][^>]*>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element spanning ``Page.pieces[start:end]``.

    ``own_chars`` is the number of non-whitespace characters directly in the element, excluding its descendants.
    """

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    start: int
    end: int = 0
    own_chars: int = 0
    children: list[Element] = field(default_factory=list)


class Page:
    """A parsed HTML page.

    ``elements`` is in document order, starting with the body. ``pieces`` holds the decoded text segments, with None
    marking a line break.
    """

    def __init__(self, markup: str):
        self.elements = [Element("body", {}, None, 0)]
        self.pieces: list[str | None] = []
        self._open, self._open_blocks = self.elements[:], self.elements[:]
        self._open_by_tag: dict[str, list[Element]] = defaultdict(list)
        pos = 0
        for match in _MARKUP_PATTERN.finditer(markup):
            self._add_text(markup[pos : match.start()])
            pos = match.end()
            tag = (match["tag"] or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            if match["end"]:
                self._end_tag(tag)
            else:
                self._start_tag(tag, match["attributes"])
        self._add_text(markup[pos:])
        for element in self._open:
            element.end = len(self.pieces)

    def _add_text(self, raw: str) -> None:
        if raw:
            text = (
                html.unescape(_OVERLONG_CHARREF_PATTERN.sub("&#0;", raw))
                if "&" in raw
                else raw
            )
            self.pieces.append(text)
            self._open[-1].own_chars += sum(map(len, text.split()))

    def _start_tag(self, tag: str, raw_attrs: str) -> None:
        while self._open_blocks[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open_blocks[-1])
        if tag == "a":
            self._end_tag(tag)
        if tag in BLOCK_TAGS or tag in ("br", "hr"):
            self.pieces.append(None)
        if tag in VOID_TAGS:
            return
        attr_matches = _ATTRIBUTE_PATTERN.findall(raw_attrs)
        # The trailing slash in <form action=/search/> is part of the unquoted value, so the tag is not self-closing.
        if (
            raw_attrs.endswith("/")
            and tag != "a"
            and not (attr_matches and attr_matches[-1][-1].endswith("/"))
        ):
            return
        attributes = {
            name.lower(): "".join(value) for name, *value in reversed(attr_matches)
        }
        element = Element(tag, attributes, self._open[-1], len(self.pieces))
        for element_list in (
            self._open[-1].children,
            self.elements,
            self._open,
            self._open_by_tag[tag],
        ):
            element_list.append(element)
        if tag in BLOCK_TAGS:
            self._open_blocks.append(element)

    def _end_tag(self, tag: str) -> None:
        """Handle an end tag. Unmatched end tags close nothing, nor do formatting tags that would also close a block."""
        if stack := self._open_by_tag[tag]:
            if (
                tag in BLOCK_TAGS
                or tag in HIDDEN_TAGS
                or tag == "a"
                or self._open_blocks[-1].start <= stack[-1].start
            ):
                self._close(stack[-1])
        elif tag in BLOCK_TAGS:
            self.pieces.append(None)

    def _close(self, element: Element) -> None:
        closed = None
        while closed is not element:
            closed = self._open.pop()
            closed.end = len(self.pieces)
            self._open_by_tag[closed.tag].pop()
            if closed.tag in BLOCK_TAGS:
                self._open_blocks.pop()
                self.pieces.append(None)
