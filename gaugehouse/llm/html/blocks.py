"""Parse an HTML page into text blocks: the runs of visible text between block-level tags.

Any string is accepted. Unclosed tags and extra closing tags are handled roughly as browsers handle
them, in time linear in the length of the page.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML tags, grouped by how the parser treats them.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search section
    summary table td th tr ul
    """.split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("iframe script style textarea title".split())
HIDDEN_TAGS = frozenset(
    "audio button canvas noscript object select svg template video".split()
)
# Maps a start tag to the open elements that it implicitly closes.
CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Deeper elements are flattened into siblings, which keeps their text and bounds the path length.
MAX_DEPTH = 64

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
    | (?P<slash>/?)(?P<tag>[A-Za-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python raises an error when parsing integers with thousands of digits.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    depth: int

    def path(self) -> list["Element"]:
        """Return the elements from the root down to this one."""
        return [*self.parent.path(), self] if self.parent else [self]


@dataclass(slots=True)
class Block:
    """A run of text and its DOM path, with entities decoded and whitespace collapsed."""

    text: str
    link_share: float
    path: list[Element]


@dataclass
class Page:
    """A page's title and its text blocks in document order."""

    title: str = ""
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse a page into blocks, skipping scripts, styles, comments, controls and hidden content."""
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    html = _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html)
    builder, position = _PageBuilder(), 0
    while match := _MARKUP.search(html, position):
        builder.add_text(html[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if match["slash"]:
            builder.close(tag)
        elif tag in RAW_TEXT_TAGS and not match["attributes"].endswith("/"):
            end_match = _RAW_TEXT_END[tag].search(html, position)
            end = (
                end_match.start()
                if end_match
                else position if tag == "title" else len(html)
            )
            if tag == "title" and not builder.page.title:
                builder.page.title = " ".join(unescape(html[position:end]).split())
            position = end
        elif tag:
            builder.open(tag, match["attributes"])
    builder.add_text(html[position:])
    builder.end_block()
    return builder.page


class _OpenTag(NamedTuple):
    """An open tag, its innermost block-level element, and whether its text is linked or hidden."""

    tag: str
    element: Element
    linked: bool
    unseen: bool


class _PageBuilder:
    def __init__(self):
        self.page = Page()
        self._stack = [
            _OpenTag("", Element("", {}, None, 0), linked=False, unseen=False)
        ]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._linked_size = 0

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].unseen:
            self._parts.append(unescape(text))
            if self._stack[-1].linked:
                self._linked_size += len(self._parts[-1].strip())

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            link_share = min(self._linked_size / len(text), 1.0)
            self.page.blocks.append(
                Block(text, link_share, self._stack[-1].element.path())
            )
        self._parts, self._linked_size = [], 0

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag == "br":
            self.add_text(" ")
        if tag in BLOCK_TAGS:
            self._close_implied(tag)
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and raw_attrs.endswith("/")
        ):
            return
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(raw_attrs)
        }
        _, element, linked, hidden = self._stack[-1]
        if tag in BLOCK_TAGS and not hidden:
            parent = element if element.depth < MAX_DEPTH else element.parent
            element = Element(tag, attributes, parent, parent.depth + 1)
        linked = linked or (tag == "a" and "href" in attributes)
        self._stack.append(
            _OpenTag(tag, element, linked, hidden or _is_hidden(tag, attributes))
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in HEADINGS and self._stack[-1].element.tag in HEADINGS:
            tag = self._stack[-1].element.tag
        if not self._open_tags[tag]:
            self.add_text(" " if tag in ("p", "br") else "")
            return
        closed_tag = None
        while closed_tag != tag:
            if self._stack[-1].element is not self._stack[-2].element:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1

    def _close_implied(self, tag: str) -> None:
        """End the current block and close the elements that cannot contain block-level `tag`."""
        innermost = self._stack[-1]
        if innermost.unseen and innermost.element is self._stack[-2].element:
            return
        self.end_block()
        while (
            parent_tag := self._stack[-1].element.tag
        ) == "p" or parent_tag in CLOSED_BY.get(tag, ()):
            self.close(parent_tag)


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    # Treat <html> and <body> as visible: pages hide them only until their scripts have run.
    if tag in HIDDEN_TAGS or tag in ("html", "body") or not attributes:
        return tag in HIDDEN_TAGS
    return "hidden" in attributes or bool(
        _INVISIBLE.search(attributes.get("style", ""))
    )
