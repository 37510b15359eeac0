"""Parse an HTML page into an outline of block elements, markup-derived flags and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import xxhash

# HTML tag categories.
_IGNORED_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas video audio select textarea "
    "button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption caption".split()
)
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_CONTAINER_TAGS = frozenset(
    "article main section div center address details summary fieldset hgroup table thead tbody "
    "tfoot tr td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate around the main content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar "
    "header masthead footer contentinfo copyright sidebar complementary related widget "
    "cookie cookies consent notice popup modal dialog newsletter subscribe share social "
    "comment comments reply replies".split()
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_MODIFIER_PATTERN = re.compile(r"\S*\b(?:has|with|no)[-_]\S+")
_LONG_NUMBER_PATTERN = re.compile(r"\d{3,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# A text block is substantial if its length is at least this fraction of the page's longest block.
_SUBSTANTIAL_SHARE = 1 / 4


class Node(NamedTuple):
    """A position in a site's layout tree. Its ``node`` id is stable across all pages of a host."""

    node: int
    parent: int | None
    depth: int
    label: str
    style: int
    furniture: bool
    main: bool
    prose: bool


class Block(NamedTuple):
    """A run of text directly inside a node, with the number of characters that are link text."""

    node: int
    text: str
    linked: int


def outline(host: str, html: str) -> tuple[list[Node], list[Block], int]:
    """Return a page's nodes (parents first), text blocks (in document order) and text fingerprint.

    Sibling paragraphs, headings and list items with the same label collapse into a single node.
    Other siblings with the same label are distinguished by position. ``style`` hashes the sequence
    of a node's child labels. Pages with the same substantial text blocks share a fingerprint.
    """
    parser = _OutlineParser()
    parser.feed(html)
    parser.close()
    _resolve_boilerplate_flags(parser.root)

    nodes: dict[int, Node] = {}
    parser.root.key = _hash(host)
    queue = [(parser.root, None, 0)]
    for element, parent, depth in queue:
        labels = [child.label for child in element.children]
        style = _hash(" ".join(label for label, _ in groupby(labels)))
        flags = element.furniture, element.main, element.tag in _PROSE_TAGS
        if element.key not in nodes:
            nodes[element.key] = Node(
                element.key, parent, depth, element.label, style, *flags
            )
        label_counts: dict[str, int] = {}
        for child in element.children:
            label_counts[child.label] = (
                0 if child.tag in _PROSE_TAGS else label_counts.get(child.label, 0) + 1
            )
            child.key = _hash(
                f"{element.key} {child.label} {label_counts[child.label]} {child.furniture}"
            )
            queue.append((child, element.key, depth + 1))
    blocks = [
        Block(element.key, text, link_chars)
        for element, text, link_chars in parser.blocks
    ]
    return list(nodes.values()), blocks, _fingerprint_text(parser.blocks)


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


@dataclass(slots=True)
class _Element:
    tag: str
    label: str
    furniture: bool = False
    main: bool = False
    titled: bool = False
    chars: int = 0
    children: list["_Element"] = field(default_factory=list)
    key: int = 0


class _OpenTag(NamedTuple):
    """An open tag, its innermost block tag, and the element that receives its visible text."""

    tag: str
    block: str
    element: _Element | None


class _OutlineParser(HTMLParser):
    """HTML parser that builds a tree of block elements, tolerating unclosed and unmatched tags."""

    def __init__(self) -> None:
        super().__init__()
        self.root = _Element("body", "body")
        self.blocks: list[tuple[_Element, str, int]] = []
        self._open = [_OpenTag("body", "body", self.root)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        while tag in _BLOCK_TAGS and self._open[-1].block in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.handle_endtag(self._open[-1].block)
        block_tag = (
            tag if tag in _BLOCK_TAGS or tag in _IGNORED_TAGS else self._open[-1].block
        )
        self._open.append(_OpenTag(tag, block_tag, self._element_for(tag, dict(attrs))))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag == "p":
                self._end_block()
            return
        while True:
            current, parent = self._open[-1], self._open[-2]
            if current.element and current.element is not parent.element:
                self._end_block()
            self._open.pop()
            self._open_tags[current.tag] -= 1
            if current.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if self._open[-1].element:
            self._pieces.append(data)
            self._linked += len(data) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` sections as comments, as browsers do. The base class raises on most."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while not self._open[-1].element:
            self._open.pop()
        self._end_block()

    def _element_for(self, tag: str, attrs: dict[str, str | None]) -> _Element | None:
        parent = self._open[-1].element
        is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
            attrs.get("style") or ""
        )
        if not parent or is_hidden or tag in _IGNORED_TAGS:
            return None
        attr_text = " ".join(filter(None, map(attrs.get, ("class", "id", "role"))))
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or bool(attr_text)
            and _has_boilerplate_keyword(attr_text)
        )
        if tag not in _BLOCK_TAGS and not is_boilerplate:
            return parent

        self._end_block()
        is_main = tag in ("main", "article") or attrs.get("role") == "main"
        label = (
            f"{tag} {_LONG_NUMBER_PATTERN.sub('0', attr_text)}" if attr_text else tag
        )
        element = _Element(
            tag, label, is_boilerplate, is_main, titled=tag in ("h1", "main")
        )
        parent.children.append(element)
        return element

    def _end_block(self) -> None:
        if self._pieces and (element := self._open[-1].element):
            if text := " ".join("".join(self._pieces).split()):
                element.chars += len(text)
                self.blocks.append((element, text, min(self._linked, len(text))))
            self._pieces, self._linked = [], 0


def _resolve_boilerplate_flags(root: _Element) -> None:
    """Clear the boilerplate flag (``furniture``) on page wrappers and propagate the rest downward.

    A wrapper is a form, or a non-header element with an ``<h1>`` or ``<main>``, that contains most
    of the page's text, regardless of its class, id or role.
    """
    elements = [root]
    for element in elements:
        elements.extend(element.children)
    for element in reversed(elements):
        for child in element.children:
            element.chars += child.chars
            element.titled |= child.titled
    for element in elements:
        is_wrapper_candidate = element.tag == "form" or (
            element.titled and element.tag != "header"
        )
        if is_wrapper_candidate and 2 * element.chars > root.chars:
            element.furniture = False
        for child in element.children:
            child.furniture |= element.furniture


def _fingerprint_text(blocks: list[tuple[_Element, str, int]]) -> int:
    texts = [text for element, text, _ in blocks if not element.furniture]
    min_length = max(map(len, texts), default=0) * _SUBSTANTIAL_SHARE
    return _hash("\n".join(text for text in texts if len(text) >= min_length))


def _has_boilerplate_keyword(attr_text: str) -> bool:
    parts = _NAME_PART_PATTERN.findall(_LAYOUT_MODIFIER_PATTERN.sub("", attr_text))
    return not _BOILERPLATE_KEYWORDS.isdisjoint(part.lower() for part in parts)
