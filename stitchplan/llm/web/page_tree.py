"""Parse HTML into elements and text blocks in a single pass, tolerating malformed markup."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import Self

from stitchplan.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong tt u".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Open elements that each start tag implicitly closes. <p> is omitted, as any block tag closes it.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+>?
    | <(/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Truncate numeric character references to eight digits, which is already outside the Unicode
# range, because Python refuses to parse integers with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


@dataclass(slots=True, eq=False)
class Element:
    """A DOM node. ``block`` is the node itself if block-level, or its nearest block ancestor."""

    tag: str
    parent: Self | None
    markup: str = ""
    block: Self = field(init=False)

    def __post_init__(self):
        self.block = self if self.tag in _BLOCK_TAGS else self.parent.block

    def attributes(self) -> dict[str, str]:
        """Return the attributes, keyed by lowercase name."""
        pairs = _ATTRIBUTE_PATTERN.findall(self.markup)
        return {name.lower(): value.strip("\"'") for name, value in pairs}


class Page:
    """A parsed HTML page, excluding scripts, styles and other non-rendered text.

    Attributes:
        elements: Elements in document order, so parents precede their children.
        blocks: Text blocks delimited by block tags or double line breaks, in document order. Each
            is a list of text runs, stored as (innermost element, decoded text) pairs.
    """

    def __init__(self, html: str):
        self.elements = [Element("html", None)]
        self.blocks: list[list[tuple[Element, str]]] = [[]]
        self._current = self.elements[0]
        self._open = defaultdict(list)
        self._after_break = False
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : match.start()])
            is_end_tag, tag, attributes = match.groups("")
            tag, position = tag.lower(), match.end()
            if is_end_tag:
                self._close(tag, across_blocks=tag not in _FORMATTING_TAGS)
            elif attributes.endswith("/") and (tag == "svg" or self._open["svg"]):
                continue
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        if text and not text.isspace():
            self.blocks[-1].append(
                (self._current, unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)))
            )
            self._after_break = False
        elif text and self.blocks[-1]:
            self.blocks[-1].append((self._current, " "))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
            while self._current.block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._current.block.tag)
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._add_text(" ")
            self._after_break = True
        elif tag == "a":
            self._close("a", across_blocks=False)
        if tag not in _VOID_TAGS:
            self._current = Element(tag, self._current, attributes)
            self.elements.append(self._current)
            self._open[tag].append(self._current)

    def _close(self, tag: str, across_blocks: bool = True) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        target = self._open[tag][-1] if self._open[tag] else None
        if target is None or not (across_blocks or target.block is self._current.block):
            return
        while self._current is not target.parent:
            self._open[self._current.tag].pop()
            if self._current.tag in _BLOCK_TAGS:
                self._end_block()
            self._current = self._current.parent

    def _end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])
