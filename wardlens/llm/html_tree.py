"""A lenient HTML parser that builds a tree of elements and their visible text runs.

Parsing takes linear time and uses no recursion, even with unclosed, unmatched or deeply nested tags.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

# Standard HTML elements, grouped by how they affect tree construction.
VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
IMPLIED_TAGS = frozenset("html head body".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th
    thead tr ul""".split()
)

# Start tag -> (tags it implicitly closes, scope tags). An element stays open if a scope tag is open inside it.
_IMPLICIT_CLOSE_RULES = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z) )
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}

# Python won't parse integers with thousands of digits. Truncate to eight, which already exceeds the Unicode range.
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``block`` is the index of the nearest block-level element: itself or an ancestor."""

    tag: str
    attributes: dict[str, str]
    parent: int
    block: int
    in_link: bool


class TextRun(NamedTuple):
    """Text with character references decoded. Runs on the same ``line`` have no block boundary between them."""

    element: int
    line: int
    text: str


class HtmlTree:
    """A parsed page, with ``elements`` and text ``runs`` in document order. Element 0 is a synthetic body root."""

    def __init__(self, page: str):
        self.elements = [Element("body", {}, parent=0, block=0, in_link=False)]
        self.runs: list[TextRun] = []
        self._open = [0]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._line = 0

        position = 0
        while markup := _MARKUP.search(page, position):
            self._add_text(page[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, attributes = markup.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS:
                position = (
                    position
                    if _is_self_closing(attributes)
                    else _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
                )
            elif tag and tag not in IMPLIED_TAGS:
                self._start(tag, attributes)
        self._add_text(page[position:])

    def container(self, index: int) -> int:
        """Return the index of the nearest block-level ancestor. Parents have lower indices than their children."""
        return self.elements[self.elements[index].parent].block

    def totals(self, values: Iterable[tuple[int, int]]) -> list[int]:
        """Sum (element index, value) pairs over each element's subtree."""
        totals = [0] * len(self.elements)
        for index, value in values:
            totals[index] += value
        for index in reversed(range(1, len(totals))):
            totals[self.elements[index].parent] += totals[index]
        return totals

    def _add_text(self, text: str) -> None:
        if text:
            decoded = (
                html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self.runs.append(TextRun(self._open[-1], self._line, decoded))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._line += 1
            self._close(self._depth(("p",)))
        if tag in _IMPLICIT_CLOSE_RULES:
            close_depth, scope_depth = map(self._depth, _IMPLICIT_CLOSE_RULES[tag])
            self._close(close_depth if close_depth > scope_depth else 0)
        if tag == "br":
            self._add_text(" ")
        if tag in VOID_TAGS or _is_self_closing(attributes):
            return

        index = len(self.elements)
        parent = self.elements[self._open[-1]]
        attr_map = {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(attributes))
        }
        in_link = parent.in_link or (tag == "a" and "href" in attr_map)
        self.elements.append(
            Element(
                tag,
                attr_map,
                self._open[-1],
                index if tag in BLOCK_TAGS else parent.block,
                in_link,
            )
        )
        self._depths[tag].append(len(self._open))
        self._open.append(index)

    def _end(self, tag: str) -> None:
        depth = self._depth(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        if tag == "br" or (tag == "p" and not depth):
            self._add_text(" ")
        self._close(depth)

    def _depth(self, tags: Iterable[str]) -> int:
        """Return the stack depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max([self._depths[tag][-1] for tag in tags], default=0)

    def _close(self, depth: int) -> None:
        """Close the open element at ``depth`` and its descendants. The root is never closed."""
        while 0 < depth < len(self._open):
            tag = self.elements[self._open.pop()].tag
            self._depths[tag].pop()
            self._line += tag in BLOCK_TAGS


def _is_self_closing(attributes: str) -> bool:
    """Check for XHTML self-closing syntax. The trailing slash of an unquoted URL doesn't count."""
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))
