"""Single-pass HTML parser that extracts a page's containers and text blocks.

Parsing is linear in the page size, even for deeply nested or malformed markup.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Element categories from the HTML standard. Tags outside these sets do not end a block.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in classes, ids and roles, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form label menu nav object select svg template
    video""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus foot footer gdpr masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply share sharing side sidebar social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Tags and names that indicate the site header, except inside an article, where they hold its title.
_HEADER_NAMES = frozenset("header page-header site-header".split())
# Names with these prefixes describe the whole page rather than a part of it, e.g. "has-sidebar".
_QUALIFIERS = frozenset("category has no tag with without".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    rf"""([^<]++|<(?![a-z!?/]))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?<!/)
      .*?(?:</\2(?=[\s/>])[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
    | <!--(?:-?>|.*?(?:-->|\Z))
    | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects strings with
# thousands of digits.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class Element:
    """A block-level or boilerplate element. ``names`` holds its classes, id, role and itemprop.

    Elements are numbered in document order, so its descendants span ``number + 1`` to ``last``.
    """

    tag: str
    names: tuple[str, ...]
    parent: Element | None = field(repr=False)
    number: int
    last: int
    is_clutter: bool


@dataclass
class TextBlock:
    """A block of text, its containing element and the number of characters inside links."""

    element: Element
    text: str
    linked: int


def tokenize_name(name: str) -> list[str]:
    """Split a class or id such as ``main-menu`` or ``mainMenu`` into lowercase words."""
    return [word.lower() for word in _NAME_WORD.findall(name)]


class Outline:
    """A page's ``elements`` (body first) and non-boilerplate text ``blocks``, in document order.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    """

    def __init__(self, html: str) -> None:
        self.elements = [Element("body", (), None, 0, 0, is_clutter=False)]
        self.blocks: list[TextBlock] = []
        self._current = self.elements[0]
        self._open: list[tuple[str, Element | None]] = []
        self._open_count: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        for text, _, closing_slash, tag, attributes in _TOKEN.findall(html):
            if text:
                self._add_text(text)
            elif closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._end_block()
        self._settle()

    def _add_text(self, text: str) -> None:
        self._pieces.append(
            unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
        )
        if self._open_count["a"]:
            self._linked += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    TextBlock(self._current, text, min(self._linked, len(text)))
                )
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._pieces.append(" ")
        is_block = tag in BLOCK_TAGS
        is_self_closing = attributes.endswith("/") and not is_block and tag != "a"
        if is_self_closing or tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag == "a":
            # Links cannot be nested, and an anchor without an href is not a link.
            self._end("a")
            if "href" not in attributes.lower():
                return
        elif is_block:
            self._end("p")
            while self._current.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(self._current.tag)
        names, has_boilerplate_attrs = (
            _parse_attributes(attributes) if attributes else ((), False)
        )
        is_site_header = not (
            _HEADER_NAMES.isdisjoint((tag, *names)) or self._open_count["article"]
        )
        is_boilerplate = (
            has_boilerplate_attrs or is_site_header or tag in BOILERPLATE_TAGS
        )
        element = None
        if is_block or is_boilerplate:
            self._end_block()
            index = len(self.elements)
            element = self._current = Element(
                tag, names, self._current, index, index, is_boilerplate
            )
            self.elements.append(element)
        self._open.append((tag, element))
        self._open_count[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        if tag in BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while self._open_count[tag] and closed_tag != tag:
            closed_tag, element = self._open.pop()
            self._open_count[closed_tag] -= 1
            if element:
                self._end_block()
                self._current = element.parent

    def _settle(self) -> None:
        """Propagate boilerplate flags to descendants, except from wrappers of the main content."""
        h1_ancestors, main_wrappers = set(), set()
        for element in reversed(self.elements[1:]):
            element.parent.last = max(element.parent.last, element.last)
            if element.tag == "h1" or element in h1_ancestors:
                h1_ancestors.add(element.parent)
            is_main = element.tag == "main" or (
                element.tag == "article" and element in h1_ancestors
            )
            if is_main or (
                element in main_wrappers and element.tag in ("div", "form", "section")
            ):
                element.is_clutter = False
            if (is_main or element in main_wrappers) and not element.is_clutter:
                main_wrappers.add(element.parent)
        for element in self.elements[1:]:
            element.is_clutter |= element.parent.is_clutter
        self.blocks = [block for block in self.blocks if not block.element.is_clutter]


def _parse_attributes(raw_attrs: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's names and whether it is hidden or has a boilerplate name."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    names = " ".join(
        attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return tuple(sorted(names)), is_hidden or any(map(_is_boilerplate_name, names))


def _is_boilerplate_name(name: str) -> bool:
    words = tokenize_name(name)
    return _QUALIFIERS.isdisjoint(words[:-1]) and not BOILERPLATE_WORDS.isdisjoint(
        words
    )
