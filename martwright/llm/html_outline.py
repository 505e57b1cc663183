"""Parse HTML into a tree of block elements and their text. Accepts any string, even if malformed."""

from __future__ import annotations

import html
import re
from collections import Counter
from enum import IntEnum
from typing import NamedTuple


class Hint(IntEnum):
    """Whether an element's markup suggests main content or boilerplate (``FURNITURE``)."""

    NONE = 0
    MAIN = 1
    FURNITURE = 2


class Element(NamedTuple):
    """A block element, listed after its parent. ``names`` holds its classes and id, minus digits."""

    parent: int
    tag: str
    names: str
    hint: int


class TextBlock(NamedTuple):
    """The text between two block boundaries, with the number of characters inside links."""

    element: int
    text: str
    link_chars: int


_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
    | (?P<raw>script|style|title|textarea|noscript|iframe)(?![\w-]) .*? (?:</(?P=raw)\s*>|\Z)
    | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z]{2})")

# Truncate long decimal character references: eight digits already exceed the Unicode range, and
# Python raises an error when converting thousands of digits to an int.
_DECIMAL_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# The HTML elements that start a new block of text, and those whose content is never prose.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_WIDGET_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Void elements, which have no end tag, and page-level elements, which scripts often unhide.
_NEVER_SKIPPED_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr body head html".split()
)

# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

# Tags, ARIA roles and class name keywords that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu menubar navigation search".split()
)
_ADVERT_KEYWORDS = (
    "ad|adsbygoogle|advert|advertisement|advertising|promo|sponsor|sponsored"
)
_ADVERT_NAME = re.compile(rf"(?<![a-z])(?:{_ADVERT_KEYWORDS})s?(?![a-z])")
_BOILERPLATE_NAME = re.compile(
    rf"(?<![a-z])(?:{_ADVERT_KEYWORDS}|alert|banner|breadcrumb|comment|commentlist|consent|cookie|disqus"
    r"|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|related"
    r"|replies|reply|share|sidebar|signup|site-header|social|subscribe|toolbar|topbar|widget)"
    r"s?(?![a-z])"
)
# Classes such as "has-sidebar" or "tag-social" describe the page, not the element.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")


def parse_page_outline(markup: str) -> tuple[list[Element], list[TextBlock]]:
    """Return the block elements, starting with the page root, and the text blocks in page order.

    Character references are decoded and whitespace is collapsed. ``<br>`` ends a text block.
    Hidden elements, controls and inline adverts are skipped.
    """
    parser, position = _OutlineParser(), 0
    for token in _MARKUP.finditer(markup):
        if token.start() > position:
            parser.add_text(markup[position : token.start()])
        position = token.end()
        _, is_end_tag, tag, raw_attrs = token.groups()
        if is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), raw_attrs)
    parser.add_text(markup[position:])
    parser.end_text()
    return parser.elements, parser.texts


class _OpenTag(NamedTuple):
    """An entry in the stack of open tags. ``element`` is None if its content is skipped."""

    tag: str
    element: int | None
    in_main: bool


class _OutlineParser:
    def __init__(self) -> None:
        self.elements = [Element(-1, "body", "", Hint.NONE)]
        self.texts: list[TextBlock] = []
        self._stack = [_OpenTag("body", 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars, self._in_link = 0, False

    def add_text(self, raw_text: str) -> None:
        if self._stack[-1].element is not None:
            self._parts.append(
                _decode_entities(raw_text) if "&" in raw_text else raw_text
            )
            if self._in_link and not self._open_tags["h1"]:
                self._link_chars += len(self._parts[-1].strip())

    def end_text(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_chars = min(self._link_chars, len(text))
                self.texts.append(TextBlock(self._shown_element(), text, link_chars))
            self._parts, self._link_chars = [], 0

    def start(self, tag: str, raw_attrs: str) -> None:
        if _is_block(tag):
            self._start_block(tag, raw_attrs)
        elif tag in ("br", "hr"):
            self.end_text()
        # Also push a tag nested in a skipped tag of the same name, to keep end tags balanced.
        elif raw_attrs[-1:] != "/" and (
            self._open_tags[tag] or _is_skipped(tag, raw_attrs)
        ):
            self._push(_OpenTag(tag, None, False))
        elif tag == "a":
            self._in_link = "href" in raw_attrs.lower()

    def end(self, tag: str) -> None:
        if is_block := _is_block(tag):
            self.end_text()
        if is_block or tag == "a":
            self._in_link = False
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _start_block(self, tag: str, raw_attrs: str) -> None:
        self.end_text()
        while self._is_in_paragraph() or self._stack[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        _, parent, in_main = self._stack[-1]
        attrs = _parse_attributes(raw_attrs) if raw_attrs else {}
        if parent is None or (attrs and _is_hidden(attrs)):
            self._push(_OpenTag(tag, None, False))
            return
        if tag in HEADING_TAGS:
            # Ignore heading ids such as "related-work", which are derived from the heading text.
            attrs.pop("id", None)
        names = _extract_class_and_id_names(attrs) if attrs else ""
        hint = _infer_hint(tag, names, attrs, in_main)
        self._push(_OpenTag(tag, len(self.elements), in_main or hint == Hint.MAIN))
        self.elements.append(Element(parent, tag, names, hint))

    def _is_in_paragraph(self) -> bool:
        """Check if the innermost open tag is a paragraph or an unclosed inline element in one."""
        tag = self._stack[-1].tag
        return tag == "p" or (
            self._open_tags["p"] > 0 and not (_is_block(tag) or tag in _WIDGET_TAGS)
        )

    def _shown_element(self) -> int:
        return next(
            entry.element
            for entry in reversed(self._stack)
            if entry.element is not None
        )

    def _push(self, entry: _OpenTag) -> None:
        self._stack.append(entry)
        self._open_tags[entry.tag] += 1

    def _pop(self) -> str:
        tag = self._stack.pop().tag
        self._open_tags[tag] -= 1
        return tag


def _decode_entities(raw_text: str) -> str:
    return html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", raw_text))


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Parse and lowercase attributes, converting names like ``commentList`` to ``comment-list``."""
    normalized = _CAMEL_CASE_BOUNDARY.sub("-", raw_attrs).lower()
    return {name: "".join(value) for name, *value in _ATTRIBUTE.findall(normalized)}


def _is_block(tag: str) -> bool:
    """Check for a block tag or a custom element with a boilerplate name like ``cookie-banner``."""
    return tag in _BLOCK_TAGS or ("-" in tag and bool(_BOILERPLATE_NAME.search(tag)))


def _is_skipped(tag: str, raw_attrs: str) -> bool:
    """Check if an inline element is a widget, hidden or an advert.

    Other boilerplate names are unreliable inline: highlighted code uses the class "comment".
    """
    if tag in _WIDGET_TAGS or not raw_attrs or tag in _NEVER_SKIPPED_TAGS:
        return tag in _WIDGET_TAGS
    attrs = _parse_attributes(raw_attrs)
    return _is_hidden(attrs) or (
        "class" in attrs
        and bool(_ADVERT_NAME.search(_extract_class_and_id_names(attrs)))
    )


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or bool(_INVISIBLE.search(attrs.get("style", "")))


def _extract_class_and_id_names(attrs: dict[str, str]) -> str:
    names = re.sub(r"\d+", "", f"{attrs.get('class', '')} {attrs.get('id', '')}")
    return " ".join(sorted(set(_DESCRIPTIVE_NAME.sub("", names).split())))


def _infer_hint(tag: str, names: str, attrs: dict[str, str], in_main: bool) -> Hint:
    role = attrs.get("role")
    if tag == "main" or role == "main":
        return Hint.MAIN
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or _BOILERPLATE_NAME.search(names)
    ):
        return Hint.FURNITURE
    if tag not in _BLOCK_TAGS or (tag == "header" and not in_main):
        return Hint.FURNITURE
    return Hint.MAIN if tag == "article" else Hint.NONE
