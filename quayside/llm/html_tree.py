"""Lenient, non-recursive parsing of HTML into a flattened tree of block nodes."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from quayside.functions.csv_fields import BYTE_ORDER_MARK

TEXT_TAG = "#text"

# HTML element categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad adbox ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies copyright disqus footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
_LAYOUT_MODIFIER_PATTERN = re.compile(r"(^|[-_])(has|no|with|without|category|tag)[-_]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Node:
    """A block element, or a run of text and inline elements within one. Counts initially exclude descendants."""

    tag: str
    parent: int
    furniture: bool = False
    classes: str = ""
    parts: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0

    @property
    def text(self) -> str:
        """The node's own text, with whitespace trimmed and collapsed."""
        return " ".join("".join(self.parts).split())


class _OpenElement(NamedTuple):
    tag: str
    block: int
    in_link: bool
    unread: bool


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if (
        tag in BOILERPLATE_TAGS
        or tag == "form"
        or attributes.get("role") in _BOILERPLATE_ROLES
    ):
        return True
    # Ignore heading ids because they are derived from the heading text.
    names = attributes.get("class", "").split() + (
        [] if tag in HEADING_TAGS else attributes.get("id", "").split()
    )
    word_lists = (
        re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
        for name in names
        if not _LAYOUT_MODIFIER_PATTERN.search(name)
    )
    return any(
        word.lower() in _BOILERPLATE_KEYWORDS for words in word_lists for word in words
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return has_hidden_attr or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", parent=0)]
        self._open = [_OpenElement("body", 0, False, False)]
        self._depths = defaultdict(list)
        self._text = None

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            element = self._open.pop()
            self._depths[element.tag].pop()
            if element.block != self._open[-1].block:
                self._text = None

    def _current_text(self) -> Node:
        if self._text is None:
            self._text = Node(TEXT_TAG, self._open[-1].block)
            self.nodes.append(self._text)
        return self._text

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS and self._innermost(("p",)) > self._innermost(
            ("template", "button", "noscript", "object")
        ):
            self._close(self._innermost(("p",)))
        if tag in _IMPLICIT_CLOSE_RULES:
            close_depth, scope_depth = map(self._innermost, _IMPLICIT_CLOSE_RULES[tag])
            self._close(close_depth if close_depth > scope_depth else 0)

        attributes = {name: value or "" for name, value in attrs}
        _, block, in_link, is_skipped = self._open[-1]
        is_boilerplate = _is_boilerplate(tag, attributes)
        is_skipped = is_skipped or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS and not is_skipped:
            effective_tag = (
                attributes["role"]
                if attributes.get("role") in ("article", "main")
                else tag
            )
            self.nodes.append(
                Node(effective_tag, block, is_boilerplate, attributes.get("class", ""))
            )
            block, self._text = len(self.nodes) - 1, None
        elif not is_skipped:
            text_node = self._current_text()
            text_node.tags += 1
            text_node.link_tags += tag == "a"
            text_node.parts += [" "] * (tag == "br")
            is_skipped = is_boilerplate and not self._innermost(("pre", "code"))
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(
                _OpenElement(tag, block, in_link or tag == "a", is_skipped)
            )

    def handle_endtag(self, tag):
        depth = self._innermost((tag,))
        element = self._open[depth]
        # An inline formatting end tag must not close a block that was opened after its start tag.
        if (
            tag in _BLOCK_TAGS
            or tag == "a"
            or element.unread
            or element.block == self._open[-1].block
        ):
            self._close(depth)

    def handle_data(self, data):
        _, _, in_link, is_skipped = self._open[-1]
        if not is_skipped and (self._text or not data.isspace()):
            text_node = self._current_text()
            n_chars = len(data.strip())
            text_node.parts.append(data)
            text_node.chars += n_chars
            text_node.link_chars += n_chars * in_link


def parse_blocks(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, body first, skipping scripts, styles, controls and hidden elements."""
    builder = _TreeBuilder()
    # HTMLParser raises on marked sections and on oversized numeric character references.
    sanitized = _OVERSIZED_CHARREF_PATTERN.sub(
        "\N{REPLACEMENT CHARACTER}", html.replace("<![", "<! [")
    )
    builder.feed(sanitized.removeprefix(BYTE_ORDER_MARK))
    builder.close()
    return builder.nodes
