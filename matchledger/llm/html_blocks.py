"""Parse possibly malformed HTML into an element tree and text blocks."""

from __future__ import annotations

import json
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from zlib import crc32

# Inline tags do not end a block, void tags have no content, and hidden tags are not displayed.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark "
    "nobr picture q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps elements with optional end tags to the start tags that close them. Any block closes a <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Tags, roles, and words in classes or IDs that mark boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert alertdialog aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies dialog footer masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-cookies" do not describe the element's own role.
_MODIFIER = re.compile(r"\S*\b(?:has|no|with|without|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass
class Element:
    """A DOM node. ``path`` hashes tags and classes from the root to locate it in a template."""

    tag: str
    parent: int
    path: int
    is_furniture: bool = False
    is_header: bool = False
    is_main: bool = False


@dataclass
class Block:
    """Text between two block boundaries, with its element index and link density."""

    text: str
    element: int
    link_share: float


class Page(HTMLParser):
    """A page parsed into ``elements`` (root first, parents before children) and text ``blocks``.

    Character references are decoded and whitespace is collapsed. A single ``<br>`` becomes a
    space, and two in a row end a block.
    """

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("", -1, 0)]
        self.blocks = []
        # Stack of open tags as (tag, current block element index, whether to skip its text).
        self._open = [("", 0, False)]
        self._depths = Counter()
        self._texts = []
        self._linked = 0
        self._after_break = False
        # Browsers treat "<![" as the start of a comment, but HTMLParser can raise on it.
        self.feed(html.replace("<![", "<!_["))
        self.close()
        self._end_block()

    def to_json(self) -> str:
        """Serialize the elements and blocks to JSON, which is much faster to load than HTML."""
        parts = [
            [[*vars(item).values()] for item in part]
            for part in (self.elements, self.blocks)
        ]
        return json.dumps(parts, ensure_ascii=False, separators=(",", ":"))

    @classmethod
    def from_json(cls, serialized: str) -> Page:
        """Deserialize a page from the output of :meth:`to_json`."""
        page, (elements, blocks) = cls(""), json.loads(serialized)
        page.elements = [Element(*fields) for fields in elements]
        page.blocks = [Block(*fields) for fields in blocks]
        return page

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Open an element after handling any end tags it implies."""
        _, element_index, skip_text = self._open[-1]
        is_block = not (skip_text or tag in _INLINE_TAGS or tag in _HIDDEN_TAGS)
        if tag == "br" and not self._after_break:
            self._texts.append(" ")
            self._after_break = True
        elif is_block:
            self._end_block()
            while (
                open_tag := self.elements[element_index].tag
            ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ()):
                self.handle_endtag(open_tag)
                element_index = self._open[-1][1]
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        element = _build_element(
            tag, attributes, element_index, self.elements[element_index].path
        )
        if is_block:
            element_index = len(self.elements)
            self.elements.append(element)
        elif element.is_furniture and not (self._depths["pre"] or self._depths["code"]):
            skip_text = True
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        self._open.append(
            (tag, element_index, bool(skip_text or is_hidden or tag in _HIDDEN_TAGS))
        )
        self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the nearest matching element and its descendants. Inline tags close no blocks."""
        while self._depths[tag]:
            open_tag, element_index, _ = self._open[-1]
            if element_index != self._open[-2][1]:
                if tag in _INLINE_TAGS:
                    return
                self._end_block()
            self._open.pop()
            self._depths[open_tag] -= 1
            if open_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        """Add displayed text to the current block."""
        if not self._open[-1][2]:
            self._texts.append(data)
            self._linked += len(data.strip()) if self._depths["a"] else 0
            self._after_break = self._after_break and data.isspace()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                Block(text, self._open[-1][1], min(self._linked / len(text), 1.0))
            )
        self._texts, self._linked, self._after_break = [], 0, False


def _build_element(
    tag: str, attributes: dict[str, str], parent: int, parent_path: int
) -> Element:
    classes = attributes.get("class", "")
    role = attributes.get("role", "")
    words = set()
    # Ignore heading IDs (derived from their text) and html/body classes (describe the whole page).
    if attributes and tag not in ("html", "body"):
        element_id = "" if re.fullmatch(r"h\d", tag) else attributes.get("id", "")
        names = (
            name
            for name in f"{classes} {element_id} {role}".split()
            if not _MODIFIER.match(name)
        )
        words = {word.lower() for name in names for word in _NAME_WORD.findall(name)}
    return Element(
        tag,
        parent,
        crc32(f"{tag} {classes}".encode(), parent_path),
        is_furniture=tag in _BOILERPLATE_TAGS
        or not words.isdisjoint(_BOILERPLATE_WORDS),
        is_header=tag == "header" or "header" in words,
        is_main=tag == "main"
        or role == "main"
        or attributes.get("itemprop") == "articleBody",
    )
