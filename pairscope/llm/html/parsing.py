"""HTML parsing into text blocks, each with its path of enclosing block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p"
    " pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements with no content, and elements whose content is not readable text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
# A start tag closes the nearest open element in the first set, unless one in the second is nearer.
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, BLOCK_TAGS),
}
# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline"
    " comment comments complementary consent contentinfo cookie cookies copyright disclaimer"
    " discussion foot footer header masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo recommended related replies reply share sharing side sidebar signup"
    " social sponsor sponsored subscribe toolbar topbar widget".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z0-9]+[a-z0-9]*")
_STATE_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# As in browsers, elements nested beyond this depth become siblings. Their text is preserved.
_MAX_DEPTH = 512


class PathNode(NamedTuple):
    """The last node of a tag path. ``parent`` is the index of the parent path.

    An element is ``central`` if it is or contains an h1 or main element. This distinguishes the
    article's container from its siblings even when none has an id or class.
    """

    parent: int
    tag: str
    name: str = ""
    surrounding: bool = False
    central: bool = False


class TextBlock(NamedTuple):
    """A block of whitespace-normalised text with its tag path and link character count."""

    path: int
    container: int
    text: str
    link_chars: int


@dataclass(slots=True)
class _Element:
    """An open element. ``block`` indexes the nearest block-level element, which may be itself."""

    tag: str
    block: int
    unread: bool


def parse_blocks(html: str) -> tuple[list[PathNode], list[TextBlock]]:
    """Parse a page into tag paths (root first, parents before children) and ordered text blocks."""
    parser = _BlockParser()
    # Marked sections ("<![") are comments outside XML, and older parsers raise an error on them.
    parser.feed(html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! ["))
    parser.close()
    parser.end_block()

    elements = parser.elements
    central_flags = [element.tag in ("h1", "main") for element in elements]
    for index in range(len(elements) - 1, 0, -1):
        central_flags[elements[index].parent] |= central_flags[index]
    paths, path_ids = {elements[0]: 0}, [0]
    for (parent, tag, name, is_boilerplate, _), is_central in zip(
        elements[1:], central_flags[1:]
    ):
        node = PathNode(path_ids[parent], tag, name, is_boilerplate, is_central)
        path_ids.append(paths.setdefault(node, len(paths)))
    return list(paths), [
        TextBlock(path_ids[i], elements[i].parent, *text) for i, *text in parser.texts
    ]


class _BlockParser(HTMLParser):
    """Collects block-level ``elements``, and ``texts`` as (element index, text, link length)."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [PathNode(0, "body")]
        self.texts: list[tuple[int, str, int]] = []
        self._open = [_Element("body", 0, False)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if (is_block or tag in ("br", "hr")) and not self._open[-1].unread:
            self.end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if is_block and self._n_open["p"]:
            self._close({"p"}, _SKIPPED_TAGS)
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close(*_IMPLICIT_CLOSE_RULES[tag])
        if len(self._open) > _MAX_DEPTH:
            self._close({self._open[-1].tag})

        parent, attributes = self._open[-1], dict(attrs)
        is_boilerplate = self._is_surrounding(tag, attributes)
        is_skipped = parent.unread or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        if is_block:
            name = (
                f"{attributes.get('id')} {attributes.get('class')}"
                if attributes and tag != "p"
                else ""
            )
            self._open.append(_Element(tag, len(self.elements), is_skipped))
            self.elements.append(PathNode(parent.block, tag, name, is_boilerplate))
        else:
            self._open.append(_Element(tag, parent.block, is_skipped or is_boilerplate))
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            self._close(
                {tag}, () if tag in BLOCK_TAGS or tag in _SKIPPED_TAGS else BLOCK_TAGS
            )

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._pieces.append(data)
            if self._n_open["a"]:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.texts.append(
                    (self._open[-1].block, text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def _close(self, tags, boundary_tags=()) -> None:
        """Close the nearest open element in ``tags``, along with its open descendants."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                while len(self._open) > depth:
                    if self._open[-1].tag in BLOCK_TAGS and not self._open[-1].unread:
                        self.end_block()
                    self._n_open[self._open.pop().tag] -= 1
                return
            if self._open[depth].tag in boundary_tags:
                return

    def _is_surrounding(self, tag: str, attributes: dict[str, str | None]) -> bool:
        markers = {tag} if tag in _BOILERPLATE_TAGS else set()
        if attributes and not (self._n_open["pre"] or self._n_open["code"]):
            for name in " ".join(
                attributes.get(key) or "" for key in ("class", "id", "role")
            ).split():
                if not name.startswith(_STATE_PREFIXES):
                    markers |= _BOILERPLATE_KEYWORDS & set(
                        map(str.lower, _NAME_TOKEN_PATTERN.findall(name))
                    )
        if markers and self._n_open["article"]:
            markers.discard("header")
        return bool(markers)


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
