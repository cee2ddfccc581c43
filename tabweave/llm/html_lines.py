"""Parse a web page into lines of text, each with its tag count and enclosing block element.

The page is processed in a single pass over events from the standard library's parser. Unclosed tags and
duplicate end tags are tolerated, and no step depends on nesting depth.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from tabweave.llm.html_hints import has_advert_hint

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain prose.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote li dt dd figcaption caption address summary".split()
)
# Elements used for page layout.
CONTAINER_TAGS = frozenset(
    "body main article section div center nav aside header footer form dialog menu".split()
)
_BLOCK_TAGS = (
    PROSE_TAGS
    | CONTAINER_TAGS
    | frozenset("ul ol dl table tr td th figure fieldset details hgroup br hr".split())
)
# Elements with no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not part of the visible page text.
_IGNORED_TAGS = frozenset(
    "title script style noscript template svg iframe object select textarea button label".split()
)
# The open elements that each start tag implicitly closes. Any other block tag closes only a paragraph.
_IMPLIED_END_TAGS = {
    "br": (),
    "li": ("p", "li"),
    **dict.fromkeys(("dt", "dd"), ("p", "dt", "dd")),
    **dict.fromkeys(("td", "th"), ("p", "td", "th")),
    "tr": ("p", "td", "th", "tr"),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_FEED_CHARS = 1 << 20


@dataclass(eq=False)
class Block:
    """A block element. ``names`` holds its class, id and role attribute values."""

    tag: str
    names: str
    parent: Block | None


@dataclass(eq=False)
class Line:
    """The text between two block boundaries, with character references decoded and whitespace collapsed."""

    text: str
    link_chars: int
    n_tags: int
    block: Block


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's non-empty lines and its blocks, with parent blocks before their children.

    Hidden text and inline adverts are excluded.
    """
    parser = _LineParser()
    for start in range(0, len(html), _FEED_CHARS):
        parser.feed(html[start : start + _FEED_CHARS])
    parser.close()
    parser.end_line()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Block("body", "", None)]
        # Stack of open elements, as (tag, innermost block, is_visible, is_link).
        self._open = [("", self.blocks[0], True, False)]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._n_tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            while (enclosing_tag := self._open[-1][1].tag) in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._close(enclosing_tag)
        self._n_tags += 1
        if tag in _VOID_TAGS:
            return
        _, block, is_visible, is_link = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        names = (
            " ".join(
                attributes[name]
                for name in ("class", "id", "role")
                if name in attributes
            )
            if attributes
            else ""
        )
        if tag in _IGNORED_TAGS or (attributes and _is_hidden(attributes)):
            is_visible = False
        if tag in _BLOCK_TAGS:
            block = Block(tag, names, block)
            self.blocks.append(block)
        elif names and tag != "html" and has_advert_hint(names):
            is_visible = False
        self._open.append(
            (tag, block, is_visible, is_link or (tag == "a" and "href" in attributes))
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if tag in _BLOCK_TAGS:
            self.end_line()
        if self._n_open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        _, _, is_visible, is_link = self._open[-1]
        if is_visible:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if is_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        """Flush the current line. If it has no text, its tag count carries over to the next non-empty line."""
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.lines.append(
                Line(
                    text,
                    min(self._link_chars, len(text)),
                    self._n_tags,
                    self._open[-1][1],
                )
            )
            self._link_chars = self._n_tags = 0
        self._parts.clear()

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop()[0]
            self._n_open[closed_tag] -= 1


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool("style" in attributes and _HIDDEN_STYLE.search(attributes["style"]))
    )
