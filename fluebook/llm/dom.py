"""Parse possibly malformed HTML into a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT = "#text"

# Element categories, based on the HTML standard.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture "
    "q rp rt ruby s samp small span strike strong sub sup time tt u var".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """An element, or a text block if the tag is ``TEXT``. ``parent`` indexes the node list."""

    tag: str
    parent: int
    attributes: dict[str, str | None] = field(default_factory=dict)
    text: str = ""
    link_chars: int = 0
    controls: int = 0


def parse(html: str) -> list[Node]:
    """Return the nodes in document order, starting with a root that is its own parent.

    Character references are decoded and whitespace within a block is collapsed. Text in scripts,
    styles, form controls and hidden elements is dropped.
    """
    builder = _TreeBuilder()
    # The standard library parser raises on unknown marked sections and on numeric references
    # with thousands of digits. Browsers tolerate both, so sanitize them first.
    builder.feed(re.sub(r"&#0*[0-9]{99,}", "&#xFFFD", html.replace("<![", "<! [")))
    builder.close()
    builder.end_block()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("#root", 0)]
        # Stack of open elements: (tag, index of the node receiving its content, is visible).
        self._open = [("#root", 0, True)]
        self._open_count: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self.end_block()
        elif tag in ("button", "input", "select", "textarea"):
            self.nodes[self._open[-1][1]].controls += 1
        if tag in _VOID or tag in ("html", "head", "body"):
            return
        attributes = dict(attrs)
        hidden = "hidden" in attributes or _INVISIBLE.search(
            attributes.get("style") or ""
        )
        if tag in _INLINE and not (tag == "a" or hidden or self._open_count[tag]):
            return
        is_block = tag not in _INLINE and tag not in _NON_PROSE_TAGS
        if is_block:
            self._end_implied(tag)
        _, node_idx, is_visible = self._open[-1]
        is_visible = is_visible and not hidden and tag not in _NON_PROSE_TAGS
        if is_block and is_visible:
            self.end_block()
            self.nodes.append(Node(tag, node_idx, attributes))
            node_idx = len(self.nodes) - 1
        self._open.append((tag, node_idx, is_visible))
        self._open_count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_count[tag]:
            while self._end_innermost() != tag:
                pass
        elif tag == "p" and self._open[-1][2]:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if self._open[-1][2]:
            self._pieces.append(data)
            if self._open_count["a"]:
                self._link_chars += len(data.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(TEXT, self._open[-1][1], text=text, link_chars=link_chars)
            )
        self._pieces, self._link_chars = [], 0

    def _end_implied(self, tag: str) -> None:
        while (
            innermost := self._open[-1][0]
        ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
            self._end_innermost()

    def _end_innermost(self) -> str:
        if self._open[-1][1] != self._open[-2][1]:
            self.end_block()
        tag = self._open.pop()[0]
        self._open_count[tag] -= 1
        return tag
