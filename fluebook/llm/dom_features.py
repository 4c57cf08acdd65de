"""Extract density, position, sibling and markup features for the DOM nodes of a batch of pages."""

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

from fluebook.llm.arrays import run_start_mask, row_numbers, row_starts
from fluebook.llm.dom import TEXT, Node, parse

# Tags grouped by the page section they usually contain.
TAG_GROUPS = {
    "text": TEXT,
    "paragraph": "p blockquote pre",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table tbody thead tr td th",
    "landmark": "article main",
    "header": "header",
    "furniture": "nav menu aside footer dialog",
    "form": "form fieldset",
}
# Keywords in id, class and role attributes, grouped by the page section they usually indicate.
WORD_GROUPS = {
    "content": "article body content entry main post story text",
    "menu": "breadcrumb breadcrumbs links menu nav navbar navigation pager pagination toolbar",
    "edge": "banner bottom contentinfo copyright foot footer header legal masthead topbar",
    "side": "aside complementary popular rail recommended related side sidebar trending widget",
    "advert": "ad ads advert advertisement promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog gdpr modal newsletter notice popup subscribe",
    "comment": "comment comments discussion feedback replies reply respond responses",
    "extra": "byline login meta search share sharing signup social tags",
}

_FLAG_NAMES = [*(f"<{name}>" for name in TAG_GROUPS), *WORD_GROUPS]
_TAG_TO_BIT = {
    tag: 1 << i for i, tags in enumerate(TAG_GROUPS.values()) for tag in tags.split()
}
_WORD_TO_BIT = {
    word: 1 << i
    for i, words in enumerate(WORD_GROUPS.values(), len(TAG_GROUPS))
    for word in words.split()
}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NO_SUCH_ANCESTOR = 99


class Forest:
    """DOM trees flattened into one list. Each page starts with a root that is its own parent."""

    def __init__(self, pages: Iterable[str]) -> None:
        trees = [parse(html) for html in pages]
        sizes = np.array([len(tree) for tree in trees], np.int64)
        self.nodes: list[Node] = [node for tree in trees for node in tree]
        self.page = row_numbers(sizes)
        self.root = row_starts(sizes)[self.page]
        self.parent = self.root + np.array(
            [node.parent for node in self.nodes], np.int64
        )
        self.chars = np.array([len(node.text) for node in self.nodes], float)
        self._marks = np.array([_get_node_flags(node) for node in self.nodes], np.int64)
        depth: list[int] = []
        for node_idx, parent in enumerate(self.parent.tolist()):
            depth.append(0 if parent == node_idx else depth[parent] + 1)
        self.depth = np.array(depth, np.int64)
        by_depth = np.argsort(self.depth, kind="stable")
        # Node indices grouped by increasing depth, excluding the roots.
        self.levels = np.split(
            by_depth, np.flatnonzero(run_start_mask(self.depth[by_depth]))
        )[2:]

    def marked(self, *groups: str) -> np.ndarray:
        """Return a mask of nodes in any given keyword group or tag group (written ``<name>``)."""
        return self._marks & sum(1 << _FLAG_NAMES.index(group) for group in groups) > 0

    def marked_as_boilerplate(self) -> np.ndarray:
        """Return a mask of nodes whose markup indicates boilerplate, excluding article headers."""
        in_article = self.nearest(self.marked("<landmark>")) >= 0
        word_groups = [group for group in WORD_GROUPS if group != "content"]
        is_flagged = self.marked("<header>", "<furniture>", "<form>", *word_groups)
        is_article_header = self.marked("<header>", "edge") & (
            in_article | self.marked("content")
        )
        return is_flagged & ~(
            is_article_header & (self.subtree_sums(self.marked("<title>")) > 0)
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return the index of each node's nearest ancestor-or-self in ``mask``, or -1 if none."""
        ancestors = np.where(mask, np.arange(len(mask)), -1)
        for level in self.levels:
            ancestors[level] = np.maximum(
                ancestors[level], ancestors[self.parent[level]]
            )
        return ancestors

    def child_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, values * (self.depth > 0), len(self.nodes))


def extract_node_features(forest: Forest) -> np.ndarray:
    """Return a feature matrix with one row per node."""
    nodes, parent = forest.nodes, forest.parent
    chars = forest.subtree_sums(forest.chars)
    link_chars = forest.subtree_sums(np.array([node.link_chars for node in nodes]))
    punct = forest.subtree_sums(
        np.array([n.text.count(".") + n.text.count(",") for n in nodes])
    )
    paragraph_chars = forest.subtree_sums(
        forest.chars * forest.marked("<paragraph>")[parent]
    )
    page_ratio = _ratio(chars, chars[forest.root])
    link_density = _ratio(link_chars, chars)
    titles = forest.subtree_sums(forest.marked("<title>"))
    density = [
        chars,
        page_ratio,
        link_density,
        _ratio(punct, chars),
        _ratio(paragraph_chars, chars),
        _ratio(chars, forest.subtree_sums(np.ones(len(nodes)))),
        titles,
        forest.subtree_sums(np.array([node.controls for node in nodes]))[parent],
        _ratio(
            forest.subtree_sums(np.array(["©" in node.text for node in nodes])), chars
        ),
    ]

    chars_before = np.cumsum(forest.chars) - forest.chars
    position = [
        forest.depth,
        _ratio(chars_before - chars_before[forest.root], chars[forest.root]),
    ]
    is_title = forest.marked("<title>")
    titles_before = np.cumsum(is_title) - is_title
    title_container = forest.nearest(forest.child_sums(is_title) > 0)
    position += [
        titles[forest.root] - titles - (titles_before - titles_before[forest.root]),
        np.where(
            title_container < 0, -titles[forest.root], page_ratio[title_container]
        ),
    ]

    num_children = forest.child_sums(np.ones(len(nodes)))
    # A text node that is an only child uses its parent element's siblings.
    is_only_child = forest.marked("<text>") & (num_children[parent] == 1)
    container = np.where(is_only_child, parent[parent], parent)
    siblings = [
        num_children,
        num_children[container],
        _ratio(chars, chars[container]),
        _ratio(chars, num_children)[container],
        _ratio(forest.child_sums(forest.marked("<paragraph>")), num_children)[
            container
        ],
        page_ratio[container],
        link_density[container],
        titles[container],
    ]
    # Comments and teasers appear as repeated records: siblings that each have multiple children.
    is_branch = (num_children > 1) & ~forest.marked("<table>")
    record = forest.nearest(
        is_branch & (forest.child_sums(is_branch)[parent] > 1) & (titles == 0)
    )
    siblings.append(np.where(record < 0, -1, forest.depth - forest.depth[record]))

    markup = [forest.marked(group) for group in _FLAG_NAMES]
    markup += [forest.marked(f"<{group}>")[parent] for group in TAG_GROUPS]
    boilerplate = forest.nearest(forest.marked_as_boilerplate())
    content = forest.nearest(forest.marked("<landmark>", "content"))
    for ancestor in (boilerplate, content, forest.nearest(forest.marked("comment"))):
        distance = forest.depth - forest.depth[ancestor]
        markup.append(np.where(ancestor < 0, _NO_SUCH_ANCESTOR, distance))
        markup += [
            np.where(ancestor < 0, -1, metric[ancestor])
            for metric in (page_ratio, titles)
        ]
    markup.append(boilerplate >= np.maximum(content, 0))
    markup.append((boilerplate >= 0) & (titles[boilerplate] == 0))
    return np.stack([*density, *position, *siblings, *markup], axis=1, dtype=np.float32)


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _get_node_flags(node: Node) -> int:
    flags = _TAG_TO_BIT.get(node.tag, 0)
    if node.attributes:
        for name in ("id", "class", "role"):
            flags |= _get_word_flags(node.attributes.get(name) or "")
    return flags


@lru_cache(maxsize=10_000)
def _get_word_flags(value: str) -> int:
    return sum({_WORD_TO_BIT.get(word.lower(), 0) for word in _WORD.findall(value)})
