"""Per-node features for the extraction model, and node states derived from block labels."""

import numpy as np

from tillmart.llm.arrays import sizes_to_offsets
from tillmart.llm.html_tree import (
    BLOCK_TAGS,
    FURNITURE,
    LANDMARK,
    NAMED_BOTH,
    NAMED_FURNITURE,
    TEXT,
    Node,
)
from tillmart.llm.tree_model import BOILERPLATE, CONTENT, WRAPPER, NodeFeatures, Forest

# Each feature family has its own range of _FAMILY_SIZE feature indices.
_FAMILIES, _FAMILY_SIZE = 14, 512
FEATURES = _FAMILIES * _FAMILY_SIZE
KINDS = TEXT + 1

# Position of a node relative to the marked nodes on its page.
_NONE_MARKED, _WITHIN, _AROUND, _BEFORE, _AFTER, _MARKED = range(6)

_BOILERPLATE_ROLES = FURNITURE, NAMED_FURNITURE, NAMED_BOTH
_CONTAINER_TAG_IDS = [
    BLOCK_TAGS.index(tag)
    for tag in ("body", "article", "center", "div", "main", "section", "td")
]


class PageSet:
    """A columnar batch of page nodes, with one array per ``Node`` field."""

    def __init__(self, pages: list[np.ndarray]) -> None:
        sizes = [len(page) for page in pages]
        self._nodes = nodes = Node(*np.concatenate(pages, dtype=np.int64).T)
        self._firsts = sizes_to_offsets(sizes)[:-1]
        self._page = np.repeat(np.arange(len(pages)), sizes)
        self._root = self._firsts[self._page]
        self._forest = Forest(
            np.where(nodes.parent < 0, -1, nodes.parent + self._root), nodes.depth
        )
        self.is_block = nodes.role == TEXT

    def evidence(self) -> NodeFeatures:
        """Compute markup, text length and position features. None is lexical, so they work for any language."""
        nodes = self._nodes
        forest = self._forest
        is_block = self.is_block
        counts = (
            nodes.chars,
            nodes.link_chars,
            nodes.sentences,
            nodes.copyrights,
            nodes.controls,
            is_block,
        )
        chars, link_chars, sentences, copyrights, controls, blocks = map(
            forest.subtree_sums, counts
        )
        in_boilerplate = self._in_furniture()
        prose_chars = forest.subtree_sums(
            (nodes.chars - nodes.link_chars) * ~in_boilerplate
        )
        prose_share_bin = np.digitize(
            prose_chars / np.maximum(prose_chars[self._root], 1),
            (0.02, 0.1, 0.3, 0.6, 0.9),
        )
        link_density_bin = np.digitize(
            link_chars / np.maximum(chars, 1), (0.01, 0.2, 0.5, 0.8)
        )
        sentence_ratio_bin = np.digitize(
            sentences / np.maximum(blocks, 1), (0.01, 0.4, 0.8)
        )
        headline_relation = self._relation(self._is_element("h1") & ~in_boilerplate)
        landmark_relation = self._relation((nodes.role == LANDMARK) & ~in_boilerplate)
        densest_relation = self._relation(self._densest(in_boilerplate))
        blocks_before = np.cumsum(is_block) - is_block
        blocks_before -= blocks_before[self._root]
        boundary_flags = 2 * (blocks_before == 0) + (
            blocks_before + blocks == blocks[self._root]
        )
        tag = nodes.tag + is_block * len(BLOCK_TAGS)
        families = (
            tag,
            nodes.role,
            tag * 5 + link_density_bin,
            nodes.role * 8 + prose_share_bin,
            nodes.role * 8 + headline_relation,
            nodes.role * 8 + landmark_relation,
            nodes.role * 8 + densest_relation,
            ((is_block * 6 + headline_relation) * 6 + landmark_relation) * 6
            + densest_relation,
            (is_block * 5 + link_density_bin) * 8 + np.minimum(np.frexp(blocks)[1], 4),
            is_block * 16 + np.minimum(np.frexp(chars // np.maximum(blocks, 1))[1], 9),
            is_block * 4 + sentence_ratio_bin,
            (prose_share_bin * 2 + (copyrights > 0)) * 2 + (controls > 0),
            (is_block * 2 + (copyrights == blocks)) * 5 + link_density_bin,
            (is_block * 2 + (copyrights > 0)) * 4 + boundary_flags,
        )
        # Prose usually indicates content, but not in a comment section, so use only the role inside boilerplate.
        values = np.where(
            in_boilerplate, _FAMILY_SIZE - 1 - nodes.role, np.stack(families)
        ).T
        return NodeFeatures(
            forest, values + _FAMILY_SIZE * np.arange(_FAMILIES), nodes.role
        )

    def states(self, block_labels: np.ndarray) -> np.ndarray:
        """Return each node's state, treating the lowest element that contains all main blocks as the article."""
        is_main = np.zeros(len(self.is_block), bool)
        is_main[self.is_block] = block_labels
        main_counts = self._forest.subtree_sums(is_main)
        contains_all_main = (main_counts == main_counts[self._root]) & ~self.is_block
        is_wrapper = self._forest.subtree_sums(contains_all_main) > 1
        return np.select(
            [main_counts == 0, is_wrapper], [BOILERPLATE, WRAPPER], CONTENT
        )

    def main_blocks_by_markup(self) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for pages with exactly one ``article`` element and for non-boilerplate blocks in an article."""
        nodes, forest = self._nodes, self._forest
        is_article = self._is_element("article")
        in_article = forest.at_or_below(is_article)
        is_boilerplate = (
            np.isin(nodes.role, _BOILERPLATE_ROLES) & in_article & ~is_article
        )
        is_main = in_article & ~forest.at_or_below(is_boilerplate)
        return (
            forest.subtree_sums(is_article)[self._firsts] == 1,
            is_main[self.is_block],
        )

    def _is_element(self, tag: str) -> np.ndarray:
        return (self._nodes.tag == BLOCK_TAGS.index(tag)) & ~self.is_block

    def _in_furniture(self) -> np.ndarray:
        """Flag nodes in subtrees marked up as boilerplate, ignoring wrappers around the page or its headline."""
        roles, forest = self._nodes.role, self._forest
        blocks = forest.subtree_sums(self.is_block)
        has_headline = (
            forest.subtree_sums(self._is_element("h1") | self._is_element("main")) > 0
        )
        has_all_blocks = blocks == blocks[self._root]
        may_be_wrapper = (roles == NAMED_BOTH) | self._is_element("form")
        is_wrapper = np.where(
            may_be_wrapper, has_headline | has_all_blocks, has_headline & has_all_blocks
        )
        return forest.at_or_below(np.isin(roles, _BOILERPLATE_ROLES) & ~is_wrapper)

    def _densest(self, in_boilerplate: np.ndarray) -> np.ndarray:
        """Flag the container on each page with the most prose directly in it or in its children."""
        nodes, parents = self._nodes, self._forest.parents
        prose_chars = (nodes.chars - nodes.link_chars) * ~in_boilerplate
        direct_chars = np.bincount(parents + 1, prose_chars, len(parents) + 1)[1:]
        scores = (
            direct_chars
            + np.bincount(parents + 1, 0.9 * direct_chars, len(parents) + 1)[1:]
        ) * np.isin(nodes.tag, _CONTAINER_TAG_IDS)
        return (scores > 0) & (
            scores == np.maximum.reduceat(scores, self._firsts)[self._page]
        )

    def _relation(self, marked: np.ndarray) -> np.ndarray:
        subtree_counts = self._forest.subtree_sums(marked)
        running_counts = np.cumsum(marked)
        conditions = (
            subtree_counts[self._root] == 0,
            marked,
            self._forest.at_or_below(marked),
            subtree_counts > 0,
            running_counts == running_counts[self._root],
        )
        return np.select(
            conditions, (_NONE_MARKED, _MARKED, _WITHIN, _AROUND, _BEFORE), _AFTER
        )
