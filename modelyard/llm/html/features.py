"""Language-independent DOM node features for the main-text classifier."""

import numpy as np
import pyarrow as pa

from modelyard.llm.html.dom import HINTS, NODE_KINDS, DomForest, hint_mask
from modelyard.llm.segments import is_run_start
from modelyard.llm.texts import TextBuffer

BOILERPLATE_HINTS = hint_mask(*HINTS) - hint_mask("content", "header")


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _argmax_per_page(forest: DomForest, scores: np.ndarray) -> np.ndarray:
    """For each node, return the highest-scoring node of its page, taking the first on ties."""
    page_ids = np.cumsum(forest.depths == 0) - 1
    best_nodes = np.flatnonzero(
        scores == np.maximum.reduceat(scores, forest.roots())[page_ids]
    )
    return best_nodes[is_run_start(page_ids[best_nodes])][page_ids]


def _landmark_features(forest: DomForest, landmarks: np.ndarray) -> list[np.ndarray]:
    """Return masks for whether each node is inside, contains or follows its landmark node."""
    nodes = np.arange(len(landmarks))
    return [
        (landmarks <= nodes) & (nodes < forest.ends[landmarks]),
        (nodes <= landmarks) & (landmarks < forest.ends),
        nodes >= forest.ends[landmarks],
    ]


def _sibling_features(
    forest: DomForest, char_counts: np.ndarray, link_density: np.ndarray
) -> list[np.ndarray]:
    """Compute sibling statistics for each node, plus features of its previous and next sibling."""
    parents = forest.parents
    n_nodes = len(char_counts)
    is_child = forest.depths > 0
    n_siblings = np.bincount(parents, is_child, n_nodes)[parents]
    _, group_ids, group_sizes = np.unique(
        (parents * len(NODE_KINDS) + forest.kinds) << len(HINTS) | forest.hints,
        return_inverse=True,
        return_counts=True,
    )
    nodes_with_next = np.flatnonzero(forest.ends < forest.ends[parents])
    next_sibling, prev_sibling = np.full((2, n_nodes), -1)
    next_sibling[nodes_with_next], prev_sibling[forest.ends[nodes_with_next]] = (
        forest.ends[nodes_with_next],
        nodes_with_next,
    )
    n_paragraphs = np.bincount(parents, forest.of_kind("paragraph"), n_nodes)[parents]
    has_boilerplate_hint = forest.hints & BOILERPLATE_HINTS != 0
    return [
        n_siblings,
        _safe_ratio(group_sizes[group_ids], n_siblings),
        _safe_ratio(n_paragraphs, n_siblings),
        _safe_ratio(char_counts, char_counts[parents]),
        *(
            np.where(sibling < 0, -1, values[sibling])
            for sibling in (prev_sibling, next_sibling)
            for values in (char_counts, link_density, has_boilerplate_hint)
        ),
    ]


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return a feature matrix with one row per feature and one column per node."""
    parents = forest.parents
    root = forest.nearest(forest.depths == 0)
    texts = TextBuffer(pa.array(forest.texts, pa.large_string()))
    text_lengths = np.fromiter(map(len, forest.texts), np.int64)
    punctuation_counts = np.diff(
        np.searchsorted(texts.runs(b".,;!?")[0], texts.offsets)
    )
    char_counts = forest.below(text_lengths)
    block_counts = forest.below(text_lengths > 0)
    link_density = _safe_ratio(forest.below(forest.link_chars), char_counts)
    page_fraction = _safe_ratio(char_counts, char_counts[root])
    nodes = np.arange(len(char_counts))
    subtree_features = [
        char_counts,
        block_counts,
        page_fraction,
        link_density,
        _safe_ratio(char_counts, forest.ends - nodes),
        _safe_ratio(forest.below(punctuation_counts), char_counts),
        _safe_ratio(forest.below(forest.controls), block_counts),
    ]

    hint_flags = [forest.hints & (1 << bit) != 0 for bit in range(len(HINTS))]
    has_boilerplate_hint = forest.hints & BOILERPLATE_HINTS != 0
    has_content_hint = hint_flags[0]
    is_title = forest.of_kind("title")
    is_container = forest.of_kind("article", "main")
    title_counts = forest.below(is_title)
    # An element containing the headline is not boilerplate, whatever its class ("sidebar-layout").
    is_boilerplate = has_boilerplate_hint & (title_counts == 0)
    in_boilerplate = is_boilerplate[forest.nearest(is_boilerplate)]
    container = forest.nearest(is_container & ~in_boilerplate)
    in_header = hint_flags[1][forest.nearest(hint_flags[1])]

    prose_chars = (text_lengths - forest.link_chars) * ~in_boilerplate * ~in_header
    weights = (
        1
        + has_content_hint[forest.nearest(has_content_hint)]
        + 4 * is_container[container]
        + 2 * (title_counts > 0)
    )
    densest_node = _argmax_per_page(
        forest, np.bincount(parents, prose_chars, len(char_counts)) * weights
    )
    headline = _argmax_per_page(
        forest, is_title * (text_lengths - forest.link_chars + 1) * weights
    )
    is_headline_ancestor = (nodes < headline) & (headline < forest.ends)
    article_root = forest.nearest(
        is_headline_ancestor & (forest.below(prose_chars) > prose_chars[headline])
    )[headline]
    context_features = [
        has_boilerplate_hint,
        in_boilerplate,
        in_header,
        has_boilerplate_hint[forest.nearest(has_boilerplate_hint)],
        has_content_hint[forest.nearest(has_content_hint)],
        forest.depths[forest.nearest(has_content_hint)]
        - forest.depths[forest.nearest(has_boilerplate_hint)],
        page_fraction[forest.nearest(is_boilerplate)],
        _safe_ratio(forest.below(prose_chars), char_counts),
        _safe_ratio(forest.below(prose_chars), forest.below(prose_chars)[root]),
        forest.below(prose_chars)[root],
        title_counts,
        title_counts[root],
        is_container[container],
        forest.of_kind("article")[container],
        title_counts[container],
        page_fraction[container],
        forest.below(is_container & ~in_boilerplate),
        forest.below(forest.of_kind("article") & ~in_boilerplate)[root],
        forest.depths,
        forest.depths - forest.depths[densest_node],
        _safe_ratio(nodes - root, forest.ends[root] - root),
        *_landmark_features(forest, densest_node),
        *_landmark_features(forest, article_root),
    ]
    features = [
        *(forest.kinds == kind for kind in range(len(NODE_KINDS))),
        *hint_flags,
        *subtree_features,
        *(values[parents] for values in subtree_features),
        *_sibling_features(forest, char_counts, link_density),
        *context_features,
    ]
    return np.array(features, np.float32)
