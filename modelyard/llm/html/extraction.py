"""Main-text extraction from web pages, using boosted trees over DOM nodes and tree decoding.

The model scores each node with the log odds that its subtree contains main text. Independent
per-node predictions can be inconsistent: a well-written paragraph could be kept inside a comment
section that is dropped. Decoding instead finds the most likely labelling in which every kept node
has a kept parent.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.frames import with_text_annotations, bounded_sample
from modelyard.llm.html.boosted_trees import BoostedTrees, fit_boosted_trees
from modelyard.llm.html.dom import DomForest, parse_pages
from modelyard.llm.html.features import BOILERPLATE_HINTS, compute_node_features
from modelyard.llm.html.layouts import generate_pages


def decode(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises total log odds while keeping each kept node's parent."""
    depth_order = np.argsort(forest.depths, kind="stable")
    levels = np.split(depth_order, np.cumsum(np.bincount(forest.depths))[:-1])[1:]
    subtree_scores = log_odds.astype(np.float64)
    for nodes in reversed(levels):
        np.add.at(
            subtree_scores, forest.parents[nodes], np.maximum(subtree_scores[nodes], 0)
        )
    keep_mask = subtree_scores > 0
    for nodes in levels:
        keep_mask[nodes] &= keep_mask[forest.parents[nodes]]
    return keep_mask


def predict_main_texts(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    """Predict the main text of each page in a non-empty batch."""
    forest = parse_pages(pages)
    return forest.page_texts(
        decode(forest, model.log_odds(compute_node_features(forest)))
    )


def extract_text_from_markup(html: str) -> str | None:
    """Extract the main text using the page's semantic markup, or return None if it is ambiguous.

    The markup is unambiguous when the only ``<h1>`` is inside the only ``<article>`` that is not
    marked as boilerplate.
    """
    forest = parse_pages([html])
    has_boilerplate_hint = forest.hints & BOILERPLATE_HINTS != 0
    title_counts = forest.below(forest.of_kind("title"))
    outside_boilerplate = ~has_boilerplate_hint[forest.nearest(has_boilerplate_hint)]
    is_article = forest.of_kind("article") & outside_boilerplate
    if is_article.sum() != 1 or not title_counts[0] == title_counts[is_article][0] == 1:
        return None
    return forest.page_texts(
        outside_boilerplate & is_article[forest.nearest(is_article)]
    )[0]


def fit_to_examples(examples: Sequence[tuple[str, str]]) -> BoostedTrees:
    """Train on ``(html, main text)`` pairs. A block is positive if it is a line of that text."""
    forest = parse_pages(html for html, _ in examples)
    main_lines = [set(text.split("\n")) - {""} for _, text in examples]
    page_ids = np.cumsum(forest.depths == 0) - 1
    is_main = np.array(
        [
            text in main_lines[page_id]
            for text, page_id in zip(forest.texts, page_ids.tolist())
        ]
    )
    return fit_boosted_trees(compute_node_features(forest), forest.below(is_main) > 0)


def fit_extractor(
    pages_df: DataFrame,
    label_col: str | None = None,
    *,
    max_pages: int = 200,
    max_page_bytes: int = 1 << 17,
    n_generated: int = 1200,
) -> BoostedTrees:
    """Train on ``n_generated`` synthetic pages and a bounded sample of real pages.

    Up to ``max_pages`` pages of at most ``max_page_bytes`` each are sampled by hash. Their main
    text comes from ``label_col`` if given, and otherwise from :func:`extract_text_from_markup`.
    Pages without a label are skipped.
    """
    label = F.col(label_col) if label_col else F.lit(None)
    selected_df = pages_df.select(
        F.col("html").cast("string"), label.cast("string").alias("known")
    )
    sample_rows = bounded_sample(
        selected_df, max_pages, F.octet_length("html") <= max_page_bytes
    ).collect()
    examples = [
        (html, text if label_col else extract_text_from_markup(html))
        for html, text in sample_rows
    ]
    return fit_to_examples(
        generate_pages(n_generated) + [e for e in examples if e[1] is not None]
    )


def extract_main_text(
    pages_df: DataFrame, model: BoostedTrees | None = None
) -> DataFrame:
    """Add a ``text`` column containing the main text of each complete page in ``html``.

    Boilerplate, comments, markup, scripts and hidden elements are removed. Character references are
    decoded, whitespace within a block is collapsed, and blocks are joined with newlines in document
    order. A ``<br>`` ends a block. If no ``model`` is given, one is fitted to ``pages_df``.
    Extraction does not shuffle the pages.

    Every row is processed independently, including duplicates and rows with nulls, however long,
    deeply nested or malformed its HTML. Null or empty HTML gives an empty string, and nodes whose
    score is exactly zero are dropped. Empty input gives empty output. An existing ``text`` column
    is overwritten; all other columns are preserved.
    """
    model = model or fit_extractor(pages_df)

    def extract_batch(html_batch: pa.Array) -> dict:
        return {"text": predict_main_texts(html_batch.to_pylist(), model)}

    return with_text_annotations(
        pages_df, "html", extract_batch, "text string", slice_bytes=2 << 20
    )
