"""Extract the article from web pages with gradient-boosted trees over their DOM nodes.

The model predicts the log odds that each node contains main text. Decoding then selects the most
likely set of nodes in which every node's parent is also selected. A paragraph is therefore dropped
with its enclosing comment section, and a low-scoring wrapper is kept if it contains the article.
"""

from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from fluebook.llm.boosting import BoostedTrees, fit_boosted_trees
from fluebook.llm.dom_features import Forest, extract_node_features
from fluebook.llm.page_layouts import LABEL_ATTRIBUTE, RandomLayout
from fluebook.llm.rows import bounded_sample, text_or_empty
from fluebook.llm.tasks import annotate, map_slices

_EXAMPLES_SCHEMA = pa.schema(
    {
        "turn": pa.float64(),
        "features": pa.list_(pa.float32()),
        "labels": pa.list_(pa.bool_()),
    }
)


def fit_extractor(
    pages: DataFrame,
    id_col: str = "page_id",
    html_col: str = "html",
    *,
    max_pages: int = 200,
    layouts: int = 800,
    max_nodes: int = 100_000,
) -> BoostedTrees:
    """Fit the model on at most ``max_nodes`` nodes from a sample of at most ``max_pages`` pages.

    A page is used as a training example if it has elements labelled with ``LABEL_ATTRIBUTE`` or,
    as a fallback, an ``article`` or ``main`` element. The sample is augmented with about
    ``layouts`` synthetic pages built from its text. With no examples, the model keeps all text.
    """
    sample = bounded_sample(
        pages.select(col(id_col).alias("id"), text_or_empty(html_col).alias("text")),
        max_pages,
        "id",
        "text",
    )
    variants_per_page = -(-layouts // max(min(pages.count(), max_pages), 1))

    def generate_batch_examples(batch: pa.RecordBatch) -> Iterator[dict]:
        for html in batch["text"].to_pylist():
            yield from _generate_examples(html, variants_per_page)

    cumulative_nodes = F.sum(size("labels")).over(Window.orderBy("turn"))
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    examples = (
        map_slices(
            sample.repartition(min(parallelism, max_pages)),
            generate_batch_examples,
            _EXAMPLES_SCHEMA,
        )
        .filter(size("labels") <= max_nodes)
        .withColumn("nodes_so_far", cumulative_nodes)
        .filter(col("nodes_so_far") <= max_nodes)
        .toArrow()
        .sort_by("turn")
    )
    features = pc.list_flatten(examples["features"]).to_numpy()
    labels = pc.list_flatten(examples["labels"]).to_numpy()
    return fit_boosted_trees(
        features.reshape(len(labels), -1 if len(labels) else 0), labels
    )


def extract_main_text(
    model: BoostedTrees, pages: DataFrame, html_col: str = "html"
) -> DataFrame:
    """Add ``main_text``: the article's text blocks in document order, separated by blank lines.

    The whole page is parsed, even if it is very long, deeply nested or malformed. Null or empty
    HTML, or a page without an article, yields an empty string. Ties are resolved by keeping the
    node. Every input row is returned once, including duplicates. An existing ``main_text`` column
    is overwritten, and empty input yields an empty result.
    """

    def extract(htmls: pa.Array) -> dict:
        forest = Forest(htmls.to_pylist())
        keep_mask = decode(forest, model.log_odds(extract_node_features(forest)))
        blocks_by_page: list[list[str]] = [[] for _ in range(len(htmls))]
        for node_idx in np.flatnonzero(keep_mask & (forest.chars > 0)).tolist():
            blocks_by_page[forest.page[node_idx]].append(forest.nodes[node_idx].text)
        return {"main_text": ["\n\n".join(blocks) for blocks in blocks_by_page]}

    return annotate(pages, html_col, extract, pa.schema({"main_text": pa.string()}))


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes the total log odds.

    Roots are always selected. Any other node can be selected only if its parent is.
    """
    subtree_scores = log_odds.copy()
    for level in reversed(forest.levels):
        np.add.at(
            subtree_scores, forest.parent[level], np.maximum(subtree_scores[level], 0)
        )
    keep_mask = forest.depth == 0
    for level in forest.levels:
        keep_mask[level] = keep_mask[forest.parent[level]] & (
            subtree_scores[level] >= 0
        )
    return keep_mask


def _generate_examples(html: str, num_variants: int) -> Iterator[dict]:
    page, rng = Forest([html]), Random(html)
    is_main = _infer_main_text_labels(page)
    labelled_pages = [] if is_main is None else [(page, is_main)]
    text_mask = is_main if labelled_pages and is_main.any() else page.chars > 0
    if blocks := [page.nodes[node_idx].text for node_idx in np.flatnonzero(text_mask)]:
        variants = (
            Forest([RandomLayout(blocks, rng).page()]) for _ in range(num_variants)
        )
        labelled_pages += [
            (variant, _infer_main_text_labels(variant)) for variant in variants
        ]
    for forest, labels in labelled_pages:
        if labels is not None:
            yield {
                "turn": [rng.random()],
                "features": [extract_node_features(forest).ravel()],
                "labels": [forest.subtree_sums(labels) > 0],
            }


def _infer_main_text_labels(page: Forest) -> np.ndarray | None:
    """Return a mask of the page's main text blocks, or None if it has no labels or landmarks."""
    labels = [node.attributes.get(LABEL_ATTRIBUTE) for node in page.nodes]
    if any(labels):
        nearest_labelled = page.nearest(
            np.array([label is not None for label in labels])
        )
        in_article = (nearest_labelled >= 0) & np.array(
            [label == "yes" for label in labels]
        )[nearest_labelled]
    elif (landmarks := page.marked("<landmark>")).any():
        # Ignore boilerplate names on wrappers of the whole article: they describe the page layout.
        is_wrapper = page.subtree_sums(landmarks) == landmarks.sum()
        in_boilerplate = page.nearest(page.marked_as_boilerplate() & ~is_wrapper) >= 0
        in_article = (page.nearest(landmarks) >= 0) & ~in_boilerplate
    else:
        return None
    return in_article & (page.chars > 0)
