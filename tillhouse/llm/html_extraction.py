"""Extract the main text of web pages with a tree-structured conditional random field (CRF).

Every node of the block tree has one of three states. ``CONTENT`` is the smallest subtree that
contains the whole article, excluding branches with no article text. ``FRAME`` is an ancestor of
that subtree, and ``CLUTTER`` is everything else. Parent-child potentials let the model keep a short
line inside the article and drop a long comment along with its thread. Sum-product inference gives
each block's marginal probability of being content. Pages are processed independently, so
extraction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.html_features import NUM_EDGE_TYPES, PageForest
from tillhouse.llm.html_tree import parse_page
from tillhouse.llm.page_layouts import generate_example_pages
from tillhouse.llm.tree_model import TreeCRF, fit_crf

STATES = CLUTTER, FRAME, CONTENT = range(3)

_NODES_PER_BATCH = 20_000


def extract_text(
    pages: DataFrame, model: TreeCRF, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column of blocks with content probability above 0.5, joined by blank lines.

    Pages are parsed in full, regardless of length, depth or malformed markup. Character references
    are decoded and whitespace within a block is collapsed. A null page, or one without content,
    produces an empty string. Duplicate rows get the same result, empty input returns no rows, and
    an existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract_main_text(htmls: pa.Array) -> pa.Array:
        texts = []
        for batch in _parsed(htmls):
            texts += batch.texts(
                model.marginals(batch.observe()).states[:, CONTENT] > 0.5
            )
        return pa.array(texts, pa.string())

    return pages.withColumn(
        "text", extract_main_text(make_valid_utf8(text_or_empty(html_column)))
    )


def train_extractor(examples: Sequence[tuple[str, str]]) -> TreeCRF:
    """Fit the CRF to (HTML, main text) pairs, such as those returned by ``sample_labelled``."""
    if not examples:
        raise ValueError("Training needs at least one labelled page.")
    pages = PageForest([parse_page(html) for html, _ in examples])
    labels = _label_node_states(pages, [text for _, text in examples])
    return fit_crf(pages.observe(), labels, (NUM_EDGE_TYPES, len(STATES), len(STATES)))


def train_without_labels(
    pages: DataFrame,
    html_column: str = "html",
    sample_size: int = 150,
    layouts: int = 500,
) -> TreeCRF:
    """Train on synthetic pages in common ``layouts`` and on sampled pages labelled from markup."""
    sampled = [
        html for html, _ in sample_labelled(pages, html_column, None, sample_size)
    ]
    return train_extractor(
        generate_example_pages(layouts) + _label_from_markup(sampled)
    )


def sample_labelled(
    pages: DataFrame,
    html_column: str = "html",
    text_column: str | None = "text",
    sample_size: int = 1000,
    max_page_bytes: int = 100_000,
) -> list[tuple[str, str]]:
    """Sample up to ``sample_size`` distinct (HTML, text) pairs by hash, skipping oversized ones."""
    html = col("html")
    sample_key = shiftrightunsigned(xxhash64("html"), 11) / 2.0**53
    text = text_or_empty(text_column) if text_column else lit("")
    sampled = (
        pages.select(make_valid_utf8(html_column).alias("html"), text.alias("text"))
        .filter(octet_length(html) + octet_length("text") <= max_page_bytes)
        .filter(sample_key < 2 * sample_size / max(pages.count(), 1))
        .distinct()
        .orderBy(sample_key, "text")
        .limit(sample_size)
    )
    return [tuple(row) for row in sampled.collect()]


def _label_from_markup(htmls: Sequence[str]) -> list[tuple[str, str]]:
    """Return (HTML, article text) for pages with a single, boilerplate-free ``<article>``."""
    if not htmls:
        return []
    pages = PageForest([parse_page(html) for html in htmls])
    is_article = pages.has_tag("article")
    in_article = pages.forest.within(is_article)
    n_articles = np.bincount(pages.page, is_article)
    n_boilerplate = np.bincount(pages.page, in_article & pages.is_furniture)
    candidates = zip(
        htmls, pages.texts(in_article), (n_articles == 1) & (n_boilerplate == 0)
    )
    return [
        (html, text)
        for html, text, is_unambiguous in candidates
        if is_unambiguous and text
    ]


def _label_node_states(pages: PageForest, texts: Sequence[str]) -> np.ndarray:
    """Derive each node's ground-truth state by aligning page blocks with the main text."""
    is_content = np.zeros(len(pages.nodes), bool)
    leaves = np.flatnonzero(pages.is_text)
    for page_leaves, text in zip(
        np.split(leaves, np.searchsorted(leaves, pages.roots[1:])), texts
    ):
        blocks = [pages.nodes[leaf].text for leaf in page_leaves]
        alignment = SequenceMatcher(None, blocks, text.split("\n\n"), autojunk=False)
        for start, _, length in alignment.get_matching_blocks():
            is_content[page_leaves[start : start + length]] = True
    counts = pages.forest.subtree_sums(is_content)
    has_all_content = (
        (counts > 0) & (counts == counts[pages.roots][pages.page]) & ~pages.is_text
    )
    states = np.where(counts > 0, CONTENT, CLUTTER)
    states[pages.forest.parents[has_all_content & (pages.forest.depths > 0)]] = FRAME
    return states


def _parsed(htmls: pa.Array) -> Iterator[PageForest]:
    """Parse pages in batches to limit the feature matrix size. A page is never split."""
    batch, n_nodes = [], 0
    for html in htmls:
        batch.append(parse_page(html.as_py()))
        n_nodes += len(batch[-1])
        if n_nodes >= _NODES_PER_BATCH:
            yield PageForest(batch)
            batch, n_nodes = [], 0
    if batch:
        yield PageForest(batch)
