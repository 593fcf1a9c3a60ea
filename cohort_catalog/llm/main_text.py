"""Main text extraction from web pages, using a graphical model over the DOM tree.

Each node has one of three states: frame (an ancestor of the article), content, or furniture (boilerplate).
Parent-child potentials propagate evidence through the tree, so a short line inside an article is kept,
while a long comment inside a boilerplate container is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length
from pyspark.sql.types import StructType

from cohort_catalog.llm.frames import select_exact_columns, stored
from cohort_catalog.llm.page_features import (
    N_EDGE_FEATURES,
    N_FEATURES,
    PURPOSE_KEYWORDS,
    PageBatch,
)
from cohort_catalog.llm.page_layouts import compose_page
from cohort_catalog.llm.tasks import Batches, map_batches, slice_batches
from cohort_catalog.llm.text import draw
from cohort_catalog.llm.tree_model import TreeModel, fit_tree_model

STATES = FRAME, CONTENT, FURNITURE = range(3)
MAX_TRAINING_PAGE_BYTES = 100_000

_LABELLED_SCHEMA = "html string, main_text string"


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Return `page_id, url`, the article `text` (one block per line) and its `n_chars` for each row of `pages`.

    A block is included if its marginal probability of being content is strictly greater than 0.5.
    Requires no shuffle. Pages are parsed in full regardless of length or depth, and malformed markup is repaired.
    Null or empty html yields an empty string. Null ids, null URLs and duplicate rows are passed through.
    Other columns are ignored.
    """

    def extract_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "html"):
            parsed = PageBatch(batch["html"].to_pylist())
            is_content = (
                model.marginals(parsed.forest, parsed.features())[CONTENT] > 0.5
            )
            yield [batch["page_id"], batch["url"], _texts(parsed, is_content)]

    html_pages = select_exact_columns(pages, "page_id", "url", "html")
    schema = StructType(
        [*html_pages.drop("html").schema, *StructType.fromDDL("text string")]
    )
    return map_batches(html_pages, extract_batches, schema).withColumn(
        "n_chars", length("text").cast("long")
    )


def fit_extractor(labelled_pages: DataFrame, max_pages: int = 1000) -> TreeModel:
    """Train on a hash-based sample of at most `max_pages` rows of `html, main_text`.

    A block is labelled as content if it matches a line of the main text. Rows containing nulls and pages
    larger than `MAX_TRAINING_PAGE_BYTES` are skipped.
    """
    rows = _sample_pages(
        stored(select_exact_columns(labelled_pages, "html", "main_text").dropna()),
        max_pages,
    ).collect()
    n_states = len(STATES)
    initial_model = TreeModel(
        np.zeros((n_states, N_FEATURES)),
        np.zeros((n_states, n_states, N_FEATURES)),
        N_EDGE_FEATURES,
    )
    if not rows:
        return initial_model
    parsed = PageBatch([row.html for row in rows])
    return fit_tree_model(
        parsed.forest,
        parsed.features(),
        _label_node_states(parsed, [row.main_text for row in rows]),
        initial_model,
    )


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = 800, first_seed: int = 0
) -> DataFrame:
    """Generate labelled pages with varied layouts using `compose_page`."""

    def generate_batches(batches: Batches) -> Iterator:
        return (
            zip(*map(compose_page, batch["id"].to_pylist()))
            for batch in batches
            if batch.num_rows
        )

    seeds = spark.range(
        first_seed, first_seed + n_pages, numPartitions=n_pages // 400 + 1
    )
    return map_batches(seeds, generate_batches, _LABELLED_SCHEMA)


def label_pages_from_markup(pages: DataFrame, max_pages: int = 200) -> DataFrame:
    """Sample up to `max_pages` pages by hash, and label and return those with unambiguous markup.

    A page qualifies if it has exactly one `<article>`, with no boilerplate inside it and no title outside it.
    """

    def label_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "html"):
            parsed = PageBatch(batch["html"].to_pylist())
            subtree_sums = parsed.forest.subtree_sums
            in_article = parsed.forest.inherited(parsed.of_kind("article"))
            is_content_like = parsed.of_kind(
                "article",
                "text",
                "paragraph",
                "title",
                "heading",
                "list",
                "item",
                "display",
            )
            is_content_like &= (
                parsed.purposes <= list(PURPOSE_KEYWORDS).index("content")
            ) & (parsed.link_share() < 0.5)
            is_ambiguous = np.where(
                in_article, ~is_content_like, parsed.of_kind("title")
            )
            valid_indices = np.flatnonzero(
                (
                    (subtree_sums(parsed.of_kind("article")) == 1)
                    & (subtree_sums(is_ambiguous) == 0)
                )[parsed.roots]
            )
            texts = _texts(parsed, in_article)
            yield [
                batch["html"].take(valid_indices),
                [texts[page] for page in valid_indices],
            ]

    return map_batches(
        _sample_pages(select_exact_columns(pages, "html"), max_pages),
        label_batches,
        _LABELLED_SCHEMA,
    )


def _sample_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Return up to `max_pages` pages with the lowest hashes, excluding oversized pages.

    Filtering before the sort limits the data transferred between tasks to about `2 * max_pages` rows.
    """
    fraction = 2 * max_pages / max(pages.count(), 1)
    eligible = pages.filter(octet_length("html") <= MAX_TRAINING_PAGE_BYTES)
    sampled = eligible.withColumn("draw", draw("html")).filter(col("draw") < fraction)
    return sampled.orderBy("draw").limit(max_pages).drop("draw")


def _texts(parsed: PageBatch, node_mask: np.ndarray) -> list[str]:
    blocks = np.flatnonzero(node_mask & parsed.of_kind("text"))
    blocks_by_page = np.split(blocks, np.searchsorted(blocks, parsed.roots[1:]))
    return [
        "\n".join(parsed.texts[block] for block in page_blocks.tolist())
        for page_blocks in blocks_by_page
    ]


def _label_node_states(parsed: PageBatch, main_texts: list[str]) -> np.ndarray:
    """Label each node as `FRAME`, `CONTENT` or `FURNITURE`.

    Content starts at the deepest container holding all of the main text, whose ancestors are the frame.
    Nodes that contain none of the main text are furniture.
    """
    main_lines = [set(text.split("\n")) - {""} for text in main_texts]
    is_main_block = np.array(
        [text in main_lines[page] for text, page in zip(parsed.texts, parsed.page)]
    )
    n_main_blocks = parsed.forest.subtree_sums(is_main_block)
    contains_all = (n_main_blocks == parsed.of_page(n_main_blocks)) & ~parsed.of_kind(
        "text", "paragraph"
    )
    child_contains_all = np.isin(
        np.arange(len(n_main_blocks)), parsed.forest.parents[contains_all]
    )
    return np.select(
        [n_main_blocks == 0, child_contains_all], [FURNITURE, FRAME], CONTENT
    )
