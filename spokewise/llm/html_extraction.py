"""Extract the main text of web pages using shallow text features (Kohlschütter et al., 2010).

Each page is parsed into text blocks. A decision tree classifies each block using the word count
and link density of the block and its two neighbours, plus any hints from the enclosing markup.
"""

import tomllib
from functools import partial
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from spokewise.llm.batches import map_text
from spokewise.llm.decision_tree import Tree, predict_tree, fit_tree
from spokewise.llm.html_blocks import Block, parse_text_blocks

_PADDING_BLOCK = Block("", 0, 0.0, False, False, 0)
_MIN_CONTENT_SHARE = 0.1


class BlockFeatures(NamedTuple):
    """The classifier's input features for one block.

    ``placement`` is 1 inside the page's innermost marked content area, -1 outside it, and 0 if the
    page has no such area. It is -2 for boilerplate such as menus, adverts and comments.
    """

    placement: int
    link_density: float
    words: int
    previous_link_density: float
    previous_words: int
    next_link_density: float
    next_words: int
    heading: bool


def labelled_pages(spark: SparkSession) -> DataFrame:
    """Load the bundled hand-labelled pages as ``html`` and ``main_text`` columns."""
    toml_text = (files(__package__) / "labelled_pages.toml").read_text(encoding="utf-8")
    pages = pa.Table.from_pylist(tomllib.loads(toml_text)["page"])
    return spark.createDataFrame(pages.select(["html", "main_text"]))


def train_block_classifier(
    training_pages: DataFrame, max_pages: int = 1_000, max_depth: int = 8
) -> Tree:
    """Train a decision tree to predict which blocks of ``html`` are lines of ``main_text``.

    Uses at most ``max_pages`` rows, skipping nulls. With no training data, the tree keeps every block.
    """
    pages = training_pages.select("html", "main_text").dropna()
    features, labels = [], []
    for html, main_text in (
        pages.orderBy(xxhash64(*pages.columns)).limit(max_pages).collect()
    ):
        blocks, content_lines = parse_text_blocks(html), set(main_text.splitlines())
        features += block_features(blocks)
        labels += [block.text in content_lines for block in blocks]
    return fit_tree(np.array(features, float), np.array(labels, bool), max_depth)


def extract_main_text(pages: DataFrame, classifier: Tree) -> DataFrame:
    """Add a ``text`` column with the content blocks of ``html``, one per line, in page order.

    The text is empty for a page that is null or empty, or that has no main text.
    """
    return pages.withColumn(
        "text", map_text(partial(_extract_page_text, classifier), "html", "STRING")
    )


def block_features(blocks: list[Block]) -> list[BlockFeatures]:
    """Compute the features for each block of a page."""
    content_centrality = _main_content_centrality(blocks)
    return [
        BlockFeatures(
            _placement(block, content_centrality),
            block.link_density,
            block.words,
            previous_block.link_density,
            previous_block.words,
            next_block.link_density,
            next_block.words,
            block.heading,
        )
        for previous_block, block, next_block in zip(
            [_PADDING_BLOCK, *blocks], blocks, [*blocks[1:], _PADDING_BLOCK]
        )
    ]


def _main_content_centrality(blocks: list[Block]) -> int:
    """Return the main content's centrality, ignoring areas with too little text, such as teasers."""
    word_counts = np.zeros(3)
    for block in blocks:
        if not block.furniture:
            word_counts[: block.centrality + 1] += block.words * (
                1 - block.link_density
            )
    return int((word_counts[1:] > _MIN_CONTENT_SHARE * word_counts[0]).sum())


def _placement(block: Block, content_centrality: int) -> int:
    if block.furniture:
        return -2
    return -1 if block.centrality < content_centrality else min(content_centrality, 1)


def _extract_page_text(classifier: Tree, html: str) -> str:
    blocks = parse_text_blocks(html)
    blocks_with_features = zip(blocks, block_features(blocks))
    return "\n".join(
        block.text
        for block, features in blocks_with_features
        if predict_tree(classifier, features)
    )
