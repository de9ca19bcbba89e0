"""Train the block classifier on a bounded sample and use it to extract main text from all pages."""

from collections.abc import Sequence
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotick.llm.corpus import null_to_empty
from isotick.llm.extraction.blocks import split_blocks
from isotick.llm.extraction.features import Features, extract_features, concat_features
from isotick.llm.extraction.layouts import MAIN_TEXT_MARKER, SyntheticPageGenerator
from isotick.llm.extraction.network import Weights, fit, predict_logits
from isotick.llm.workers import make_batch_udf

SAMPLE_PAGES = 100
SAMPLE_PAGE_BYTES = 2**17
TRAINING_PAGES = 2500
TRAINING_STEPS = 450


def train_labeller(
    pages: DataFrame,
    sample_size: int = SAMPLE_PAGES,
    training_pages: int = TRAINING_PAGES,
    steps: int = TRAINING_STEPS,
) -> Weights:
    """Train the network on ``training_pages`` labelled synthetic pages built from corpus words.

    Words come from the ``sample_size`` pages with the lowest hashes among those within
    ``SAMPLE_PAGE_BYTES``, so the weights do not depend on how the table is partitioned.
    """
    eligible_pages = pages.select("html").filter(
        F.octet_length("html") <= SAMPLE_PAGE_BYTES
    )
    sample = (
        eligible_pages.orderBy(F.xxhash64("html"))
        .limit(sample_size)
        .repartition(1)
        .collect()
    )
    blocks = (block for page in sorted(sample) for block in split_blocks(page.html))
    generator = SyntheticPageGenerator(
        [word for block in blocks for word in block.text.split()], seed=0
    )
    return fit(
        [build_labelled_example(generator.page()) for _ in range(training_pages)], steps
    )


def build_labelled_example(marked_html: str) -> tuple[Features, np.ndarray]:
    """Return a page's features and labels; blocks containing ``MAIN_TEXT_MARKER`` are positive."""
    blocks = split_blocks(marked_html) or split_blocks("<nav>-</nav>")
    labels = np.array([MAIN_TEXT_MARKER in block.text for block in blocks], np.float32)
    unmarked_blocks = [
        block._replace(text=block.text.replace(MAIN_TEXT_MARKER, ""))
        for block in blocks
    ]
    return extract_features(unmarked_blocks), labels


def extract_main_text(html: Column, weights: Weights) -> Column:
    """Extract the main text of each page, removing menus, adverts, comments and other boilerplate.

    Blocks keep their order and are joined by a single newline; a ``br`` also ends a block. Within a
    block, HTML entities are decoded and whitespace is collapsed to one space. A null page, or one
    without main text, yields an empty string. Pages are processed independently and not truncated.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array(extract_texts(htmls.to_pylist(), weights), pa.string())

    return make_batch_udf(extract_batch, "string")(null_to_empty(html))


def extract_texts(htmls: Sequence[str], weights: Weights) -> list[str]:
    """Return the main text of each page, classifying all blocks in one batched forward pass."""
    pages = [split_blocks(html) for html in htmls]
    features = [extract_features(blocks) for blocks in pages if blocks]
    is_main = iter(
        predict_logits(weights, concat_features(features)) > 0 if features else ()
    )
    return [
        "\n".join(
            block.text for block in compress(blocks, islice(is_main, len(blocks)))
        )
        for blocks in pages
    ]
