"""Model input features for each block: hashed tag path, hashed words and numeric features."""

from collections import Counter
from collections.abc import Sequence
from itertools import chain, pairwise
from math import log1p
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from isotick.llm.extraction.blocks import Block, Element
from isotick.llm.hashing import hash_words

PATH_BUCKETS, WORD_BUCKETS = 2**15, 2**12
N_NUMERIC_FEATURES = 9


class Features(NamedTuple):
    """Concatenated block features for one or more pages.

    Every block has at least one path name and one word.
    """

    page_blocks: np.ndarray
    measures: np.ndarray
    path_counts: np.ndarray
    paths: np.ndarray
    word_counts: np.ndarray
    words: np.ndarray


def concat_features(page_features: Sequence[Features]) -> Features:
    return Features(*map(np.concatenate, zip(*page_features)))


def extract_features(blocks: Sequence[Block]) -> Features:
    """Extract the features of one page, which must have at least one block.

    Elements that wrap all blocks are excluded from the paths, since their names only add noise.
    """
    wrapper_depth = min((block.shared.depth for block in blocks[1:]), default=0)
    paths = [
        [
            f"={element.tag}",
            *(name for name, depth in element.path.items() if depth > wrapper_depth),
        ]
        for _, element, _, _ in blocks
    ]
    words = [block.text.lower().split() for block in blocks]
    return Features(
        np.array([len(blocks)]),
        _compute_numeric_features(blocks),
        *_hash_features(paths, PATH_BUCKETS),
        *_hash_features(words, WORD_BUCKETS),
    )


def _hash_features(
    token_lists: Sequence[Sequence[str]], n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = hash_words(list(chain.from_iterable(token_lists)))
    return np.array([len(tokens) for tokens in token_lists]), (
        hashes % n_buckets
    ).astype(np.int32)


def _compute_numeric_features(blocks: Sequence[Block]) -> np.ndarray:
    """Compute one row of numeric features per block.

    A block's container is the deepest ancestor it shares with an adjacent block.
    """
    common_ancestors = [*(block.shared for block in blocks), blocks[0].shared]
    containers = [
        max(pair, key=attrgetter("depth")) for pair in pairwise(common_ancestors)
    ]
    non_link_chars: Counter[Element] = Counter()
    for block, container in zip(blocks, containers):
        non_link_chars[container] += len(block.text) * (1 - block.link_share)
    max_non_link_chars = max(*non_link_chars.values(), 1)
    rows = [
        (
            log1p(len(block.text)) / 4 - 1,
            2 * block.link_share,
            block.text[-1] in ".!?。",
            i / len(blocks),
            min(block.element.block_depth - common_ancestors[i].depth, 4) / 2,
            min(block.element.block_depth - common_ancestors[i + 1].depth, 4) / 2,
            non_link_chars[container] / max_non_link_chars,
            non_link_chars[container] == max_non_link_chars,
            i > 0 and container is containers[i - 1],
        )
        for i, (block, container) in enumerate(zip(blocks, containers))
    ]
    return np.array(rows, np.float32)
