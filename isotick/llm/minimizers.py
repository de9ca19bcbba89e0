"""Group the sliding windows of a text into segments, such that equal windows get equal keys.

A window's key is its *minimizer*: the minimum hash of its n-grams. It depends only on the window's
contents, but adjacent windows usually share it, so they can be shuffled as a single segment.
"""

from typing import NamedTuple

import numpy as np

from isotick.llm.hashing import hash_ngrams

SLICE_WINDOWS = 2**15
_POSITION_BITS = 20


class MinimizerSegments(NamedTuple):
    """Segment ``i`` contains the windows that start in ``[starts[i], ends[i])``."""

    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Number of occurrences of the minimizer in each segment; exceeds one only in repetitive text.
    occurrences: np.ndarray


def segment_by_minimizer(data: bytes, window: int, gram: int) -> MinimizerSegments:
    """Segment a text of at least ``window`` bytes, one slice at a time to bound memory usage."""
    text = np.frombuffer(data, np.uint8)
    slices = [
        _segment_slice(
            text[offset : offset + SLICE_WINDOWS + window - 1], offset, window, gram
        )
        for offset in range(0, len(text) - window + 1, SLICE_WINDOWS)
    ]
    return (
        slices[0]
        if len(slices) == 1
        else MinimizerSegments(*map(np.concatenate, zip(*slices)))
    )


def _segment_slice(
    text: np.ndarray, offset: int, window: int, gram: int
) -> MinimizerSegments:
    hashes = hash_ngrams(text, gram)
    position_mask = np.uint64(2**_POSITION_BITS - 1)
    minimizers = hashes & ~position_mask
    minimizers |= np.arange(len(hashes), dtype=np.uint64)
    span, n_grams = 1, window - gram + 1
    while span < n_grams:
        step = min(span, n_grams - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step

    starts = np.flatnonzero(_change_mask(minimizers))
    keys = hashes[minimizers[starts] & position_mask].view(np.int64)
    # In periodic text the same minimizer recurs every few bytes, so merge those segments.
    group_starts = np.flatnonzero(_change_mask(keys) | _change_mask(starts // window))
    bounds = np.append(starts[group_starts], len(minimizers)) + offset
    occurrences = np.append(group_starts[1:], len(keys)) - group_starts
    return MinimizerSegments(keys[group_starts], bounds[:-1], bounds[1:], occurrences)


def _change_mask(values: np.ndarray) -> np.ndarray:
    changes = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:])
    return changes
