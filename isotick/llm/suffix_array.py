"""DC3 suffix array construction: difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, 2003)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARISON_BATCH_SIZE = 2**13


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start offsets in lexicographic suffix order. Symbols must be small positive integers."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = max(int(symbols.max()), n) + 2
    pairs = text[:-1] * base + text[1:]
    if base**3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sort the triples at the sample positions. The empty suffix is included when it is needed
    # as a separator between the two halves of the sample.
    sample_positions = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    triples = pairs[sample_positions] * base + text[sample_positions + 2]
    order = np.argsort(triples)
    sorted_triple_ranks = np.cumsum(np.diff(triples[order], prepend=-1) != 0)

    # Break ties by recursively sorting the suffixes of the sequence of triple ranks.
    if sorted_triple_ranks[-1] < len(sample_positions):
        triple_ranks = np.empty_like(sorted_triple_ranks)
        triple_ranks[order] = sorted_triple_ranks
        order = build_suffix_array(triple_ranks)
    sorted_sample = sample_positions[order]
    rank = np.zeros(n + 3, np.int64)
    rank[sorted_sample] = np.arange(1, len(sorted_sample) + 1)

    # Each non-sample suffix is one symbol followed by a sample suffix. To compare it with a sample
    # suffix, advance one or two symbols until both are at sample positions, then compare ranks.
    is_mod1 = order < (n + 2) // 3
    mod1 = sorted_sample[is_mod1]
    mod2 = sorted_sample[~is_mod1]
    mod0 = mod1[np.argsort(text[mod1 - 1] * base + rank[mod1])] - 1
    mod1 = mod1[mod1 < n]
    sorted_sample = sorted_sample[sorted_sample < n]
    merge_positions = np.arange(len(mod0))
    for suffixes, prefixes, step in ((mod1, text, 1), (mod2, pairs, 2)):
        keys = prefixes[suffixes] * base + rank[suffixes + step]
        merge_positions += np.searchsorted(
            keys, prefixes[mod0] * base + rank[mod0 + step]
        )

    merged = np.full(n, -1)
    merged[merge_positions] = mod0
    merged[merged < 0] = sorted_sample
    return merged


def find_repeated_windows(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the ``is_start`` offsets whose ``length``-byte window also occurs at another one.

    Suffixes with a common prefix are contiguous in the suffix array, so only adjacent ones are compared.
    """
    suffixes = build_suffix_array(data.astype(np.int64) + 1)
    starts = suffixes[is_start[suffixes]]
    windows = sliding_window_view(data, length)
    is_repeated = np.zeros(len(data), bool)
    for offset in range(0, len(starts), _COMPARISON_BATCH_SIZE):
        batch = starts[offset : offset + _COMPARISON_BATCH_SIZE + 1]
        prefixes = windows[batch]
        match_indices = np.flatnonzero((prefixes[:-1] == prefixes[1:]).all(axis=1))
        is_repeated[batch[match_indices]] = is_repeated[batch[match_indices + 1]] = True
    return is_repeated
