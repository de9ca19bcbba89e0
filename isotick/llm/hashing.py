"""Deterministic 64-bit hashes of words and n-grams, as NumPy arrays."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to decorrelate similar values."""
    values = values + GAMMA
    values ^= values >> 30
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    return values ^ (values >> 31)


def derive_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Derive a new hash from each pair of a hash and a small integer salt."""
    return mix64(hashes + salts.astype(np.uint64) * GAMMA)


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Map each hash to a float in [0, 1)."""
    return (hashes >> 11).view(np.int64) * 2.0**-53


def hash_words(words: Sequence[str | bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` values by repeatedly doubling the hashed span."""
    hashes, span = values.astype(np.uint64), 1
    while span < length:
        step = min(span, length - span)
        combined = hashes[:-step] * np.uint64(xxh3_64_intdigest(b"", span) | 1)
        combined += hashes[step:]
        hashes, span = combined, span + step
    return mix64(hashes)


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(count)`` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def multiset_to_set(hashes: np.ndarray) -> np.ndarray:
    """Convert a multiset of hashes to a sorted set by salting each with its occurrence index.

    The Jaccard similarity of two such sets equals the count-weighted Jaccard similarity of the
    original multisets.
    """
    hashes = np.sort(hashes)
    return np.sort(
        derive_hashes(hashes, np.arange(len(hashes)) - np.searchsorted(hashes, hashes))
    )
