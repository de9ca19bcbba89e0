"""Near-duplicate document detection with DartMinHash, a weighted MinHash (Christiani, 2020).

Texts are compared by the Jaccard similarity of their word shingles, each weighted by its count.
Text is lowercased and split on ASCII whitespace. A text shorter than the shingle size produces a
single shingle, so all texts without words match each other.
"""

import math
from dataclasses import dataclass

import numpy as np

from isotick.llm.hashing import (
    multiset_to_set,
    concat_ranges,
    derive_hashes,
    mix64,
    hash_ngrams,
    uniform,
    hash_words,
)

# The CDF of the number of darts per area, which is Poisson with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


@dataclass(frozen=True)
class DartMinHash:
    """A ``duplicates.SimilarityMeasure`` that buckets texts by the LSH bands of their signature.

    Two texts of similarity ``s`` share a band with probability ``1 - (1 - s**rows)**bands``. With
    the defaults that is 0.99995 at the threshold, and above 1 - 1e-9 at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5

    def elements(self, text: str) -> np.ndarray:
        return multiset_to_set(self._shingles(text))

    def buckets(self, text: str) -> np.ndarray:
        shingles, counts = np.unique(self._shingles(text), return_counts=True)
        signature = compute_signature(shingles, counts, self.bands * self.rows)
        salted_hashes = derive_hashes(
            signature.view(np.uint64), np.arange(len(signature))
        )
        return salted_hashes.reshape(self.bands, self.rows).sum(axis=1)

    def _shingles(self, text: str) -> np.ndarray:
        word_hashes = hash_words(text.lower().encode().split() or [b""])
        return hash_ngrams(word_hashes, min(self.shingle_words, len(word_hashes)))


def compute_signature(
    elements: np.ndarray, weights: np.ndarray, length: int
) -> np.ndarray:
    """Compute a weighted set's signature: the minimum dart rank at each of ``length`` coordinates.

    Each dart maps to one coordinate. Two sets agree there if the lowest-ranked dart in their union
    lies in their intersection, with probability equal to their weighted Jaccard similarity.
    About ``length * log(length)`` darts fill all coordinates, regardless of the size of the set.
    """
    max_rank = length * (math.log(length) + 2) / weights.sum()
    while True:
        dart_hashes, ranks = _generate_darts(elements, weights, max_rank)
        signature = np.full(length, np.inf)
        np.minimum.at(
            signature, (uniform(dart_hashes << 32) * length).astype(np.intp), ranks
        )
        if signature.max() < np.inf:
            return signature
        max_rank *= 2


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_rank: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and ranks of the darts within each element's weight and below ``max_rank``.

    Each element has a weight-rank plane whose dart positions depend only on the element's hash.
    Weights are integers. The weight axis is split into regions of widths 1, 2, 4, ..., and each
    region is split by rank into unit areas. Only areas that can contain a hit are evaluated.
    """
    n_regions = np.frexp(weights)[1]
    element_of_region = np.repeat(np.arange(len(elements)), n_regions)
    regions = concat_ranges(n_regions)
    region_seeds = derive_hashes(elements[element_of_region], regions)
    widths = 1 << regions
    covered_fraction = (weights[element_of_region] - (widths - 1)) / widths

    n_areas = np.ceil(max_rank * widths).astype(np.intp)
    region_of_area = np.repeat(np.arange(len(regions)), n_areas)
    areas = concat_ranges(n_areas)
    area_seeds = derive_hashes(region_seeds[region_of_area], areas)

    n_darts = np.searchsorted(_POISSON_CDF, uniform(area_seeds))
    area_of_dart = np.repeat(np.arange(len(areas)), n_darts)
    region_of_dart = region_of_area[area_of_dart]
    dart_hashes = derive_hashes(area_seeds[area_of_dart], concat_ranges(n_darts))
    ranks = (areas[area_of_dart] + uniform(mix64(dart_hashes))) / widths[region_of_dart]
    is_hit = (ranks < max_rank) & (
        uniform(dart_hashes) < covered_fraction[region_of_dart]
    )
    return dart_hashes[is_hit], ranks[is_hit]
