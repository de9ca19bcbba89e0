"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, 2008).

Stopwords are frequent in prose and rare in boilerplate such as menus and ads. Each stopword is an
anchor that forms a signature with a chain of the content words after it. A fingerprint is the multiset
of these signatures. Text is lowercased and tokenized on ASCII whitespace and punctuation.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from isotick.llm.arrays import bind_once
from isotick.llm.hashing import multiset_to_set, derive_hashes, mix64, hash_words
from isotick.llm.workers import make_row_udf

# Articles, conjunctions, prepositions and auxiliaries of English, German, French and Spanish.
STOPWORDS = (
    "a an and are as be by for from has have in is it of on that the this to was were with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de du en est et la le les par pas pour que qui sur un une "
    "al con del el es las lo los para por se su una y"
).split()
# After this many words without a stopword, one in four words is sampled by hash as a fallback anchor.
BARREN_WORDS = 12

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_STOPWORD_HASHES = np.sort(hash_words(STOPWORDS))


@dataclass(frozen=True)
class SpotSigs:
    """SpotSigs fingerprinting, usable as a ``duplicates.SimilarityMeasure`` for corpus-wide matching.

    A chain takes every ``spot_distance``-th content word until it has ``chain_words`` words or the
    text ends. Similarities below ``threshold``, which must be between 0 and 1, are ignored.
    """

    threshold: float = 0.8
    spot_distance: int = 1
    chain_words: int = 3

    def fingerprint(self, text: Column) -> Column:
        """Return a text's signature hashes. Null, empty and wordless texts all yield the same single hash."""
        return make_row_udf(
            lambda value: self.elements(value or "").view(np.int64), "array<long>"
        )(text)

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the Jaccard similarity of two fingerprints, or 0 if it is below the threshold.

        Fingerprints are compared only if their lengths fall in the same or adjacent partitions.
        """

        def thresholded_jaccard(counts: Column) -> Column:
            jaccard = counts[0] / (counts[1] + counts[2] - counts[0])
            return F.when(jaccard >= self.threshold, jaccard)

        sizes = F.size(left), F.size(right)
        left_partition, right_partition = (
            F.floor(F.log(size) / self._partition_width) for size in sizes
        )
        counts = F.array(F.size(F.array_intersect(left, right)), *sizes)
        return F.coalesce(
            F.when(
                F.abs(left_partition - right_partition) <= 1,
                bind_once(counts, thresholded_jaccard),
            ),
            F.lit(0.0),
        )

    def elements(self, text: str) -> np.ndarray:
        """Return a text's signatures. The start of the text is an anchor, so there is at least one."""
        word_hashes = hash_words(
            [b"", *text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()]
        )
        positions = np.arange(len(word_hashes))
        is_stopword = (
            _STOPWORD_HASHES.take(
                _STOPWORD_HASHES.searchsorted(word_hashes), mode="clip"
            )
            == word_hashes
        )
        is_stopword[0] = True
        needs_fallback = (
            positions - np.maximum.accumulate(positions * is_stopword) > BARREN_WORDS
        )
        is_anchor = is_stopword | (needs_fallback & (word_hashes % 4 == 0))

        content_hashes = np.append(word_hashes[~is_stopword], np.uint64(0))
        chain_starts = np.cumsum(~is_stopword)[is_anchor]
        signatures = word_hashes[is_anchor]
        for step in range(1, self.chain_words + 1):
            indices = chain_starts + step * self.spot_distance - 1
            signatures = mix64(signatures) + content_hashes.take(indices, mode="clip")
        return multiset_to_set(signatures)

    def buckets(self, text: str) -> np.ndarray:
        """Return a text's keys in a prefix-filtered inverted index partitioned by length.

        Two sets that meet the threshold must share a signature in their prefixes, so only the
        prefix is indexed. Each set is indexed in its own length partition and the next one.
        """
        signatures = self.elements(text)
        prefix = signatures[
            : len(signatures) - math.floor(self.threshold * len(signatures)) + 1
        ]
        partition = math.floor(math.log(len(signatures)) / self._partition_width)
        return derive_hashes(
            prefix[:, None], np.array([partition, partition + 1])
        ).ravel()

    @property
    def _partition_width(self) -> float:
        """Log-scale width of a length partition, padded slightly to guard against rounding errors."""
        return 1e-9 - math.log(self.threshold)
