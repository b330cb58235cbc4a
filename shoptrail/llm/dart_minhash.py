"""Weighted shingle sets and their DartMinHash signatures.

See Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020).
"""

import math

import numpy as np
import xxhash

from shoptrail.llm.arrays import GOLDEN_GAMMA, mix64, expand_counts
from shoptrail.llm.text import split_words

# The Poisson(1) CDF, scaled to the range of a 64-bit hash.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(14)]) * 2.0**64
).astype(np.uint64)
_FIELD = 1 << 16


def weighted_shingles(text: str, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes of a text's word shingles and their frequencies.

    A text with fewer than ``shingle_words`` words yields one shingle. A text with no words also yields one shingle,
    built from its non-word characters.
    """
    tokens = split_words(text) or [" ".join(text.split()).encode()]
    token_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)
    )
    num_shingles = max(1, len(token_hashes) - shingle_words + 1)
    shingles = token_hashes[:num_shingles]
    for offset in range(1, min(shingle_words, len(token_hashes))):
        shingles = (
            shingles * GOLDEN_GAMMA + token_hashes[offset : offset + num_shingles]
        )
    return np.unique(shingles, return_counts=True)


def split_into_unit_intervals(
    elements: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split weights into unit intervals, returning each interval's hash and the weight above its lower bound."""
    element_indices, lower_bounds = expand_counts(np.ceil(weights).astype(np.int64))
    return (
        mix64(elements[element_indices] + lower_bounds.view(np.uint64) * GOLDEN_GAMMA),
        weights[element_indices] - lower_bounds,
    )


def signature(elements: np.ndarray, weights: np.ndarray, num_hashes: int) -> np.ndarray:
    """Compute the DartMinHash signature of a weighted set. The weights must have a positive sum.

    Two sets agree at each signature position with probability equal to their weighted Jaccard similarity.

    Each element's weight-by-rank plane is divided into unit regions. A region's hash determines a Poisson-distributed
    number of darts (random points), each with a weight, rank and signature position. Darts below the element's weight
    are hits, and each position keeps its minimum-rank hit. The search stops once every position has a hit, so ``n``
    shingles cost about ``n + num_hashes * log(num_hashes)`` darts instead of ``n * num_hashes`` hashes.
    """
    interval_hashes, remaining_weights = split_into_unit_intervals(elements, weights)
    min_ranks = np.full(num_hashes, np.inf)
    rank_start = 0
    stride = math.ceil(num_hashes * (math.log(num_hashes) + 2) / weights.sum())
    while min_ranks.max() == np.inf:
        region_hashes = mix64(
            interval_hashes[:, None]
            + np.arange(rank_start, rank_start + stride, dtype=np.uint64)
        ).ravel()
        region_indices, dart_indices = expand_counts(
            _POISSON_CDF_THRESHOLDS.searchsorted(region_hashes)
        )
        darts = mix64(region_hashes[region_indices] + dart_indices.view(np.uint64))
        interval_indices, rank_offsets = np.divmod(region_indices, stride)
        hit_mask = (darts >> 16).astype(np.uint16) < remaining_weights[
            interval_indices
        ] * _FIELD
        ranks = np.where(
            hit_mask, (rank_start + rank_offsets) + darts * 2.0**-64, np.inf
        )
        np.minimum.at(
            min_ranks, (darts.astype(np.uint16) % num_hashes).astype(np.int64), ranks
        )
        rank_start += stride
    return mix64(min_ranks.view(np.uint64))
