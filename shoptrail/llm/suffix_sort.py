"""Merge sort for suffixes, using prefix hashes for logarithmic-time comparisons."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shoptrail.llm.arrays import concat_ranges, run_start_mask, mix64, expand_counts

BASES = tuple(int(value) & ~7 | 3 for value in mix64(np.arange(8, dtype=np.uint64)))


def powers(base: int, count: int) -> np.ndarray:
    """Return ``base`` raised to the powers 1 through ``count``, modulo 2**64."""
    return np.cumprod(np.full(count, base, np.uint64))


def prefix_hashes(data: np.ndarray, base_powers: np.ndarray) -> np.ndarray:
    """Compute the polynomial hash of every prefix of ``data``, starting with the empty prefix."""
    hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * base_powers[: len(data)], out=hashes[1:])
    return hashes


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    depths: np.ndarray,
    buckets: np.ndarray,
    bases: Sequence[int] = BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes ``data[start:start + depth]`` by bucket, then lexicographically.

    Returns the sorted indices and a mask of the suffixes that equal their predecessor. The result is exact: adjacent
    suffixes are verified byte by byte, and the sort is retried with the next base if a hash collision broke the order.
    """
    by_bucket = buckets.argsort()
    is_bucket_start = run_start_mask(buckets[by_bucket])
    successor_idx = np.flatnonzero(~is_bucket_start)
    for base in bases:
        suffixes = _Suffixes(data, starts, depths, base)
        order = suffixes.merge_sort(by_bucket.copy(), np.flatnonzero(is_bucket_start))
        previous = order[successor_idx - 1]
        current = order[successor_idx]
        lcp = suffixes.true_extension(previous, current)
        if not suffixes.is_smaller(current, previous, lcp).any():
            equals_prev = np.zeros(len(order), bool)
            equals_prev[successor_idx] = lcp == depths[current]
            return order, equals_prev
    raise RuntimeError("the suffixes collide under every hash base")


def find_first_equal_suffixes(
    data: np.ndarray, starts: np.ndarray, depths: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """For each suffix, return the lowest index of an equal suffix in the same bucket, which may be its own."""
    order, equals_prev = sort_suffixes(data, starts, depths, buckets)
    first_match = np.empty_like(order)
    first_match[order] = np.minimum.reduceat(order, np.flatnonzero(~equals_prev))[
        np.cumsum(~equals_prev) - 1
    ]
    return first_match


class _Suffixes:
    """Suffix comparison and sorting, vectorised over arrays of suffix indices."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, depths: np.ndarray, base: int
    ) -> None:
        self._starts = starts
        self._depths = depths
        self._width = int(depths.max(initial=0)) + 1
        self._data = np.concatenate((data, np.zeros(self._width, np.uint8)))
        self._powers = powers(base, len(self._data))
        self._prefixes = prefix_hashes(self._data, self._powers)

    def merge_sort(self, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Sort each bucket of ``order`` with a bottom-up merge sort. ``starts`` holds the bucket start offsets."""
        ends, width = np.append(starts, len(order))[1:], 1
        while (needs_merge := ends - starts > width).any():
            starts = starts[needs_merge]
            ends = ends[needs_merge]
            bucket_idx, pair_idx = expand_counts(
                (ends - starts + width - 1) // (2 * width)
            )
            mids = starts[bucket_idx] + (2 * pair_idx + 1) * width
            overlap = self._precedes(order[mids], order[mids - 1])
            self._merge(
                order,
                mids[overlap],
                width,
                np.minimum(ends[bucket_idx] - mids, width)[overlap],
            )
            width *= 2
        return order

    def true_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the exact longest common prefix (LCP) length by comparing bytes directly."""
        windows = sliding_window_view(self._data, self._width)
        differs = windows[self._starts[a]] != windows[self._starts[b]]
        differs[:, -1] = True
        return np.minimum(
            differs.argmax(axis=1), np.minimum(self._depths[a], self._depths[b])
        )

    def is_smaller(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return whether ``a`` sorts before ``b``, given their LCP length."""
        byte_is_smaller = (
            self._data[self._starts[a] + lcp] < self._data[self._starts[b] + lcp]
        )
        return (lcp < self._depths[b]) & ((lcp == self._depths[a]) | byte_is_smaller)

    def _precedes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.is_smaller(a, b, self._hashed_extension(a, b))

    def _hashed_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length by binary search for the longest prefixes with equal hashes."""
        lcp = np.minimum(self._depths[a], self._depths[b])
        mismatched = np.flatnonzero(~self._agree(self._starts[a], self._starts[b], lcp))
        starts_a = self._starts[a[mismatched]]
        starts_b = self._starts[b[mismatched]]
        limit = lcp[mismatched]
        match_length = np.zeros_like(limit)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            probe_length = np.minimum(match_length + (1 << bit), limit)
            match_length = np.where(
                self._agree(starts_a, starts_b, probe_length),
                probe_length,
                match_length,
            )
        lcp[mismatched] = match_length
        return lcp

    def _agree(
        self, starts_a: np.ndarray, starts_b: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        hash_a = (
            self._prefixes[starts_a + length] - self._prefixes[starts_a]
        ) * self._powers[starts_b]
        return (
            hash_a
            == (self._prefixes[starts_b + length] - self._prefixes[starts_b])
            * self._powers[starts_a]
        )

    def _merge(
        self, order: np.ndarray, mids: np.ndarray, width: int, right_widths: np.ndarray
    ) -> None:
        """Merge the runs at each midpoint: insert the right run by binary search, then fill the gaps from the left."""
        pair_idx, run_offsets = expand_counts(right_widths)
        left = order[(mids[:, None] - width + np.arange(width)).ravel()]
        right = order[mids[pair_idx] + run_offsets]
        low, high = mids[pair_idx] - width, mids[pair_idx]
        while len(active := np.flatnonzero(low < high)):
            probe = (low[active] + high[active]) >> 1
            is_before = self._precedes(right[active], order[probe])
            high[active[is_before]], low[active[~is_before]] = (
                probe[is_before],
                probe[~is_before] + 1,
            )
        slots = concat_ranges(mids - width, width + right_widths)
        order[slots] = -1
        # The running maximum keeps insertion positions distinct even if hash collisions made comparisons inconsistent.
        order[np.maximum.accumulate(low) + run_offsets] = right
        order[slots[order[slots] < 0]] = left
