"""Sort a subset of a text's suffixes, using a difference cover sample to break long ties.

For any two positions, there is a common shift below ``PERIOD`` that moves both onto sampled
positions. Suffixes that share their first ``PERIOD`` bytes can therefore be ordered with one rank
comparison, regardless of their common prefix length (Karkkainen, "Fast BWT in small space by
blockwise suffix sorting", 2007).
"""

import numpy as np

from quietshelf.llm.arrays import run_starts

# A perfect difference cover: every residue modulo the period is the difference of two members.
PERIOD = 21
COVER = np.array([0, 1, 4, 14, 16])

_ON_COVER = np.isin(np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER)
_SHIFT = (_ON_COVER[:, None, :] & _ON_COVER[None, :, :]).argmax(axis=2)
_PLACE_IN_COVER = np.searchsorted(COVER, np.arange(PERIOD))


def uint64_at_each_offset(text: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a uint64, zero-padded past the end of the text."""
    padded = np.concatenate([text, np.zeros(PERIOD + 8, np.uint8)])
    return np.ndarray(len(text) + PERIOD, "<u8", padded, strides=(1,))


class _PartitionRefinement:
    """Refines a sort order incrementally, re-sorting only the items that are still tied."""

    def __init__(self, count: int):
        self.order = np.arange(count)
        self.rank = np.zeros(count, np.int64)
        self.key_bits = 63 - count.bit_length()
        self.slots = self.items = np.arange(count if count > 1 else 0)

    def split(self, keys: np.ndarray) -> None:
        """Sort each group of tied ``items`` by keys of at most ``key_bits`` bits."""
        keys = self.rank[self.items] << self.key_bits | keys
        sort_order = np.argsort(keys)
        items = self.items[sort_order]
        keys = keys[sort_order]
        is_boundary = np.r_[True, keys[1:] != keys[:-1], True]
        self.order[self.slots] = items
        self.rank[items] = np.maximum.accumulate(self.slots * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        self.slots, self.items = self.slots[tied], items[tied]

    def pivots(self) -> np.ndarray:
        """Return the pivot for each tied item: the middle item of its group."""
        starts = run_starts(self.rank[self.items])
        sizes = np.diff(starts, append=len(self.items))
        return np.repeat(self.items[starts + sizes // 2], sizes)


def _sort_by_first_period(
    words: np.ndarray, positions: np.ndarray
) -> _PartitionRefinement:
    ties = _PartitionRefinement(len(positions))
    width = ties.key_bits // 8
    for depth in range(0, PERIOD, width):
        if len(ties.items):
            keys = words[positions[ties.items] + depth].byteswap() >> np.uint64(
                64 - 8 * width
            )
            ties.split(keys.view(np.int64))
    return ties


class CoverSample:
    """The ranks of a text's sampled suffixes, used to sort any bucket of its suffixes."""

    def __init__(self, text: np.ndarray):
        self.words = uint64_at_each_offset(text)
        sample = np.add.outer(np.arange(0, len(text), PERIOD), COVER).ravel()
        ties = _sort_by_first_period(self.words, sample[sample < len(text)])
        self._ranks = ties.rank
        # Prefix doubling: a sampled position plus a multiple of the period is also sampled.
        stride = len(COVER)
        while len(ties.items):
            next_ranks = self._rank_of(ties.items + stride)
            ties.split(next_ranks - next_ranks.min())
            stride *= 2

    def _rank_of(self, sample_indices: np.ndarray) -> np.ndarray:
        """Look up ranks, negative and decreasing past the end so shorter suffixes sort first."""
        in_bounds = sample_indices < len(self._ranks)
        return np.where(
            in_bounds, self._ranks.take(sample_indices, mode="clip"), -sample_indices
        )

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        periods, remainders = np.divmod(positions, PERIOD)
        return self._rank_of(periods * len(COVER) + _PLACE_IN_COVER[remainders])

    def argsort(self, positions: np.ndarray) -> np.ndarray:
        """Return the indices that lexicographically sort the suffixes at distinct ``positions``."""
        ties = _sort_by_first_period(self.words, positions)
        while len(ties.items):
            suffix = positions[ties.items]
            pivot = positions[ties.pivots()]
            shift = _SHIFT[suffix % PERIOD, pivot % PERIOD]
            ties.split(
                np.sign(self._rank_at(suffix + shift) - self._rank_at(pivot + shift))
                + 1
            )
        return ties.order
