"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

A key whose count quantises to level q on a logarithmic scale is inserted q times, once per level.
A lookup probes the levels in order until one is absent. The level is never underestimated, and the
probability of overestimating it by n decays geometrically in n. All bits of an entry are stored in
one 64-bit word, so each probe needs a single memory access.
"""

from typing import NamedTuple

import numpy as np

from ticketlake.llm.arrays import GOLDEN_RATIO_64, mix64

# Gives a false positive rate of about 1%.
_BITS_PER_ENTRY = 12
_NUM_HASHES = 5


class QuantisationScale(NamedTuple):
    """Logarithmic count buckets, where level q >= 1 starts at ``least * base ** (q - 1)``."""

    least: int
    base: float

    def floors(self) -> np.ndarray:
        """Return the minimum count of each level, starting with 0 for level 0."""
        lower_bounds = [0, self.least]
        while lower_bounds[-1] < 2**60 / self.base:
            lower_bounds.append(
                max(lower_bounds[-1] + 1, round(lower_bounds[-1] * self.base))
            )
        return np.array(lower_bounds)


def build_filter(
    keys: np.ndarray, counts: np.ndarray, scale: QuantisationScale
) -> np.ndarray:
    """Build a filter as an array of 64-bit words, sized for a constant false positive rate."""
    levels = np.searchsorted(scale.floors(), counts, "right") - 1
    words = np.zeros(levels.sum() * _BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        word_idx, mask = _word_index_and_mask(keys, level, len(words))
        np.bitwise_or.at(words, word_idx, mask)
    return words


def read(
    words: np.ndarray,
    offsets: np.ndarray,
    num_words: np.ndarray,
    keys: np.ndarray,
    scale: QuantisationScale,
) -> np.ndarray:
    """Look up each key's count, rounded down to the lower bound of its level.

    ``offsets`` and ``num_words`` locate each key's filter within ``words``.
    """
    counts = np.zeros(len(keys), np.int64)
    present = np.arange(len(keys))
    for level, lower_bound in enumerate(scale.floors()[1:], 1):
        word_idx, mask = _word_index_and_mask(keys[present], level, num_words[present])
        present = present[words[offsets[present] + word_idx] & mask == mask]
        if not present.size:
            break
        counts[present] = lower_bound
    return counts


def _word_index_and_mask(
    keys: np.ndarray, level: int, num_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys.astype(np.uint64) * GOLDEN_RATIO_64 + np.uint64(level))
    mask = np.zeros(len(keys), np.uint64)
    for hash_idx in range(_NUM_HASHES):
        mask |= 1 << (hashes >> 6 * hash_idx & 63)
    return (hashes >> 33).view(np.int64) * num_words >> 31, mask
