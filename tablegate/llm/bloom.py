"""A blocked Bloom filter: all bits of a key lie in one 64-bit word, so a probe is one lookup."""

from __future__ import annotations

import numpy as np

BITS_PER_KEY = 16
_NUM_PROBES = 5

# At this fill ratio, the false positive rate is about 1%.
_MAX_FILL_RATIO = 0.35


class BloomFilter:
    """A set of well-mixed uint64 hashes with possible false positives but no false negatives."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words

    @classmethod
    def for_keys(cls, num_keys: int) -> BloomFilter:
        """Create an empty filter sized for ``num_keys`` keys, with a power-of-two word count."""
        return cls(
            np.zeros(1 << (num_keys * BITS_PER_KEY // 64).bit_length(), np.uint64)
        )

    def add(self, hashes: np.ndarray) -> None:
        np.bitwise_or.at(
            self.words, word_indices(hashes, len(self.words)), bit_masks(hashes)
        )

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        return (
            bit_masks(hashes) & ~self.words[word_indices(hashes, len(self.words))] == 0
        )

    def folded(self) -> BloomFilter:
        """Return a filter with the same members, halved repeatedly while the fill ratio allows."""
        words = self.words
        while len(words) > 1:
            halved = np.bitwise_or(*np.split(words, 2))
            if np.bitwise_count(halved).mean() > 64 * _MAX_FILL_RATIO:
                break
            words = halved
        return BloomFilter(words)


def word_indices(hashes: np.ndarray, words: np.ndarray | int) -> np.ndarray:
    """Return the index of the filter word that each hash maps to."""
    return (hashes >> 32).astype(np.int64) & (words - 1)


def bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Return the mask of bits that each hash sets in its word."""
    masks = np.zeros(len(hashes), np.uint64)
    for probe in range(_NUM_PROBES):
        masks |= np.uint64(1) << ((hashes >> 6 * probe) & 63)
    return masks
