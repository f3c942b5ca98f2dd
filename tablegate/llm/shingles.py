"""Convert texts to sets of hashed word n-grams (shingles) and compute their MinHash sketches."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from tablegate.llm.arrays import (
    GOLDEN_RATIO_64,
    chained,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_starts,
)
from tablegate.llm.texts import Spans, Texts

SKETCH_SIZE = 64

_PERMUTATIONS = (mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)) | 1).astype(
    np.uint32
)


def shingle_sets(texts: Texts, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's word n-grams, and the per-text offsets.

    A text with fewer than ``ngram_size`` words, even none, yields one shingle, so no set is empty.
    """
    words = texts.lowered().words()
    padded_lengths = np.maximum(words.counts(), ngram_size)
    padded_offsets = lengths_to_offsets(padded_lengths)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts())] = word_hashes(words)
    hashes = padded + GOLDEN_RATIO_64
    for step in range(1, ngram_size):
        hashes = chained(hashes[:-1], padded[step:])
    counts = padded_lengths - ngram_size + 1
    hashes = mix64(hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_mask = run_starts(hashes, offsets_to_row_indices(offsets))
    return hashes[distinct_mask], lengths_to_offsets(row_sums(distinct_mask, offsets))


def minhash_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute MinHash sketches, one row per set.

    Two rows match in a column with probability equal to the sets' Jaccard similarity.
    """
    hashes32 = hashes.astype(np.uint32)
    min_hashes = [
        np.minimum.reduceat(hashes32 * factor, offsets[:-1]) for factor in _PERMUTATIONS
    ]
    return np.stack(min_hashes, axis=1)


def word_hashes(words: Spans) -> np.ndarray:
    """Hash each word by summing position-dependent hashes of its 8-byte blocks."""
    sizes = words.ends - words.starts
    offsets = lengths_to_offsets((sizes + 7) // 8)
    word_indices = offsets_to_row_indices(offsets)
    byte_offsets = 8 * (np.arange(offsets[-1]) - offsets[word_indices])
    remaining = (sizes[word_indices] - byte_offsets).astype(np.uint64)
    blocks = sliding_uint64(words.texts.data)[
        words.starts[word_indices] + byte_offsets
    ] << 8 * (8 - np.minimum(remaining, 8))
    return np.add.reduceat(mix64(chained(remaining, blocks)), offsets[:-1])
