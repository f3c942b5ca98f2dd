"""Bloom filters over benchmark word windows, used to prefilter passages before matching.

A window is ``window`` consecutive words of an item, or all words of a shorter item. Each benchmark
partition has its own filter, so a passage is routed only to the partitions it might match.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from typing import NamedTuple

import numpy as np

from tablegate.llm.arrays import chained, span_mask, mix64, offsets_to_row_indices
from tablegate.llm.bloom import BITS_PER_KEY
from tablegate.llm.shingles import word_hashes
from tablegate.llm.texts import Spans

MAX_PARTS = 32

# The combined filters are capped at 64 MB. Past that, more windows only add false positives.
_FEWEST_BITS, _MOST_BITS = 1 << 10, 1 << 24
_NUM_PROBES = 8


class PartFilter(NamedTuple):
    """One partition's Bloom filter: the window ``sizes`` of its items and the packed ``bits``."""

    sizes: list[int]
    bits: bytes

    @classmethod
    def of(cls, words: Spans, window: int, expected_windows: int) -> PartFilter:
        """Build a filter. Filters with the same ``expected_windows`` can be probed together."""
        target_bits = 1 << (expected_windows * BITS_PER_KEY).bit_length()
        bits = np.zeros(min(max(target_bits, _FEWEST_BITS), _MOST_BITS), bool)
        window_size_by_word = np.minimum(words.counts(), window)[
            offsets_to_row_indices(words.offsets)
        ]
        sizes = np.unique(window_size_by_word).tolist()
        for size, start_indices, hashes in _iter_window_hashes(words, sizes):
            window_hashes = hashes[window_size_by_word[start_indices] == size]
            for probe in range(_NUM_PROBES):
                bits[_bit_positions(window_hashes, probe, len(bits))] = True
        return cls(sizes, np.packbits(bits).tobytes())


class WindowFilter:
    """Bit-sliced Bloom filters for up to ``MAX_PARTS`` partitions, keyed by partition id.

    Each integer stores the same bit of every filter, so one probe checks all partitions at once.
    """

    def __init__(self, filters: Mapping[int, PartFilter]) -> None:
        num_bytes = max(
            (len(part_filter.bits) for part_filter in filters.values()), default=0
        )
        self._flags = {
            part: np.uint32(1 << bit_index) for bit_index, part in enumerate(filters)
        }
        self._sizes = {
            size for part_filter in filters.values() for size in part_filter.sizes
        }
        self._slices = np.zeros(8 * num_bytes, np.uint32)
        for part, flag in self._flags.items():
            self._slices |= (
                np.unpackbits(np.frombuffer(filters[part].bits, np.uint8)) * flag
            )

    def passages(self, words: Spans) -> Iterator[tuple[int, Spans]]:
        """Yield word-aligned candidate spans per partition, covering all matches of its windows."""
        starts = [words.starts[:0]]
        ends = [words.ends[:0]]
        part_flags = [self._slices[:0]]
        for size, start_indices, hashes in _iter_window_hashes(words, self._sizes):
            candidates, flags = self._probe(hashes)
            starts.append(words.starts[start_indices[candidates]])
            ends.append(words.ends[start_indices[candidates] + size - 1])
            part_flags.append(flags)
        starts, ends, part_flags = map(np.concatenate, (starts, ends, part_flags))
        for part, flag in self._flags.items():
            if len(hits := np.flatnonzero(part_flags & flag)):
                yield part, words.texts.spans(
                    span_mask(len(words.inside), starts[hits], ends[hits])
                )

    def _probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of hashes that pass any filter, and their partition bitmasks."""
        candidates = np.arange(len(hashes))
        flags = ~np.zeros(len(hashes), np.uint32)
        for probe in range(_NUM_PROBES):
            flags &= self._slices[
                _bit_positions(hashes[candidates], probe, len(self._slices))
            ]
            candidates = candidates[flags > 0]
            flags = flags[flags > 0]
        return candidates, flags


def _bit_positions(hashes: np.ndarray, probe: int, num_bits: int) -> np.ndarray:
    return ((hashes >> 32) + probe * (hashes | 1)).view(np.int64) & (num_bits - 1)


def _iter_window_hashes(
    words: Spans, sizes: Collection[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size with the starting word indices and hashes of all windows within a text."""
    unigram_hashes = hashes = word_hashes(words)
    words_remaining = words.offsets[
        offsets_to_row_indices(words.offsets) + 1
    ] - np.arange(len(words))
    for size in range(1, max(sizes, default=0) + 1):
        if size in sizes:
            start_indices = np.flatnonzero(words_remaining >= size)
            yield size, start_indices, mix64(hashes[start_indices])
        hashes = chained(hashes[:-1], unigram_hashes[size:])
