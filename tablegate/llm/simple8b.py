"""Simple-8b encoding (Anh and Moffat 2010), which packs small integers into 64-bit words.

The top four bits of a word select the layout of its 60-bit payload. Large values would reduce
packing density, so they are replaced by an escape code and stored separately. Every block starts
on a word boundary, so all blocks can be encoded at once and each can be decoded independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tablegate.llm.arrays import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

BLOCK_SIZE = 960
ESCAPE = (1 << 15) - 1

_PAYLOAD_BITS = 60
_BLOCK_END = 255
_WIDTHS = np.array([value.bit_length() for value in range(ESCAPE + 1)], np.uint8)


class PackedBlocks(NamedTuple):
    """Block ``i`` begins at ``words[word_offsets[i]]`` and ``escaped[escape_offsets[i]]``."""

    words: np.ndarray
    word_offsets: np.ndarray
    escaped: np.ndarray
    escape_offsets: np.ndarray


def pack(values: np.ndarray) -> PackedBlocks:
    """Encode unsigned 32-bit integers."""
    escapes = np.flatnonzero(values >= ESCAPE)
    codes = np.minimum(values, ESCAPE).astype(np.uint16)
    bounds = np.append(np.arange(0, len(codes), BLOCK_SIZE), len(codes))
    selectors = _choose_selectors(_WIDTHS[codes], bounds)
    offsets = lengths_to_offsets(COUNTS[selectors])
    words = selectors.astype(np.uint64) << np.uint64(_PAYLOAD_BITS)
    for indices, count, bits in _group_by_selector(selectors):
        starts, payload = offsets[indices], words[indices]
        for slot in range(count):
            payload |= codes[slot:][starts].astype(np.uint64) << np.uint64(slot * bits)
        words[indices] = payload
    return PackedBlocks(
        words,
        offsets.searchsorted(bounds),
        values[escapes],
        escapes.searchsorted(bounds),
    )


def unpack(
    packed: PackedBlocks, first_block: int = 0, end_block: int = -1
) -> np.ndarray:
    """Decode the blocks in ``[first_block, end_block)``, or all blocks by default."""
    block_range = [first_block, end_block]
    words = packed.words[slice(*packed.word_offsets[block_range])]
    selectors = (words >> np.uint64(_PAYLOAD_BITS)).astype(np.uint8)
    offsets = lengths_to_offsets(COUNTS[selectors])
    values = np.zeros(offsets[-1], np.uint32)
    for indices, count, bits in _group_by_selector(selectors):
        starts, payload = offsets[indices], words[indices]
        for slot in range(count):
            values[slot:][starts] = (payload >> np.uint64(slot * bits)) & np.uint64(
                (1 << bits) - 1
            )
    values[values == ESCAPE] = packed.escaped[
        slice(*packed.escape_offsets[block_range])
    ]
    return values


def _choose_selectors(widths: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Choose for each word the selector that packs the most values without crossing a block boundary."""
    max_widths = np.insert(widths, bounds[1:], _BLOCK_END)
    window = 1
    fit_counts = np.zeros(len(max_widths), np.uint8)
    for count, bits in zip(COUNTS[::-1], BITS[::-1], strict=True):
        if count > window:
            max_widths = np.maximum(
                max_widths[: window - count], max_widths[count - window :]
            )
            window = count
        fit_counts[: len(max_widths)] += max_widths <= bits
    # If a selector fits, so do all later ones, so the number that fit identifies the best.
    best = len(BITS) - fit_counts
    strides = np.append(COUNTS, 0)
    is_word_start = np.zeros(len(best), bool)
    positions = bounds[:-1] + np.arange(len(bounds) - 1)
    while (steps := strides[best[positions]]).any():
        is_word_start[positions] = steps > 0
        positions += steps
    return best[is_word_start]


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return (word indices, value count, bit width) for each used selector that has a payload."""
    used = np.flatnonzero(np.bincount(selectors))
    return [
        (np.flatnonzero(selectors == s), COUNTS[s], BITS[s])
        for s in used.tolist()
        if BITS[s]
    ]
