"""Vectorized construction of suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan 2009)
and of permuted longest common prefix arrays (PLCP; Kärkkäinen, Manzini and Puglisi 2009).
"""

from __future__ import annotations

import numpy as np

from tablegate.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

_PENDING = -1
_MIN_LOOKAHEAD = 256


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array in lexicographic order."""
    text = np.zeros(len(data) + 1, np.uint16)
    text[:-1] = data
    text[:-1] += 1
    return _sort_suffixes(text)[1:]


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, the LCP length of each suffix and its predecessor in ``suffix_array``.

    If both suffixes are preceded by the same byte, the value is one less than at the previous
    position. Only the remaining (irreducible) positions are compared directly.
    """
    size = len(data)
    previous = np.full(size, size)
    previous[suffix_array[1:]] = suffix_array[:-1]
    preceding_bytes = np.concatenate([[-1], data[:-1], [-2]]).astype(np.int16)
    irreducible = np.flatnonzero(preceding_bytes[:size] != preceding_bytes[previous])
    ends = np.zeros(size, np.int64)
    ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a text that ends with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffix_types(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_starts = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)
    initial_order = buckets.induce(
        lms_starts[np.argsort(text[lms_starts], kind="stable")]
    )
    lms_order = (np.cumsum(is_lms) - 1)[initial_order[is_lms[initial_order]]]
    names = _name_lms_substrings(text, lms_starts, lms_order)
    if int(names.max()) + 1 < len(lms_starts):
        lms_order = _sort_suffixes(names)
    return buckets.induce(lms_starts[lms_order])


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. The symbol after a run of equal symbols determines its type."""
    last = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[last] < text[last + 1], np.diff(last, prepend=-1)), True
    )


def _name_lms_substrings(
    text: np.ndarray, starts: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Name each leftmost S-type (LMS) substring by its dense rank."""
    lengths = (np.diff(starts, append=starts[-1]) + 1)[lms_order]
    starts = starts[lms_order]
    same_len = np.flatnonzero(lengths[1:] == lengths[:-1])
    sizes = lengths[same_len]
    differs = (
        text[concat_ranges(starts[same_len], sizes)]
        != text[concat_ranges(starts[same_len + 1], sizes)]
    )
    is_new = np.ones(len(lms_order), bool)
    is_new[same_len + 1] = row_sums(differs, lengths_to_offsets(sizes)) > 0
    ranks = np.cumsum(is_new) - 1
    names = np.empty(len(lms_order), np.min_scalar_type(ranks[-1]))
    names[lms_order] = ranks
    return names


class _Buckets:
    """Suffix array slots bucketed by first symbol, with L-type suffixes before S-type in each bucket."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray) -> None:
        counts = np.bincount(
            2 * text.astype(np.int64) + is_s_type, minlength=2 * int(text.max()) + 2
        )
        self._text = text
        self._offsets = lengths_to_offsets(counts)[::2]
        self._for_smaller = np.repeat(np.arange(len(counts)) % 2 == 1, counts)
        # The symbol before each suffix if it starts an S-type (respectively L-type) suffix, else 0.
        self._after_smaller = np.roll(text * is_s_type, 1)
        self._after_larger = np.roll(text * ~is_s_type, 1)

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Place the LMS seeds, then induce L-type suffixes left to right and S-type right to left."""
        heads = self._offsets[:-1]
        tails = self._offsets[1:]
        symbols = self._text[seeds]
        slots = np.where(self._for_smaller, 0, _PENDING)
        cumulative_counts = np.cumsum(np.bincount(symbols))
        slots[tails[symbols] - cumulative_counts[symbols] + np.arange(len(seeds))] = (
            seeds
        )
        _scan(slots, heads.copy(), self._after_larger)
        reversed_slots = np.where(self._for_smaller, _PENDING, slots)[::-1].copy()
        reversed_slots[-1] = slots[0]
        _scan(reversed_slots, len(slots) - tails, self._after_smaller)
        return reversed_slots[::-1]


def _scan(slots: np.ndarray, heads: np.ndarray, preceding_symbols: np.ndarray) -> None:
    """Run one induction pass: for each suffix ``i``, insert suffix ``i - 1`` at its bucket's head.

    Slots before the next pending one are final, so they are processed in one vectorized step.
    """
    start = 0
    lookahead = _MIN_LOOKAHEAD
    indices = np.arange(len(slots))
    while start < len(slots):
        block = slots[start : start + lookahead]
        if block[gap := block.argmin()] == _PENDING:
            block = block[:gap]
        symbols = preceding_symbols[block]
        selected = symbols.nonzero()[0]
        selected = selected[symbols[selected].argsort(kind="stable")]
        symbols = symbols[selected]
        positions = (
            heads[symbols] + indices[: len(selected)] - symbols.searchsorted(symbols)
        )
        slots[positions] = block[selected] - 1
        np.add.at(heads, symbols, 1)
        start += len(block)
        lookahead = 4 * len(block) + _MIN_LOOKAHEAD


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, comparing eight bytes at a time."""
    words = sliding_uint64(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(max_lengths > 0)
    offset = 0
    while len(active):
        difference = words[left[active] + offset] ^ words[right[active] + offset]
        lengths[active] += (
            np.bitwise_count(~difference & (difference - np.uint64(1))) // 8
        )
        offset += 8
        active = active[(difference == 0) & (max_lengths[active] > offset)]
    return np.minimum(lengths, max_lengths)
