"""Plan sequence packing from a histogram of piece lengths (based on Krell et al. 2021).

The planner enumerates all combinations of a few lengths that fill the window exactly, then uses
non-negative least squares to find the repeat counts that best match the histogram. The counts are
rounded and any remaining pieces are packed greedily. Time and memory depend only on the window
size, not on the size of the corpus.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

from tablegate.errors import ConfigurationError
from tablegate.llm.arrays import concat_ranges

MAX_COMBINATIONS = 6_000_000

_WORKING_SETS = 40
_STEPS_PER_WORKING_SET = 100


class Pattern(NamedTuple):
    """A packing pattern: ``pieces`` as (length, count) pairs, repeated ``sequences`` times."""

    pieces: tuple[tuple[int, int], ...]
    sequences: int

    @property
    def tokens(self) -> int:
        return sum(length * count for length, count in self.pieces)


def plan_patterns(
    histogram: np.ndarray, depth: int
) -> tuple[list[Pattern], list[Pattern]]:
    """Return the solver and greedy patterns, which together cover every piece exactly once.

    ``histogram`` holds the piece count for each length from 0 to the window size. The count for
    length 0 must be zero.
    """
    window = len(histogram) - 1
    fills = enumerate_exact_fills(np.flatnonzero(histogram), window, depth)
    solved, remaining = _round_repeats(
        fills, solve_repeats(fills, histogram), histogram
    )
    return solved, _pack_best_fit(remaining, window)


def validate_depth(window: int, depth: int) -> None:
    """Raise if ``window`` or ``depth`` is below 1 or they give too many combinations to list."""
    if min(window, depth) < 1:
        raise ConfigurationError("the window and the depth are at least 1")
    if (
        math.comb(window + depth - 1, depth - 1) // math.factorial(depth)
        > MAX_COMBINATIONS
    ):
        raise ConfigurationError(
            f"a window of {window} needs a depth of less than {depth}"
        )


def enumerate_exact_fills(lengths: np.ndarray, window: int, depth: int) -> np.ndarray:
    """Return one row per combination of at most ``depth`` lengths that sums to ``window``.

    ``lengths`` must be ascending. Each row is also ascending, and is left-padded with zeros.
    """
    options = np.append(0, lengths).astype(np.int32)
    prefixes = np.zeros((1, 0), np.int32)
    last_indices = np.zeros(1, np.int64)
    capacity = np.int32([window])
    for slots_left in range(depth, 1, -1):
        n_choices = np.maximum(
            np.searchsorted(options, capacity // slots_left, "right") - last_indices, 0
        )
        last_indices = concat_ranges(last_indices, n_choices)
        prefixes = np.column_stack(
            [np.repeat(prefixes, n_choices, axis=0), options[last_indices]]
        )
        capacity = np.repeat(capacity, n_choices) - options[last_indices]
    return np.column_stack([prefixes, capacity])[np.isin(capacity, lengths)]


def solve_repeats(fills: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Find repeat counts x >= 0 that minimize |Ax - histogram|, where each column of A is a fill.

    Only a working set of fills is optimized at a time. Fills whose count reaches 0 are removed, and
    new ones are sampled from those whose gradient indicates an improvement. The solution is sparse,
    so rounding introduces little error.
    """
    repeats = np.zeros(len(fills))
    rng = np.random.default_rng(0)
    sample_size = max(np.count_nonzero(histogram) // 4, 8)
    for _ in range(_WORKING_SETS):
        used = np.flatnonzero(repeats)
        gains = _compute_residual(fills[used], repeats[used], histogram)[fills].sum(
            axis=1
        )
        candidates = np.flatnonzero(gains > 1e-6)
        if not len(candidates):
            break
        sampling_keys = rng.exponential(size=len(candidates)) / gains[candidates] ** 4
        sampled = candidates[
            np.argpartition(sampling_keys, min(sample_size, len(sampling_keys) - 1))[
                :sample_size
            ]
        ]
        working_set = np.union1d(used, sampled)
        repeats[working_set] = _run_projected_gradient(
            fills[working_set], repeats[working_set], histogram
        )
    return repeats


def _compute_residual(
    fills: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Return the unassigned piece count per length. Negative values indicate surplus slots."""
    allocated = np.bincount(
        fills.ravel(), np.repeat(repeats, fills.shape[1]), len(histogram)
    )
    allocated[0] = 0
    return np.subtract(histogram, allocated, dtype=float)


def _run_projected_gradient(
    fills: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Run accelerated projected gradient descent, with smaller steps for fills that overlap more."""
    length_counts = np.bincount(fills.ravel(), minlength=len(histogram))
    length_counts[0] = 0
    step_sizes = 1 / length_counts[fills].sum(axis=1)
    lookahead = repeats
    for step in range(_STEPS_PER_WORKING_SET):
        gradient = _compute_residual(fills, lookahead, histogram)[fills.T].sum(axis=0)
        previous = repeats
        repeats = np.maximum(lookahead + step_sizes * gradient, 0)
        lookahead = repeats + step / (step + 3) * (repeats - previous)
    return repeats


def _round_repeats(
    fills: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[Pattern], list[int]]:
    """Round the repeat counts and return the patterns and a histogram of the remaining pieces.

    Counts are processed largest first and capped by the number of pieces still available.
    """
    patterns, remaining = [], histogram.tolist()
    selected = np.flatnonzero(repeats >= 0.5)
    for fill_index in selected[np.argsort(-repeats[selected], kind="stable")]:
        pieces = tuple(Counter(filter(None, fills[fill_index, ::-1].tolist())).items())
        n_sequences = min(
            int(repeats[fill_index] + 0.5),
            *(remaining[length] // n for length, n in pieces),
        )
        for length, count in pieces:
            remaining[length] -= count * n_sequences
        patterns += [Pattern(pieces, n_sequences)] * (n_sequences > 0)
    return patterns, remaining


def _pack_best_fit(histogram: list[int], window: int) -> list[Pattern]:
    """Pack by best-fit decreasing: longest piece first, into the fullest sequence that fits it.

    Identical sequences are filled in bulk, so the cost does not depend on the number of pieces.
    """
    by_capacity: list[tuple[int, Pattern]] = []
    for length in range(window, 0, -1):
        remaining = histogram[length]
        while remaining:
            index = bisect_left(by_capacity, (length,))
            capacity, best_fit = (
                by_capacity.pop(index) if index < len(by_capacity) else (window, None)
            )
            count = min(capacity // length, remaining)
            n_sequences = (
                min(remaining // count, best_fit.sequences)
                if best_fit
                else remaining // count
            )
            pieces = (
                (*best_fit.pieces, (length, count)) if best_fit else ((length, count),)
            )
            insort(
                by_capacity, (capacity - length * count, Pattern(pieces, n_sequences))
            )
            if best_fit and best_fit.sequences > n_sequences:
                insort(
                    by_capacity,
                    (
                        capacity,
                        Pattern(best_fit.pieces, best_fit.sequences - n_sequences),
                    ),
                )
            remaining -= count * n_sequences
    return [pattern for _, pattern in by_capacity]
