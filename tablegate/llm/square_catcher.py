"""Online detection of squares (tandem repeats) using dyadic blocks, based on Kosolobov 2015.

Each completed aligned block of 1, 2, 4, ... words gets a detector, called a catcher. The catcher
for a block of size B covers periods in [2B, 4B): for each word appended at such a distance from
the block's end, it compares the fingerprint of the last B words with that of the block. A square
is detected once consecutive blocks spanning a full period have all matched at that period. It is
then extended by direct word comparison, absorbing later squares, until a word breaks the period.

A square that is not aligned with the blocks may be missed, but a cube never is. Every maximal
repetition of at least three periods is therefore reported exactly once, with its smallest period.
The cost is O(log n) per word, and processing is vectorized over words appended together.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tablegate.llm.arrays import chained, mix64, run_offsets


class Repetitions(NamedTuple):
    """Half-open spans ``[starts, ends)`` in which words ``periods`` apart are equal."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray

    @classmethod
    def joined(cls, *parts: Repetitions) -> Repetitions:
        return cls(*np.concatenate([np.zeros((3, 0), np.int64), *parts], axis=1))

    def where(self, mask: np.ndarray) -> Repetitions:
        return Repetitions(*(column[mask] for column in self))

    def contain(self, others: Repetitions) -> np.ndarray:
        """Return a mask of the spans in ``others`` that are contained in one of these spans."""
        order = np.argsort(self.starts)
        max_ends = np.maximum.accumulate(np.append(0, self.ends[order]))
        return (
            max_ends[np.searchsorted(self.starts[order], others.starts, "right")]
            >= others.ends
        )


class SquareCatcher:
    """Detects repetitions in a stream of integer words, appended in batches of any size.

    Periods above ``longest_period`` may go undetected, as the largest catchers are not created.
    """

    def __init__(self, longest_period: float = np.inf) -> None:
        self._longest_period = longest_period
        self._words = np.zeros(0, np.int64)
        self._length = 0
        self._levels = [_Level(1, ages=[1]), _Level(1)]

    @property
    def growing(self) -> Repetitions:
        """The repetitions that include the last word and may still be extended."""
        return Repetitions.joined(*(level.growing for level in self._levels))

    def append(self, words: np.ndarray) -> Repetitions:
        """Append words and return the repetitions that they terminate."""
        offset = self._length
        self._remember(words)
        while 2 * (size := self._levels[-1].size) <= min(
            self._length, self._longest_period / 2
        ):
            self._levels.append(_Level(2 * size))

        history = self._words[: self._length]
        suffix_hashes = {1: mix64(history[offset:].view(np.uint64))}
        tracked = Repetitions.joined()
        for level in self._levels:
            squares, suffix_hashes[2 * level.size] = level.catch(
                suffix_hashes[level.size], offset
            )
            # A square contained in a repetition with a smaller period is redundant.
            new_repetitions = _extend_left(
                history, squares.where(~tracked.contain(squares))
            )
            extended = _extend_right(
                history, Repetitions.joined(level.growing, new_repetitions)
            )
            level.growing = extended.where(extended.ends == self._length)
            tracked = Repetitions.joined(tracked, extended)
        return tracked.where(tracked.ends < self._length)

    def _remember(self, words: np.ndarray) -> None:
        length = self._length + len(words)
        if length > len(self._words):
            self._words = np.resize(self._words, max(length, 2 * len(self._words)))
        self._words[self._length : length], self._length = words, length


class _Level:
    """The catchers for one block size and the repetitions they are tracking.

    A catcher is active while the number of blocks completed after its own is in ``ages``.
    """

    def __init__(self, size: int, ages: Sequence[int] = (2, 3)) -> None:
        self.size = size
        self.growing = Repetitions.joined()
        self._ages = ages
        self._recent_suffixes = np.zeros(4 * size, np.uint64)
        # Indexed by period: the last matched block and the number of consecutive matches.
        self._last_blocks = np.zeros(4 * size, np.int64)
        self._streaks = np.zeros(4 * size, np.int64)

    def catch(
        self, suffix_hashes: np.ndarray, offset: int
    ) -> tuple[Repetitions, np.ndarray]:
        """Return the newly detected squares and the fingerprints of suffixes twice as long.

        ``suffix_hashes`` holds the fingerprint of the ``size`` words ending at each appended word.
        """
        size = self.size
        hashes = np.concatenate([self._recent_suffixes, suffix_hashes])
        lengths = np.arange(offset + 1, offset + len(suffix_hashes) + 1)
        latest_block = (lengths & -size) + (4 * size - offset - 1)
        blocks, periods = [], []
        for age in self._ages:
            match_ends = lengths[hashes[latest_block - age * size] == suffix_hashes]
            match_ends = match_ends[match_ends // size > age]
            blocks.append(match_ends // size - age)
            periods.append(match_ends % size + age * size)
        self._recent_suffixes = hashes[-4 * size :].copy()
        next_level_hashes = mix64(chained(hashes[3 * size : -size], suffix_hashes))
        return (
            self._completed_squares(np.concatenate(blocks), np.concatenate(periods)),
            next_level_hashes,
        )

    def _completed_squares(
        self, blocks: np.ndarray, periods: np.ndarray
    ) -> Repetitions:
        """Count consecutive matching blocks (1-based) per period and return the completed squares."""
        order = np.argsort(periods, kind="stable")
        blocks, periods = blocks[order], periods[order]
        runs = run_offsets(periods, blocks - np.arange(len(blocks)))
        first_blocks = blocks[runs[:-1]]
        first_periods = periods[runs[:-1]]
        continues_streak = self._last_blocks[first_periods] == first_blocks - 1
        streak_offsets = (
            first_blocks - 1 - self._streaks[first_periods] * continues_streak
        )
        streaks = blocks - np.repeat(streak_offsets, np.diff(runs))

        last = run_offsets(periods)[1:] - 1
        self._last_blocks[periods[last]], self._streaks[periods[last]] = (
            blocks[last],
            streaks[last],
        )
        starts = (blocks - streaks) * self.size
        covers_period = streaks == (periods + self.size - 1) // self.size
        return Repetitions(starts, starts + 2 * periods, periods).where(covers_period)


def _extend_left(words: np.ndarray, squares: Repetitions) -> Repetitions:
    """Extend each square to the left and drop its second half, so far matched only by fingerprint."""
    midpoints = squares.starts + squares.periods
    lengths = _match_lengths(words, midpoints - 1, squares.periods, -1)
    return Repetitions(squares.starts - lengths, midpoints, squares.periods)


def _extend_right(words: np.ndarray, spans: Repetitions) -> Repetitions:
    return spans._replace(
        ends=spans.ends + _match_lengths(words, spans.ends, spans.periods, 1)
    )


def _match_lengths(
    words: np.ndarray, positions: np.ndarray, periods: np.ndarray, step: int
) -> np.ndarray:
    """Count consecutive words equal to those one period earlier, moving by ``step`` from each position."""
    lengths = np.zeros(len(positions), np.int64)
    active = np.arange(len(positions))
    width = 2
    while len(active):
        indices = positions[active, None] + step * (
            lengths[active, None] + np.arange(width)
        )
        lagged_indices = indices - periods[active, None]
        matches = words.take(indices, mode="clip") == words.take(
            lagged_indices, mode="clip"
        )
        matches &= (lagged_indices >= 0) & (indices < len(words))
        all_match = matches.all(axis=1)
        lengths[active] += np.where(all_match, width, matches.argmin(axis=1))
        active, width = active[all_match], 2 * width
    return lengths
