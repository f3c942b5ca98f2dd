"""A batch of texts stored in one contiguous UTF-8 buffer for vectorized processing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tablegate.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    span_array,
)

WHITE_SPACE = b" \t\n\v\f\r"


def byte_class(members: bytes, negated: bool = False) -> bytes:
    """Build a 256-entry byte membership lookup table for ``Texts.flags``."""
    return bytes((value in members) != negated for value in range(256))


NOT_SPACE = byte_class(WHITE_SPACE, negated=True)

# ASCII letters and digits, plus all non-ASCII bytes.
ALPHANUMERIC = bytes(value > 127 or chr(value).isalnum() for value in range(256))


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is ``raw[offsets[i]:offsets[i + 1]]``."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build a batch from an Arrow string or binary array. Nulls become empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(
            bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.raw[start:end] for start, end in pairwise(self.offsets.tolist()))

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def column(self) -> pa.Array:
        return binary_array(self.raw, self.offsets)

    def lowered(self) -> Texts:
        """Lowercase ASCII letters, preserving byte offsets."""
        return Texts(self.raw.lower(), self.offsets)

    def flags(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.raw.translate(lookup_table), bool)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def cut(self, positions: np.ndarray) -> tuple[Texts, np.ndarray]:
        """Split at sorted positions; return non-empty segments and per-text offsets into them."""
        bounds = np.insert(
            positions, np.searchsorted(positions, self.offsets), self.offsets
        )
        bounds = bounds[np.diff(bounds, prepend=-1) > 0]
        return Texts(self.raw, bounds), np.searchsorted(bounds, self.offsets)

    def lines(self) -> tuple[Texts, np.ndarray]:
        """Split after every line feed. See ``cut`` for the return value."""
        return self.cut(np.flatnonzero(self.data == ord("\n")) + 1)

    def words(self, lookup_table: bytes = NOT_SPACE) -> Spans:
        """Return the maximal runs of bytes that belong to a ``byte_class``."""
        return self.spans(self.flags(lookup_table))

    def spans(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        is_continuation = np.zeros(len(mask) + 1, bool)
        np.logical_and(mask[1:], mask[:-1], out=is_continuation[1:-1])
        is_continuation[self.offsets] = False
        starts = np.flatnonzero(mask & ~is_continuation[:-1])
        ends = np.flatnonzero(mask & ~is_continuation[1:]) + 1
        return Spans(self, mask, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Spans:
    """Non-overlapping byte ranges. The spans of text ``i`` are ``offsets[i]:offsets[i + 1]``."""

    texts: Texts
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.offsets)

    def contents(self) -> pa.Array:
        """Return the bytes of each span as an Arrow array."""
        return binary_array(
            self.texts.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        )

    def remainder(self) -> Texts:
        """Return the texts with the spans removed."""
        bytes_removed = lengths_to_offsets(self.ends - self.starts)[self.offsets]
        return Texts(
            self.texts.data[~self.inside].tobytes(), self.texts.offsets - bytes_removed
        )

    def column(self) -> pa.Array:
        """Return each text's spans as byte offsets relative to the start of that text."""
        text_starts = self.texts.offsets[offsets_to_row_indices(self.offsets)]
        return span_array(
            self.starts - text_starts, self.ends - text_starts, self.offsets
        )
