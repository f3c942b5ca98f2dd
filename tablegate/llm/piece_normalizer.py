"""SentencePiece text normalisation with byte-level alignment to the source text."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tablegate.llm.arrays import span_mask, lengths_to_offsets, concat_ranges
from tablegate.llm.piece_model import NormalizerRules
from tablegate.llm.texts import Texts

WORD_MARK = "▁".encode()

_MAX_CHAR_BYTES = 4
_KEEP = -1


@dataclass(frozen=True)
class AlignedTexts:
    """Rewritten texts, with each byte and each text end mapped to an offset in the source chunk."""

    texts: Texts
    sources: np.ndarray
    stops: np.ndarray

    @classmethod
    def unchanged(cls, texts: Texts) -> AlignedTexts:
        """Build the initial alignment, mapping each byte to the start of its UTF-8 character."""
        sources = np.arange(len(texts.raw), dtype=np.int32)
        continuation_indices = np.flatnonzero(texts.data & 0xC0 == 0x80)
        for _ in range(_MAX_CHAR_BYTES - 1):
            sources[continuation_indices] = sources[continuation_indices - 1]
        return cls(texts, sources, texts.offsets[1:])

    def rewritten(self, raw: bytes, counts: np.ndarray) -> AlignedTexts:
        """Return the aligned texts after byte ``i`` is replaced by ``counts[i]`` bytes of ``raw``."""
        texts = Texts(raw, lengths_to_offsets(counts)[self.texts.offsets])
        return AlignedTexts(texts, np.repeat(self.sources, counts), self.stops)


class CharacterMap:
    """A precompiled double-array trie that maps source strings to their replacements."""

    def __init__(self, compiled: bytes) -> None:
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_size // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._children = (units >> 10) << ((units & 0x200) >> 6)
        self._has_leaf = (units & 0x100) > 0
        self._values = units & 0x7FFFFFFF
        self._targets = np.frombuffer(compiled, np.uint8, offset=4 + trie_size)
        self._target_ends = np.flatnonzero(self._targets == 0)

    def longest_prefixes(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest match length (0 if none) and replacement offset at each position."""
        data = texts.data
        lengths, targets = np.zeros((2, len(data)), np.int32)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        depth = 0
        nodes = np.full(len(starts), self._children[0])
        while len(starts):
            byte = data[starts + depth]
            has_edge = self._labels[nodes ^ byte] == byte
            starts = starts[has_edge]
            units = (nodes ^ byte)[has_edge]
            depth = depth + 1
            nodes = units ^ self._children[units]
            is_match = self._has_leaf[units]
            lengths[starts[is_match]] = depth
            targets[starts[is_match]] = self._values[nodes[is_match]]
            is_active = ~is_boundary[starts + depth]
            starts = starts[is_active]
            nodes = nodes[is_active]
        return lengths, targets

    def spell(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated replacements at offsets ``targets``, and their byte lengths."""
        sizes = self._target_ends[np.searchsorted(self._target_ends, targets)] - targets
        return self._targets[concat_ranges(targets, sizes)], sizes


class Normalizer:
    def __init__(self, rules: NormalizerRules) -> None:
        self._rules = rules
        self._map = CharacterMap(rules.character_map) if rules.character_map else None
        longest_first = sorted(rules.protected_symbols, key=len, reverse=True)
        self._protected = b"|".join(map(re.escape, longest_first))

    def normalize(self, texts: Texts) -> AlignedTexts:
        aligned, is_space = self._mapped(texts)
        source_starts = texts.offsets[:-1]
        if self._rules.remove_extra_spaces:
            aligned = _remove_extra_spaces(aligned)
            non_spaces = np.flatnonzero(np.append(~is_space, 1))
            source_starts = non_spaces[np.searchsorted(non_spaces, source_starts)]
        return _add_word_marks(
            aligned, WORD_MARK * self._rules.add_dummy_prefix, source_starts
        )

    def _mapped(self, texts: Texts) -> tuple[AlignedTexts, np.ndarray]:
        """Apply the character map with leftmost-longest matching, preserving user-defined pieces.

        Also return a mask of the source bytes that normalise to a single space.
        """
        is_space = texts.data == ord(" ")
        if self._map is None:
            return AlignedTexts.unchanged(texts), is_space
        lengths, targets = self._map.longest_prefixes(texts)
        for start, end in pairwise(texts.offsets.tolist()) if self._protected else ():
            for symbol in re.compile(self._protected).finditer(texts.raw, start, end):
                lengths[symbol.start()], targets[symbol.start()] = len(symbol[0]), _KEEP
        starts = _select_leftmost_matches(lengths)
        starts = starts[targets[starts] != _KEEP]
        replacements, sizes = self._map.spell(targets[starts])
        counts = np.ones(len(texts.raw), np.int32)
        counts[concat_ranges(starts, lengths[starts])] = 0
        counts[starts] = sizes
        data = np.repeat(texts.data, counts)
        data[concat_ranges(lengths_to_offsets(counts)[starts], sizes)] = replacements
        space_starts = starts[sizes == 1][
            replacements[lengths_to_offsets(sizes)[:-1][sizes == 1]] == ord(" ")
        ]
        is_space[concat_ranges(space_starts, lengths[space_starts])] = True
        return AlignedTexts.unchanged(texts).rewritten(data.tobytes(), counts), is_space


def _select_leftmost_matches(lengths: np.ndarray) -> np.ndarray:
    """Greedily select non-overlapping matches from left to right and return their start offsets."""
    starts = np.flatnonzero(lengths)
    selected = []
    previous_end = 0
    for start, length in zip(starts.tolist(), lengths[starts].tolist(), strict=True):
        if start >= previous_end:
            selected.append(start)
            previous_end = start + length
    return np.array(selected, np.int64)


def _remove_extra_spaces(aligned: AlignedTexts) -> AlignedTexts:
    """Trim leading and trailing spaces from each text and collapse consecutive spaces."""
    texts = aligned.texts
    starts = texts.offsets[:-1]
    ends = texts.offsets[1:]
    trimmed_ends = starts + [len(text.decode().rstrip(" ▁").encode()) for text in texts]
    is_space = texts.data == ord(" ")
    follows_space = np.concatenate([[True], is_space])
    follows_space[starts] = True
    keep_mask = ~(
        is_space & follows_space[:-1] | span_mask(len(is_space), trimmed_ends, ends)
    )
    stops = np.where(
        trimmed_ends < ends, np.append(aligned.sources, 0)[trimmed_ends], aligned.stops
    )
    return AlignedTexts(texts, aligned.sources, stops).rewritten(
        texts.data[keep_mask].tobytes(), keep_mask
    )


def _add_word_marks(
    aligned: AlignedTexts, prefix: bytes, source_starts: np.ndarray
) -> AlignedTexts:
    """Replace spaces with ``WORD_MARK`` and prepend ``prefix`` to each non-empty text.

    The prefix bytes are aligned to the text's offset in ``source_starts``.
    """
    texts = aligned.texts
    non_empty_rows = np.flatnonzero(np.diff(texts.offsets))
    counts = (texts.data == ord(" ")) * np.uint8(len(WORD_MARK) - 1) + np.uint8(1)
    counts[texts.offsets[non_empty_rows]] += len(prefix)
    raw = b"".join(prefix + text.replace(b" ", WORD_MARK) for text in texts if text)
    marked = aligned.rewritten(raw, counts)
    for i in range(len(prefix)):
        marked.sources[marked.texts.offsets[non_empty_rows] + i] = source_starts[
            non_empty_rows
        ]
    return marked
