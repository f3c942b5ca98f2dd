"""Per-text and per-line word, symbol and repetition statistics for a chunk of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tablegate.llm.arrays import span_mask, offsets_to_row_indices, row_sums, run_starts
from tablegate.llm.texts import WHITE_SPACE, Texts, byte_class

REPEAT_WINDOW = 5

_SYMBOLS = byte_class(b"#*$%&|<>")
_CAPITALS = byte_class(string.ascii_uppercase.encode())
_DIGITS = byte_class(string.digits.encode())
_EXCLAMATION_AND_QUESTION_MARKS = byte_class(b"!?")
_SENTENCE_ENDS = np.frombuffer(byte_class(b".!?\"'"), bool)
_WORD_CHARACTERS = byte_class(WHITE_SPACE + bytes(range(0x80, 0xC0)), negated=True)


class TextStatistics:
    """Statistics for a chunk of texts. Words are split on ASCII whitespace; blank lines are ignored."""

    def __init__(self, texts: Texts) -> None:
        self._texts, self._words = texts, texts.words()
        self._tokens = self._words.contents().dictionary_encode().indices.to_numpy()
        line_starts = texts.lines()[0].offsets
        self._line_words = np.unique(np.searchsorted(self._words.starts, line_starts))
        self.line_offsets = np.searchsorted(self._line_words, self._words.offsets)
        self.line_characters = self._per_line(_WORD_CHARACTERS)
        self._line_symbols = self._per_line(_SYMBOLS)
        self._repeated = self._in_repeated_windows()

    def per_text(self) -> dict[str, np.ndarray]:
        return {
            "n_words": self._words.counts(),
            "word_chars": row_sums(self.line_characters, self.line_offsets),
            "n_symbols": row_sums(self._line_symbols, self.line_offsets),
            "n_dup_lines": np.array(
                [_count_duplicate_lines(text) for text in self._texts]
            ),
            "n_repeat_words": row_sums(self._repeated, self._words.offsets),
        }

    def line_features(self) -> dict[str, np.ndarray]:
        """Return language-agnostic features in [0, 1] for scoring how prose-like each line is."""
        word_counts = np.diff(self._line_words)
        char_counts = self.line_characters
        last_bytes = self._texts.data[self._words.ends[self._line_words[1:] - 1] - 1]
        return {
            "constant": np.ones(len(word_counts)),
            "shortness": 1 / word_counts,
            "ends_sentence": _SENTENCE_ENDS[last_bytes],
            "symbols": np.minimum(self._line_symbols / word_counts, 1),
            "exclamations": np.minimum(
                self._per_line(_EXCLAMATION_AND_QUESTION_MARKS) / word_counts, 1
            ),
            "capitals": self._per_line(_CAPITALS) / char_counts,
            "digits": self._per_line(_DIGITS) / char_counts,
            "reused_words": 1 - self._distinct_words() / word_counts,
            "repeated_passages": row_sums(self._repeated, self._line_words)
            / word_counts,
        }

    def _per_line(self, char_class: bytes) -> np.ndarray:
        starts = self._words.starts[self._line_words[:-1]]
        return np.add.reduceat(self._texts.flags(char_class), starts, dtype=np.int32)

    def _distinct_words(self) -> np.ndarray:
        keys = np.sort(offsets_to_row_indices(self._line_words) << 32 | self._tokens)
        return row_sums(run_starts(keys), self._line_words)

    def _in_repeated_windows(self) -> np.ndarray:
        """Return a mask of the words in n-grams that occur more than once in the same text."""
        rows = offsets_to_row_indices(self._words.offsets).astype(np.int32)
        starts = np.flatnonzero(rows[: 1 - REPEAT_WINDOW] == rows[REPEAT_WINDOW - 1 :])
        columns = [
            rows[starts],
            *(self._tokens[offset:][starts] for offset in range(REPEAT_WINDOW)),
        ]
        buffer = pa.py_buffer(np.stack(columns, axis=1).ravel())
        ngrams = pa.Array.from_buffers(
            pa.binary(4 * len(columns)), len(starts), [None, buffer]
        )
        ngram_ids = ngrams.dictionary_encode().indices.to_numpy()
        repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        return span_mask(len(rows), repeated_starts, repeated_starts + REPEAT_WINDOW)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))
