"""Detect license notices in documents at the paragraph level."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablegate.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_starts,
)
from tablegate.llm.fitting import sigmoid
from tablegate.llm.license_templates import (
    SUFFIXES,
    HARD_NEGATIVES,
    PREFIXES,
    TEMPLATES,
    UNKNOWN,
)
from tablegate.llm.tasks import Columns, annotate
from tablegate.llm.texts import ALPHANUMERIC, Texts

MIN_CONFIDENCE = 0.5
MIN_SIMILARITY = 0.6

CLASSES = (UNKNOWN, *TEMPLATES)

BLANK_LINE = rb"\n\s*\n"

# Matches a blank line (ignoring comment markers) or a line break after a sentence.
# Other line breaks are treated as line wrapping.
PARAGRAPH_END = rb"\n(?:(?:[ \t\r*#/]*+\n)++|(?<=[.!?]\n)|(?<=[.!?]\r\n))"

# A negation extends to the end of its clause. A license named in that scope is not granted.
_NEGATION_PATTERN = re.compile(
    rb"n(?:(?<!\wn)(?:ot(?! only)|ever|either|o longer)|'t)\b(?:(?!\sbut\b)[^.,;:!?]){0,120}"
)

_NOTICE_FIELDS = ("family", "confidence", "similarity", "confirmed", "start", "end")
_RESULT_SCHEMA = """
    n_paragraphs bigint, families array<string>, notices array<struct<family: string,
    confidence: double, similarity: double, confirmed: boolean, start: bigint, end: bigint>>"""


@dataclass(frozen=True)
class Features:
    """A binary CSR matrix: row ``i`` has the features ``columns[offsets[i]:offsets[i + 1]]``."""

    columns: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> Features:
        sizes = np.diff(self.offsets)[rows]
        return Features(
            self.columns[concat_ranges(self.offsets[rows], sizes)],
            lengths_to_offsets(sizes),
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        product = np.zeros((len(self.offsets) - 1, matrix.shape[1]))
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        product[nonempty_rows] = np.add.reduceat(
            matrix[self.columns], self.offsets[nonempty_rows]
        )
        return product

    def dense(self, width: int) -> np.ndarray:
        matrix = np.zeros((len(self.offsets) - 1, width), np.float32)
        matrix[offsets_to_row_indices(self.offsets), self.columns] = 1
        return matrix


class Vocabulary:
    """The unigrams and bigrams of the license template text. All other n-grams are ignored."""

    def __init__(self) -> None:
        templates = list(chain(*TEMPLATES.values()))
        texts = Texts.of(pa.array([*templates, *PREFIXES, *SUFFIXES, *HARD_NEGATIVES]))
        self._words = texts.lowered().words(ALPHANUMERIC).contents().unique()
        self._grams = np.unique(self._grams_in(texts)[1])
        self._families = np.repeat(
            np.arange(1, len(CLASSES)), list(map(len, TEMPLATES.values()))
        )
        self._shares = self._template_shares(Texts.of(pa.array(templates)))

    def __len__(self) -> int:
        return len(self._grams)

    def features(self, paragraphs: Texts) -> Features:
        rows, ngrams = self._grams_in(paragraphs)
        columns = np.searchsorted(self._grams, ngrams)
        in_vocabulary = self._grams.take(columns, mode="clip") == ngrams
        flat_indices = np.sort(rows[in_vocabulary] * len(self) + columns[in_vocabulary])
        rows, columns = np.divmod(flat_indices[run_starts(flat_indices)], len(self))
        return Features(columns, np.searchsorted(rows, np.arange(len(paragraphs) + 1)))

    def similarities(self, features: Features) -> np.ndarray:
        """Return the best weighted n-gram coverage of any template, per paragraph and class."""
        max_coverage = np.zeros((len(CLASSES), len(features.offsets) - 1))
        np.maximum.at(max_coverage, self._families, features.times(self._shares).T)
        return np.minimum(max_coverage.T, 1)

    def _grams_in(self, paragraphs: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the paragraph index and n-gram ID of each unigram and bigram of known words."""
        without_negations = [
            _NEGATION_PATTERN.sub(b"n", paragraph) for paragraph in paragraphs.lowered()
        ]
        words = Texts.of(pa.array(without_negations, pa.large_binary())).words(
            ALPHANUMERIC
        )
        tokens = pc.index_in(words.contents(), self._words).fill_null(-1).to_numpy()
        positions = np.flatnonzero(tokens >= 0)
        rows = offsets_to_row_indices(words.offsets)[positions]
        tokens = tokens[positions]
        is_adjacent = (np.diff(positions) == 1) & (np.diff(rows) == 0)
        bigrams = (tokens[:-1] + 1) * len(self._words) + tokens[1:]
        return np.append(rows, rows[1:][is_adjacent]), np.append(
            tokens, bigrams[is_adjacent]
        )

    def _template_shares(self, templates: Texts) -> np.ndarray:
        """Weight each n-gram by inverse family frequency, normalized to sum to 1 per template."""
        present = self.features(templates).dense(len(self))
        family_counts = sum(
            present[self._families == family].any(axis=0)
            for family in set(self._families)
        )
        weights = present / np.maximum(family_counts, 1)
        return (weights / weights.sum(axis=1, keepdims=True)).T


@dataclass(frozen=True)
class LicenseModel:
    """One-vs-rest logistic regressions over ``CLASSES``, since a paragraph may grant two licenses.

    The weights and biases are already calibrated.
    """

    vocabulary: Vocabulary
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, features: Features) -> np.ndarray:
        return sigmoid(features.times(self.weights) + self.biases)


def split_paragraphs(
    texts: Texts, separator: bytes = PARAGRAPH_END
) -> tuple[Texts, np.ndarray]:
    """Split texts after each match of the ``separator`` regex."""
    pattern = re.compile(separator)
    texts_with_starts = zip(texts, texts.offsets.tolist(), strict=False)
    split_points = (
        start + match.end()
        for text, start in texts_with_starts
        for match in pattern.finditer(text)
    )
    return texts.cut(np.fromiter(split_points, np.int64))


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    separator: bytes = PARAGRAPH_END,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each document's ``notices``, sorted confirmed ``families`` and ``n_paragraphs``.

    Paragraphs are split on ``separator``, which by default keeps wrapped lines together. Negated
    clauses are removed before classification. A paragraph yields a notice for each family whose
    probability is at least ``MIN_CONFIDENCE`` and exceeds that of the unknown class. A notice is
    ``confirmed`` if it covers at least ``MIN_SIMILARITY`` of one of the family's templates.
    ``start`` and ``end`` are byte offsets. Null or empty text has no paragraphs.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def scan_chunk(texts: Texts, _: pa.RecordBatch) -> Columns:
        paragraphs, offsets = split_paragraphs(texts, separator)
        paragraph_indices, classes, confidence, similarity = _detect_notices(
            broadcast_model.value, paragraphs
        )
        rows = offsets_to_row_indices(offsets)[paragraph_indices]
        confirmed = similarity >= MIN_SIMILARITY
        spans = (
            paragraphs.offsets[bound] - texts.offsets[rows]
            for bound in (paragraph_indices, paragraph_indices + 1)
        )
        class_names = pa.array(CLASSES)
        all_rows = np.arange(len(texts) + 1)
        notices = [class_names.take(classes), confidence, similarity, confirmed, *spans]
        confirmed_rows, families = np.unique(
            np.stack([rows, classes])[:, confirmed], axis=1
        )
        return {
            "n_paragraphs": np.diff(offsets),
            "families": list_array(
                class_names.take(families), confirmed_rows.searchsorted(all_rows)
            ),
            "notices": list_array(
                pa.StructArray.from_arrays(notices, _NOTICE_FIELDS),
                rows.searchsorted(all_rows),
            ),
        }

    return annotate(docs, scan_chunk, _RESULT_SCHEMA, carry)


def _detect_notices(model: LicenseModel, paragraphs: Texts) -> tuple[np.ndarray, ...]:
    """Return the paragraph index, class index, confidence and similarity of each notice."""
    features = model.vocabulary.features(paragraphs)
    probabilities = model.probabilities(features)
    unknown_probability = probabilities[:, [CLASSES.index(UNKNOWN)]]
    is_detected = (probabilities >= MIN_CONFIDENCE) & (
        probabilities > unknown_probability
    )
    # Restricted Creative Commons license names start with "CC BY", so suppress the plain match.
    is_restricted = is_detected[:, [name.startswith("cc-by-") for name in CLASSES]].any(
        axis=1
    )
    is_detected[is_restricted, CLASSES.index("cc-by")] = False
    paragraph_indices, classes = np.nonzero(is_detected)
    similarities = model.vocabulary.similarities(features.take(paragraph_indices))
    similarity = similarities[np.arange(len(paragraph_indices)), classes]
    return (
        paragraph_indices,
        classes,
        probabilities[paragraph_indices, classes],
        similarity,
    )
