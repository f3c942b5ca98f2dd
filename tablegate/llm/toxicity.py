"""Score document toxicity with a weighted lexicon."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablegate.llm.fitting import sigmoid
from tablegate.llm.folding import fold_text
from tablegate.llm.tasks import Columns, annotate
from tablegate.llm.texts import Texts

TOXICITY_THRESHOLD = 0.3

# Common English insults, used as seed terms when a corpus has few or no labels.
INSULTS = (
    "asshole*",
    "bastard",
    "cretin",
    "dumbass",
    "idiot*",
    "imbecile*",
    "jackass",
    "kill yourself",
    "loser",
    "moron*",
    "scum",
    "scumbag*",
    "stupid",
)

# Allowlist of harmless phrases that contain an otherwise insulting word.
EXCEPTIONS = (
    "bastard sword",
    "circus clown",
    "clown fish",
    "idiot proof",
    "idiot savant",
    "keep it simple stupid",
    "loser bracket",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash can",
)

# Default log-odds added per match in a text of the reference length. Training can override it.
INSULT_WEIGHT = 4.0
_REFERENCE_WORD_COUNT = 250

# Smoothing added to every word count, so that one match cannot give a short text an extreme score.
_PADDING_WORDS = 50


class Matcher:
    """Matches terms against normalized text in a single Aho-Corasick pass.

    A term is a word or a phrase. A leading or trailing ``*`` is a wildcard for the rest of a word.
    """

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        for index, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            key = fold_text(term).rstrip() if term.endswith("*") else fold_text(term)
            key = key.lstrip() if term.startswith("*") else key
            if key.strip():
                self._automaton.add_word(key, (index, len(key)))
        self._automaton.make_automaton()

    def count(self, text: str) -> tuple[int, Counter[int]]:
        """Return the word count and per-term match counts, ignoring allowlisted phrases."""
        normalized = fold_text(text)
        matches, allowlisted_positions = [], set()
        for end, (index, length) in (
            self._automaton.iter(normalized) if self._automaton else ()
        ):
            if index is None:
                allowlisted_positions.update(range(end - length + 1, end))
            else:
                matches.append((end - length + 1, index))
        counts = Counter(
            index for start, index in matches if start not in allowlisted_positions
        )
        return normalized.count(" ") - 1, counts


@dataclass(frozen=True)
class Lexicon:
    """Term weights, allowlisted phrases, and a bias (the log-odds of a text with no matches)."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(INSULTS, INSULT_WEIGHT)
    )
    exceptions: Sequence[str] = EXCEPTIONS
    bias: float = -4.0

    @cached_property
    def matcher(self) -> Matcher:
        return Matcher(self.weights, self.exceptions)


def length_factor(n_words: np.ndarray) -> np.ndarray:
    """Return the length normalization factor. Chance matches vary with the square root of length."""
    return np.sqrt(
        (_REFERENCE_WORD_COUNT + _PADDING_WORDS) / (n_words + _PADDING_WORDS)
    )


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each document's ``score`` (0 to 1), ``n_words``, ``n_hits`` and matched ``terms``.

    Scoring uses only the text. Texts with no matches, including null and empty ones, score lowest.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())

    def score_batch(texts: Texts, _: pa.RecordBatch) -> Columns:
        n_words, term_counts = zip(
            *(lexicon.matcher.count(text.decode()) for text in texts), strict=True
        )
        weighted_sums = [
            sum(weights[index] * count for index, count in counts.items())
            for counts in term_counts
        ]
        return {
            "score": sigmoid(
                lexicon.bias
                + np.array(weighted_sums) * length_factor(np.array(n_words))
            ),
            "n_words": n_words,
            "n_hits": [counts.total() for counts in term_counts],
            "terms": [
                sorted(terms[index] for index in counts) for counts in term_counts
            ],
        }

    schema = "score double, n_words bigint, n_hits bigint, terms array<string>"
    return annotate(docs, score_batch, schema, passthrough_cols)
