"""Document quality filtering based on classifying each line as content or boilerplate."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.arrays import (
    list_array,
    list_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from tablegate.llm.crf import ChainModel
from tablegate.llm.sampling import sample_labelled
from tablegate.llm.tasks import Columns, annotate, iter_chunks, map_batches
from tablegate.llm.text_statistics import TextStatistics
from tablegate.llm.texts import Texts

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_CONTENT_FRACTION = 0.5

SAMPLE_DOCUMENTS = 4000
SAMPLE_RUNS = 10_000

# Feature weights before training. Positive values favour content over boilerplate.
_PRIOR_WEIGHTS = {
    "constant": 2.0,
    "shortness": -4.0,
    "ends_sentence": 2.0,
    "symbols": -8.0,
    "exclamations": -3.0,
    "capitals": -4.0,
    "digits": -4.0,
    "reused_words": -2.0,
    "repeated_passages": -2.0,
}
PRIOR = ChainModel(tuple(_PRIOR_WEIGHTS.values()), switch_cost=1.0)
_PRIOR_STRENGTH = 1.0

_RUN_LINES = 4
_SEQUENCE_LINES = 16

_RESULT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, content_share double, is_content array<boolean>"""


def evaluate_quality(
    docs: DataFrame,
    model: ChainModel = PRIOR,
    min_content_fraction: float = MIN_CONTENT_FRACTION,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for each document.

    Words are split on ASCII whitespace. ``word_chars`` counts their characters, ``n_symbols``
    counts characters in ``#*$%&|<>``, ``n_dup_lines`` counts non-blank duplicates of earlier lines,
    and ``n_repeat_words`` counts words in 5-grams repeated within the text. ``base_failed`` is true
    if there are fewer than 10 words or over 20% are repeated, so null or empty text fails.

    ``is_content`` holds the model's prediction for each non-blank line. ``content_share`` is the
    fraction of ``word_chars`` in content lines, or 0 if there are no words. A document is kept if
    it passes the base checks and that fraction is at least ``min_content_fraction``.
    """

    def compute_metrics(texts: Texts, _: pa.RecordBatch) -> Columns:
        statistics = TextStatistics(texts)
        counts = statistics.per_text()
        line_offsets = statistics.line_offsets
        is_content = model.decode(_features(statistics), line_offsets)
        content_chars = row_sums(statistics.line_characters * is_content, line_offsets)
        content_fraction = content_chars / np.maximum(counts["word_chars"], 1)
        is_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
        )
        base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
        return {
            **counts,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_fraction >= min_content_fraction),
            "content_share": content_fraction,
            "is_content": list_array(is_content, line_offsets),
        }

    return annotate(docs, compute_metrics, _RESULT_SCHEMA, carry)


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_DOCUMENTS,
    sample_runs: int = SAMPLE_RUNS,
) -> ChainModel:
    """Fit the model to at most ``sample_runs`` runs of lines from ``sample_size`` documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for a good document); lines inherit their document's
    label. Short runs of lines are shuffled and concatenated so that labels change within a sequence
    as they do on a real page. Returns ``PRIOR`` if there are too few labelled lines.
    """
    sample = sample_labelled(docs, labels, sample_size)
    runs = map_batches(
        sample, _extract_line_runs, "doc_id bigint, label int, lines array<double>"
    )
    train_runs = (
        runs.orderBy(F.xxhash64("doc_id", "lines")).limit(sample_runs).toArrow()
    )
    lines = train_runs["lines"].combine_chunks()
    features = lines.flatten().to_numpy().reshape(-1, len(_PRIOR_WEIGHTS))
    line_labels = np.repeat(
        train_runs["label"].to_numpy(),
        np.diff(list_offsets(lines)) // features.shape[1],
    )
    n_sequences = len(line_labels) // _SEQUENCE_LINES
    line_indices = (
        np.arange(n_sequences * _SEQUENCE_LINES).reshape(n_sequences, _SEQUENCE_LINES).T
    )
    return PRIOR.fitted(
        features[line_indices], line_labels[line_indices], _PRIOR_STRENGTH
    )


def _features(statistics: TextStatistics) -> np.ndarray:
    features_by_name = statistics.line_features()
    return np.column_stack([features_by_name[name] for name in _PRIOR_WEIGHTS])


def _extract_line_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for texts, chunk in iter_chunks(batches):
        statistics = TextStatistics(texts)
        features, row_indices = _features(statistics), offsets_to_row_indices(
            statistics.line_offsets
        )
        line_numbers = (
            np.arange(len(row_indices)) - statistics.line_offsets[row_indices]
        )
        run_bounds = run_offsets(row_indices, line_numbers // _RUN_LINES)
        yield {
            **{
                name: chunk[name].take(row_indices[run_bounds[:-1]])
                for name in ("doc_id", "label")
            },
            "lines": list_array(features.ravel(), run_bounds * features.shape[1]),
        }
