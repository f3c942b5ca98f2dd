"""Detect and collapse periodic runs, where a document repeats the same few words consecutively.

Such runs come from broken templates, keyword stuffing and text generators stuck in a loop.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablegate.errors import ConfigurationError
from tablegate.llm.arrays import (
    span_mask,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from tablegate.llm.square_catcher import Repetitions, SquareCatcher
from tablegate.llm.tasks import Columns, annotate
from tablegate.llm.texts import Texts

_WORDS_PER_BATCH = 1 << 15

_RESULT_SCHEMA = """
    n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
    n_dropped bigint, text string"""


@dataclass(frozen=True)
class RunPolicy:
    """Thresholds for a run: at least ``least_words`` words and ``least_repeats`` full periods."""

    least_words: int = 6
    least_repeats: int = 4

    def __post_init__(self) -> None:
        if self.least_repeats < 3:
            raise ConfigurationError("a run holds its period at least three times")


def collapse_runs(
    docs: DataFrame, policy: RunPolicy = RunPolicy(), carry: Sequence[str] = ()
) -> DataFrame:
    """Return each document's ``n_words``, ``runs``, ``n_dropped`` and collapsed ``text``.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal repetition: a span
    of words whose smallest ``period`` does not extend to either adjacent word. Runs may overlap or
    nest, and are sorted by ``start`` (a zero-based word index), then by period. A word is dropped
    if any run contains it after its first period, and the remaining words are joined with single
    spaces. Null, empty or blank text has no words or runs and becomes an empty string. No shuffle
    is required.
    """
    return annotate(
        docs, partial(_collapse_chunk, policy=policy), _RESULT_SCHEMA, carry
    )


def run_report(docs: DataFrame, policy: RunPolicy = RunPolicy()) -> DataFrame:
    """Return each document's run count, longest run, and hashes of its runs and collapsed text.

    Ties for the longest run are broken by earliest start, then smallest period. ``exponent_milli``
    is that run's length divided by its period, in thousandths. The longest-run columns are null
    for documents with no runs.
    """
    sort_keys_expr = (
        "transform(runs, run -> struct(-run.length AS brevity, run.start, run.period))"
    )
    run_lines_expr = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    with_longest_run = collapse_runs(docs, policy).selectExpr(
        "*", f"array_min({sort_keys_expr}) AS longest"
    )
    return with_longest_run.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.start",
        "-longest.brevity AS length",
        "longest.period",
        "-1000 * longest.brevity DIV longest.period AS exponent_milli",
        f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
        "sha2(text, 256) AS collapsed_sha256",
        "n_words",
        "n_dropped",
    )


def _collapse_chunk(texts: Texts, _: pa.RecordBatch, policy: RunPolicy) -> Columns:
    words = texts.words()
    word_values = words.contents()
    runs, offsets = _find_runs(
        word_values.dictionary_encode().indices.to_numpy(), words.offsets, policy
    )
    keep_mask = ~span_mask(len(words), runs.starts + runs.periods, runs.ends)
    n_kept = row_sums(keep_mask, words.offsets)
    fields = (
        runs.starts - words.offsets[offsets_to_row_indices(offsets)],
        runs.ends - runs.starts,
        runs.periods,
    )
    run_structs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    remaining_words = list_array(
        word_values.filter(keep_mask), lengths_to_offsets(n_kept)
    )
    return {
        "n_words": words.counts(),
        "runs": list_array(run_structs, offsets),
        "n_dropped": words.counts() - n_kept,
        "text": pc.binary_join(remaining_words, pa.scalar(b" ", word_values.type)),
    }


def _find_runs(
    word_ids: np.ndarray, offsets: np.ndarray, policy: RunPolicy
) -> tuple[Repetitions, np.ndarray]:
    """Return the sorted runs as indices into ``word_ids``, and the offsets of each text's runs.

    The texts are scanned as one sequence. A unique sentinel after each text prevents runs from
    crossing text boundaries.
    """
    text_indices = np.arange(len(offsets))
    sequence = np.insert(word_ids.astype(np.int64), offsets[1:], -text_indices[1:])
    detector = SquareCatcher(np.diff(offsets).max() // policy.least_repeats)
    batches = np.split(
        sequence, range(_WORDS_PER_BATCH, len(sequence), _WORDS_PER_BATCH)
    )
    candidates = Repetitions.joined(*map(detector.append, batches))

    min_lengths = np.maximum(
        policy.least_words, policy.least_repeats * candidates.periods
    )
    runs = candidates.where(candidates.ends - candidates.starts >= min_lengths)
    runs = runs.where(np.lexsort([runs.periods, runs.starts]))
    run_offsets = np.searchsorted(runs.starts, offsets + text_indices)
    sentinels_before = offsets_to_row_indices(run_offsets)
    return (
        Repetitions(
            runs.starts - sentinels_before, runs.ends - sentinels_before, runs.periods
        ),
        run_offsets,
    )
