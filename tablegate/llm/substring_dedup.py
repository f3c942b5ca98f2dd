"""Exact substring deduplication across a corpus using sharded suffix arrays.

A window is a substring of ``window`` bytes. Its anchor (minimizer) is the minimum hash of its
byte n-grams, so identical windows always have the same anchor. Texts are split into segments of
consecutive windows that share an anchor, and segments are partitioned by anchor. All copies of a
window therefore end up in the same shard, where they are adjacent in the suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablegate.errors import ConfigurationError
from tablegate.llm.arrays import (
    GOLDEN_RATIO_64,
    chained,
    span_mask,
    sliding_uint64,
    list_offsets,
    mix64,
    offsets_to_row_indices,
    run_offsets,
    run_starts,
    sliding_extreme,
    true_spans,
)
from tablegate.llm.sieve import Parts, find_duplicate_candidates
from tablegate.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tablegate.llm.tasks import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    SPANS_TYPE,
    Columns,
    annotate,
    iter_chunks,
    map_batches,
    row_keys,
    rebatch_by_key,
)
from tablegate.llm.texts import Texts
from tablegate.operators.relational import aggregate, union_all
from tablegate.operators.skew import with_join_hint
from tablegate.sources.scratch import materialize, materialize_result

WINDOW_BYTES = 200

# To limit skew, an anchor with more distinct segments than this is split using longer anchors.
HOT_ANCHOR_SEGMENTS = 1000

_MIN_ANCHOR_LENGTH = 8
_ANCHOR_FRACTIONS = (1 / 4, 2 / 3, 11 / 12, 1)
_SEGMENTS_PER_SHARD = 3000
_HASH_BLOCK_SIZE = 1 << 15

_SEGMENT_SCHEMA = "start bigint, anchor bigint, segment binary"
_RESULT_SCHEMA = f"n_bytes bigint, n_removed bigint, removed {SPANS_TYPE}, kept binary"


def dedup_substrings(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    hot_anchor_segments: int = HOT_ANCHOR_SEGMENTS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove duplicate substrings of at least ``window`` bytes from each document.

    Returns ``n_bytes``, ``n_removed``, the ``removed`` byte spans and the ``kept`` bytes.

    A byte is removed if it lies in a substring of ``window`` bytes that also occurs elsewhere, in
    the same document or another. All occurrences are removed, including the first, so a duplicate
    row is emptied unless it is shorter than a window. Matches never cross document boundaries.
    Null text is treated as empty. ``kept`` is binary because a span may end inside a character.
    """
    if window < _MIN_ANCHOR_LENGTH:
        raise ConfigurationError(f"a window has at least {_MIN_ANCHOR_LENGTH} bytes")
    spans = materialize_result(
        lambda: _classify_windows(docs, window, hot_anchor_segments)
    )
    return annotate(
        docs,
        partial(_remove_duplicate_spans, window=window),
        _RESULT_SCHEMA,
        carry,
        spans,
    )


def _classify_windows(
    docs: DataFrame, window: int, hot_anchor_segments: int
) -> DataFrame:
    """Return each row's spans of window starts: duplicate candidates and those confirmed unique."""
    widths = sorted(
        {
            max(_MIN_ANCHOR_LENGTH, int(window * fraction))
            for fraction in _ANCHOR_FRACTIONS
        }
    )
    split = partial(_split_into_segments, window=window, width=widths[0])
    candidates = materialize(find_duplicate_candidates(docs, split, _SEGMENT_SCHEMA))
    segments = _split_hot_anchor_groups(
        candidates, window, widths[1:], hot_anchor_segments
    )
    shards = segments.repartition("anchor").sortWithinPartitions("anchor")
    schema = f"{ROW_KEY_SCHEMA}, start bigint, end bigint"
    unique_windows = map_batches(
        shards, partial(_find_unique_windows, window=window), schema
    )
    span_expr = f"struct(start, start + length(segment) - {window - 1} AS end)"
    spans = union_all(
        [
            candidates.selectExpr(*ROW_KEY, f"{span_expr} AS suspected"),
            unique_windows.selectExpr(*ROW_KEY, "struct(start, end) AS cleared"),
        ]
    )
    return aggregate(
        spans,
        ROW_KEY,
        suspected="collect_set(suspected)",
        cleared="collect_list(cleared)",
    )


def _split_hot_anchor_groups(
    candidates: DataFrame, window: int, longer_widths: Sequence[int], limit: int
) -> DataFrame:
    """Return distinct segments, splitting groups larger than ``limit`` with progressively longer anchors.

    The longest anchor spans the whole window, so only identical segments share it.
    """
    finalized = []
    segments = _deduplicate_segments(candidates.selectExpr("*", "1L AS copies"))
    for width in longer_widths:
        group_sizes = aggregate(segments, ["anchor"], size="count(*)")
        hot_anchors = materialize(group_sizes.where(f"size > {limit}").select("anchor"))
        if hot_anchors.isEmpty():
            break
        finalized.append(
            segments.join(with_join_hint(hot_anchors), "anchor", "left_anti")
        )
        hot_segments = segments.join(with_join_hint(hot_anchors), "anchor", "left_semi")
        resegment = partial(_resegment_batches, window=window, width=width)
        schema = f"{ROW_KEY_SCHEMA}, {_SEGMENT_SCHEMA}, copies bigint"
        segments = _deduplicate_segments(map_batches(hot_segments, resegment, schema))
    return union_all([*finalized, segments])


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate segments and count their copies. The location matters only for unique segments."""
    location_aggs = {name: f"min({name})" for name in (*ROW_KEY, "start")}
    return materialize(
        aggregate(
            segments, ["anchor", "segment"], copies="sum(copies)", **location_aggs
        )
    )


def _resegment_batches(
    batches: Iterator[pa.RecordBatch], window: int, width: int
) -> Iterator[Columns]:
    for texts, chunk in iter_chunks(batches, "segment"):
        parts = _split_into_segments(texts, window, width)
        for start in range(0, len(parts.rows), _SEGMENTS_PER_SHARD):
            end = min(start + _SEGMENTS_PER_SHARD, len(parts.rows))
            rows, columns = parts.describe(np.arange(start, end))
            yield {
                **row_keys(chunk, rows),
                **columns,
                "start": columns["start"] + chunk["start"].to_numpy()[rows],
                "copies": chunk["copies"].take(rows),
            }


def _split_into_segments(texts: Texts, window: int, width: int) -> Parts:
    """Return one part per run of windows whose ``width``-byte anchor is at the same position."""
    changes, anchors = _find_anchor_changes(texts.data, window, width)
    runs, _ = texts.cut(changes)
    starts = runs.offsets[:-1]
    rows = texts.rows_at(starts)
    ends = np.minimum(runs.offsets[1:], texts.offsets[rows + 1] - window + 1)
    rows, starts, ends = (column[starts < ends] for column in (rows, starts, ends))
    hashes = anchors[np.searchsorted(changes, starts, "right") - 1]

    def build_segments(indices: np.ndarray) -> tuple[np.ndarray, Columns]:
        # Periodic text repeats the same anchor, so merge such adjacent runs up to a maximum length.
        adjacency_keys = indices - np.arange(len(indices))
        groups = run_offsets(adjacency_keys, rows[indices], hashes[indices])
        relative_starts = (
            starts[indices]
            - starts[indices[groups[:-1]]][offsets_to_row_indices(groups)]
        )
        groups = run_offsets(
            offsets_to_row_indices(groups), relative_starts // (2 * window)
        )
        first = indices[groups[:-1]]
        last = indices[groups[1:] - 1]
        bounds = zip(
            starts[first].tolist(), (ends[last] + window - 1).tolist(), strict=True
        )
        return rows[first], {
            "start": starts[first] - texts.offsets[rows[first]],
            "anchor": hashes[first].view(np.int64),
            "segment": [texts.raw[start:end] for start, end in bounds],
        }

    return Parts(rows, hashes, build_segments)


def _find_anchor_changes(
    data: np.ndarray, window: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window starts at which the anchor position changes, and their anchor hashes."""
    block_results = [
        (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    ]
    position_mask = np.uint64(0xFFFFFFFF)
    indices = np.arange(_HASH_BLOCK_SIZE + window, dtype=np.uint64)
    for block_start in range(0, len(data) - window + 1, _HASH_BLOCK_SIZE):
        hashes = _rolling_hashes(
            data[block_start : block_start + _HASH_BLOCK_SIZE + window - 1], width
        )
        # Store the position in the low bits so the minimum also gives its location (leftmost on ties).
        sort_keys = (hashes * GOLDEN_RATIO_64 & ~position_mask) | indices[: len(hashes)]
        minimizers = sliding_extreme(np.minimum, sort_keys, window - width + 1)
        changes = np.flatnonzero(run_starts(minimizers))
        positions = (minimizers[changes] & position_mask).astype(np.int64)
        block_results.append(
            (block_start + changes, block_start + positions, hashes[positions])
        )
    changes, positions, anchors = map(np.concatenate, zip(*block_results, strict=True))
    is_new_anchor = run_starts(positions)
    return changes[is_new_anchor], mix64(anchors[is_new_anchor])


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    hashes = sliding_uint64(data)[:-8].copy()
    hashed_width = 8
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes = chained(hashes[:-step], hashes[step:])
        hashed_width += step
    return hashes


def _find_unique_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    """Build a suffix array per shard and yield the spans of window starts that occur only once."""
    for shard in rebatch_by_key(batches, "anchor", _SEGMENTS_PER_SHARD):
        segments = Texts.of(shard["segment"])
        rows = offsets_to_row_indices(segments.offsets)
        in_bounds = np.arange(len(rows)) + window <= segments.offsets[rows + 1]
        suffix_array = build_suffix_array(segments.data)
        plcp = compute_permuted_lcp(segments.data, suffix_array)
        group_ids = np.cumsum((plcp < window)[suffix_array])
        copies = (shard["copies"].to_numpy()[rows] * in_bounds)[suffix_array]
        is_unique = np.zeros(len(rows), bool)
        is_unique[suffix_array] = np.bincount(group_ids, copies)[group_ids] == 1
        starts, ends = true_spans(is_unique & in_bounds)
        span_rows = rows[starts]
        shift = shard["start"].to_numpy()[span_rows] - segments.offsets[span_rows]
        yield {
            **row_keys(shard, span_rows),
            "start": starts + shift,
            "end": ends + shift,
        }


def _remove_duplicate_spans(
    texts: Texts, chunk: pa.RecordBatch, window: int
) -> Columns:
    def build_mask(column: str) -> np.ndarray:
        text_offsets = texts.offsets[
            offsets_to_row_indices(list_offsets(chunk[column]))
        ]
        starts, ends = (
            bound.to_numpy() + text_offsets
            for bound in chunk[column].flatten().flatten()
        )
        return span_mask(len(texts.raw), starts, ends)

    starts, ends = true_spans(build_mask("suspected") & ~build_mask("cleared"))
    removed = texts.spans(span_mask(len(texts.raw), starts, ends + window - 1))
    kept = removed.remainder()
    return {
        "n_bytes": np.diff(texts.offsets),
        "n_removed": np.diff(texts.offsets - kept.offsets),
        "removed": removed.column(),
        "kept": kept.column(),
    }
