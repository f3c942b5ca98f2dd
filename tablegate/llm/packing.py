"""Pack tokenized documents into fixed-length training sequences with little padding and few splits.

Documents are tokenized once and materialized. Only the length histogram is collected to the driver,
where ``plan_patterns`` uses it to plan all sequences. Each document's position is then computed from
its rank among documents of the same length, so a task only needs its own documents.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tablegate.errors import ConfigurationError
from tablegate.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tablegate.llm.packing_plan import Pattern, plan_patterns, validate_depth
from tablegate.llm.tasks import (
    Columns,
    iter_chunks,
    get_or_build_cached,
    select_with_row_key,
    map_batches,
)
from tablegate.llm.word_bpe import encoder_for
from tablegate.llm.word_cache import broadcast_file
from tablegate.operators.relational import aggregate, melt
from tablegate.operators.running import with_running_aggregates, sum_before
from tablegate.operators.skew import with_join_hint
from tablegate.session import collect_bounded
from tablegate.sources.scratch import materialize

log = logging.getLogger(__name__)

# A document is split into full ``windows`` and a shorter ``tail``. Ranks are local to a partition
# (``part``), which numbers its windows and, separately for each length, its tails.
_TOKENISED_SCHEMA = """
    doc_id bigint, ids binary, doc_tokens bigint, part int,
    windows bigint, window_rank bigint, tail int, tail_rank bigint"""
_PIECES_SCHEMA = """
    doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint,
    sequence_id bigint, offset bigint"""


@dataclass(frozen=True)
class PackingPolicy:
    """Packing limits: ``window`` tokens per sequence and ``depth`` pieces per solver pattern.

    If a sequence's padding fraction would exceed ``tolerated_padding``, its pieces are instead
    concatenated with those of other such sequences and split at window boundaries. At 1, documents
    that fit in a window are never split.
    """

    window: int = 2048
    depth: int = 3
    tolerated_padding: float = 0.02

    def __post_init__(self) -> None:
        validate_depth(self.window, self.depth)
        if not 0 <= self.tolerated_padding <= 1:
            raise ConfigurationError("the tolerated padding lies between 0 and 1")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    policy: PackingPolicy = PackingPolicy(),
) -> DataFrame:
    """Return one row per piece, with its position in its document and in its assigned sequence.

    A document has ``doc_tokens`` token IDs: the tokenizer output followed by ``end_id``. Null or
    empty text has only ``end_id``. A piece covers ``length`` tokens from ``start``, stored in
    ``ids`` as little-endian uint32 bytes. Every token belongs to exactly one piece. ``sequence_id``
    starts at 0, and the pieces of a sequence are contiguous from ``offset`` 0.

    A document of any length is split into full windows and one shorter piece. Duplicate rows are
    packed once per occurrence, a null ``doc_id`` stays null, and empty input yields no pieces.
    Pieces of equal length are assigned positions in read order.
    """
    tokenized = materialize(
        _tokenise_documents(docs, tokenizer_path, end_id, policy.window)
    )
    piece_exprs = [
        {"size": "tail", "pieces": "1L"},
        {"size": str(policy.window), "pieces": "windows"},
    ]
    piece_sizes = melt(tokenized, ["part"], piece_exprs).where("size > 0")
    counts = materialize(aggregate(piece_sizes, ["part", "size"], pieces="sum(pieces)"))
    layout = _PackingLayout.of(_build_patterns(counts, policy), policy)

    # For each partition and length, count the pieces of that length in all preceding partitions.
    rank_offsets = materialize(
        with_running_aggregates(
            counts, ["size"], ["part"], earlier=sum_before("pieces")
        )
    )
    window_offsets = rank_offsets.where(f"size = {policy.window}").selectExpr(
        "part", "earlier AS windows_before"
    )
    tail_offsets = rank_offsets.selectExpr(
        "part", f"size % {policy.window} AS tail", "earlier AS tails_before"
    )
    ranked = tokenized.join(
        with_join_hint(materialize(tail_offsets.join(window_offsets, "part"))),
        ["part", "tail"],
    )
    return map_batches(
        ranked, partial(_pieces, layout=layout, window=policy.window), _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Return each sequence's ``ids`` and ``n_tokens``, and its pieces' ``doc_ids`` and ``offsets``.

    Token IDs are padded to ``window`` unless their count is a power of two. The offsets mark where
    attention must reset. A sequence has at most ``window`` pieces, which bounds the group size.
    """
    sorted_pieces_expr = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    sequences = aggregate(
        pieces, ["sequence_id"], pieces=sorted_pieces_expr, n_tokens="sum(length)"
    )
    concat_ids_expr = "aggregate(pieces.ids, X'', (front, ids) -> concat(front, ids))"
    padded_length_expr = f"IF(bit_count(n_tokens) = 1, n_tokens, {window})"
    return sequences.selectExpr(
        "sequence_id",
        f"rpad({concat_ids_expr}, 4 * int({padded_length_expr}), X'{pad_id.to_bytes(4, 'little').hex()}') AS ids",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


@dataclass(frozen=True)
class _PackingLayout:
    """Maps each piece to its position in the token stream of all sequences padded to the window.

    A slot holds the pieces of one length for one pattern, with ``numbers`` consecutive pieces in
    each sequence. These groups start at ``origins`` and are ``strides`` tokens apart. ``firsts`` is
    the index of each slot's first piece when all pieces are sorted by length and rank.
    """

    lengths: np.ndarray
    numbers: np.ndarray
    origins: np.ndarray
    strides: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, patterns: Sequence[Pattern], policy: PackingPolicy) -> _PackingLayout:
        slots = []
        pattern_start = 0
        min_tokens = policy.window * (1 - policy.tolerated_padding)
        for pattern in sorted(
            patterns, key=lambda pattern: pattern.tokens < min_tokens
        ):
            stride = pattern.tokens if pattern.tokens < min_tokens else policy.window
            slot_start = pattern_start
            for length, count in pattern.pieces:
                slots.append(
                    (length, count, slot_start, stride, count * pattern.sequences)
                )
                slot_start += length * count
            pattern_start += stride * pattern.sequences
        *columns, sizes = np.array(sorted(slots), np.int64).reshape(-1, 5).T
        return cls(*columns, lengths_to_offsets(sizes)[:-1])

    def positions(self, lengths: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        piece_indices = self.firsts[np.searchsorted(self.lengths, lengths)] + ranks
        slots = np.searchsorted(self.firsts, piece_indices, "right") - 1
        sequence_indices, local_indices = np.divmod(
            piece_indices - self.firsts[slots], self.numbers[slots]
        )
        return (
            self.origins[slots]
            + sequence_indices * self.strides[slots]
            + local_indices * lengths
        )


def _tokenise_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int
) -> DataFrame:
    broadcast_tokenizer = broadcast_file(docs.sparkSession, tokenizer_path)

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        running_counts = np.zeros(window + 1, np.int64)
        for texts, chunk in iter_chunks(batches):
            ids, offsets = get_or_build_cached(
                encoder_for, broadcast_tokenizer.value
            ).encode(texts)
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            compact_ids = ids.astype("<u2" if ids.max() < 1 << 16 else "<u4")
            windows, tails = np.divmod(np.diff(offsets), window)
            yield {
                "doc_id": chunk["doc_id"],
                "ids": binary_array(compact_ids, offsets * compact_ids.itemsize),
                "doc_tokens": np.diff(offsets),
                "part": np.full(len(texts), TaskContext.get().partitionId()),
                "windows": windows,
                "window_rank": running_counts[window]
                + lengths_to_offsets(windows)[:-1],
                "tail": tails,
                "tail_rank": running_counts[tails] + _rank_within_groups(tails),
            }
            running_counts += np.append(
                np.bincount(tails, minlength=window), windows.sum()
            )

    return map_batches(
        select_with_row_key(docs).select("doc_id", "text"),
        tokenize_partition,
        _TOKENISED_SCHEMA,
    )


def _rank_within_groups(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values, kind="stable")
    ranks = np.empty(len(values), np.int64)
    group_sizes = np.diff(run_offsets(values[order]))
    ranks[order] = concat_ranges(np.zeros_like(group_sizes), group_sizes)
    return ranks


def _build_patterns(counts: DataFrame, policy: PackingPolicy) -> list[Pattern]:
    totals = aggregate(counts, ["size"], pieces="sum(pieces)")
    histogram = np.zeros(policy.window + 1, np.int64)
    for size, n_pieces in collect_bounded(totals, policy.window, "lengths"):
        histogram[size] = n_pieces
    solved, greedy = plan_patterns(histogram, policy.depth)
    sequence_counts = (
        sum(pattern.sequences for pattern in patterns) for patterns in (solved, greedy)
    )
    log.info("%d sequences were solved for and %d packed greedily", *sequence_counts)
    return solved + greedy


def _pieces(
    batches: Iterator[pa.RecordBatch], layout: _PackingLayout, window: int
) -> Iterator[Columns]:
    for id_buffers, chunk in iter_chunks(batches, "ids"):
        doc_tokens = chunk["doc_tokens"].to_numpy()
        rows, starts, positions = _place_pieces(chunk, layout, window)
        buffers_with_widths = zip(
            id_buffers, np.diff(id_buffers.offsets) // doc_tokens, strict=True
        )
        ids = np.concatenate(
            [
                np.frombuffer(buffer, f"<u{width}")
                for buffer, width in buffers_with_widths
            ],
            dtype="<u4",
        )
        bounds = np.append(lengths_to_offsets(doc_tokens)[rows] + starts, len(ids))
        yield {
            "doc_id": chunk["doc_id"].take(rows),
            "start": starts,
            "length": np.diff(bounds),
            "ids": binary_array(ids, 4 * bounds),
            "doc_tokens": doc_tokens[rows],
            "sequence_id": positions // window,
            "offset": positions % window,
        }


def _place_pieces(
    chunk: pa.RecordBatch, layout: _PackingLayout, window: int
) -> tuple[np.ndarray, ...]:
    """Return each piece's row index, start offset in that row and stream position, in order."""

    def get_column(name: str) -> np.ndarray:
        return chunk[name].to_numpy()

    counts = get_column("windows") + (get_column("tail") > 0)
    rows = np.repeat(np.arange(len(chunk)), counts)
    piece_indices = concat_ranges(np.zeros_like(counts), counts)
    lengths = np.minimum(
        get_column("doc_tokens")[rows] - piece_indices * window, window
    )
    window_ranks = (get_column("windows_before") + get_column("window_rank"))[
        rows
    ] + piece_indices
    tail_ranks = (get_column("tails_before") + get_column("tail_rank"))[rows]
    positions = layout.positions(
        lengths, np.where(lengths == window, window_ranks, tail_ranks)
    )

    capacity = window - positions % window
    to_split = np.flatnonzero(lengths > capacity)
    parents = np.insert(np.arange(len(rows)), to_split + 1, to_split)
    split_offsets = np.insert(
        np.zeros(len(rows), np.int64), to_split + 1, capacity[to_split]
    )
    return (
        rows[parents],
        piece_indices[parents] * window + split_offsets,
        positions[parents] + split_offsets,
    )
