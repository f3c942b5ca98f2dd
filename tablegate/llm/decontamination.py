"""Find and remove text that overlaps benchmark items from training documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from functools import partial
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablegate.llm.arrays import (
    span_mask,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    true_spans,
)
from tablegate.llm.automaton import SuffixAutomaton
from tablegate.llm.tasks import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    SPANS_TYPE,
    Columns,
    annotate,
    iter_chunks,
    get_or_build_cached,
    select_with_row_key,
    map_batches,
    row_keys,
)
from tablegate.llm.texts import ALPHANUMERIC, Spans, Texts
from tablegate.llm.window_filter import MAX_PARTS, PartFilter, WindowFilter
from tablegate.operators.relational import aggregate, union_all
from tablegate.operators.running import with_running_aggregates, sum_before
from tablegate.operators.skew import with_join_hint, join_salted
from tablegate.session import collect_bounded
from tablegate.sources.scratch import materialize, materialize_result

WINDOW_WORDS = 13
COVERAGE_LIMIT = Fraction(1, 20)

# An automaton built from this much benchmark text uses about 150 MB of Python worker memory.
AUTOMATON_TEXT_BYTES = 2 << 20

# Number of benchmark parts whose filters are probed in a single corpus scan.
_PARTS_PER_SCAN = MAX_PARTS

# A part's passages are matched in shards of this size, with its items replicated to each shard.
_SHARE_BYTES = 32 << 20
_ITEMS_FIRST_SORT_KEYS = ["part", "share", "is_passage"]

_PASSAGES_SCHEMA = f"{ROW_KEY_SCHEMA}, part bigint, first bigint, text binary"
_HITS_SCHEMA = f"""{ROW_KEY_SCHEMA},
    hits struct<spans: array<array<bigint>>, item_ids: array<string>, longest: bigint>"""
_RESULT_SCHEMA = f"""
    n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>,
    contaminated boolean, removed {SPANS_TYPE}, text string"""


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    coverage_limit: Fraction = COVERAGE_LIMIT,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Match every document against a ``benchmark`` with ``item_id`` and ``text`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word
    is a hit if it is in a sequence that matches ``window`` consecutive words of an item, or all
    words of a shorter item. The result has ``n_words``, ``n_hit``, ``longest_match`` (in words),
    and the distinct matched ``item_ids``, sorted as strings. ``removed`` holds the byte spans of
    the hits, which are stripped from ``text``. A document is ``contaminated``, and should be
    dropped entirely, if it has hits and they cover at least ``coverage_limit`` of its words. Null
    text has no words, in a document or an item. Items with a null id match but are not listed.

    A benchmark that fits in ``automaton_text_bytes`` needs one scan and no shuffle. A larger one
    is split into parts of that size, with the same result. Only the last part is broadcast. Every
    other part is co-partitioned with the passages that pass its n-gram filter, and its hits are
    joined back to the documents. All filters and automata are built on the executors.
    """
    items = _partition_benchmark(benchmark, automaton_text_bytes)
    last_part = items.selectExpr("coalesce(max(part), 0)").first()[0]
    earlier_hits = (
        materialize_result(
            lambda: _find_earlier_part_hits(docs, items, last_part, window)
        )
        if last_part
        else None
    )
    broadcast_items = docs.sparkSession.sparkContext.broadcast(
        items.where(f"part = {last_part}").toArrow()
    )

    def compute(texts: Texts, chunk: pa.RecordBatch) -> Columns:
        words = _words(texts)
        hits = get_or_build_cached(
            _BenchmarkIndex, broadcast_items.value, window
        ).search(words)
        for row, row_hits in enumerate(
            chunk["earlier"].to_pylist() if last_part else ()
        ):
            for part_hits in row_hits or ():
                hits[row].add(**part_hits)
        return _build_contamination_columns(
            texts, words, [hits[row] for row in range(len(texts))], coverage_limit
        )

    return annotate(docs, compute, _RESULT_SCHEMA, carry, earlier_hits)


@dataclass
class _Hits:
    """Benchmark matches in one document. ``spans`` are word offsets."""

    spans: list[list[int]] = field(default_factory=list)
    item_ids: set[str] = field(default_factory=set)
    longest: int = 0

    def add(
        self, spans: list[list[int]], item_ids: Sequence[str], longest: int
    ) -> None:
        self.spans += spans
        self.item_ids.update(item_ids)
        self.longest = max(self.longest, longest)


class _BenchmarkIndex:
    """Vocabulary and suffix automaton for a set of benchmark items."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = _item_words(items)
        encoded = words.contents().dictionary_encode()
        tokens = encoded.indices.to_numpy().tolist()
        sequences = [tokens[start:end] for start, end in pairwise(words.offsets)]
        self._window = window
        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary = encoded.dictionary
        self._shortest = min([window, *filter(None, map(len, sequences))])
        self._automaton = SuffixAutomaton(sequences, window)

    def search(self, words: Spans) -> defaultdict[int, _Hits]:
        """Return the hits in each text, keyed by row index."""
        hits: defaultdict[int, _Hits] = defaultdict(_Hits)
        for row, word_offset, tokens in self._stretches(words):
            spans, states, longest = [], set(), 0
            for start, end, state, match_length in self._automaton.windows(tokens):
                window_size = end - start
                while spans and spans[-1][1] > word_offset + start:
                    start = min(start, spans.pop()[0] - word_offset)
                spans.append([word_offset + start, word_offset + end])
                states.add(state)
                longest = max(
                    longest,
                    match_length if match_length >= self._window else window_size,
                )
            if spans:
                items = {
                    item for state in states for item in self._automaton.items_of[state]
                }
                hits[row].add(
                    spans, {self._item_ids[item] for item in items} - {None}, longest
                )
        return hits

    def _stretches(self, words: Spans) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (row, word offset, tokens) for each in-vocabulary run long enough to match.

        An out-of-vocabulary word would only reset the automaton to its initial state.
        """
        tokens = (
            pc.index_in(words.contents(), self._vocabulary).fill_null(-1).to_numpy()
        )
        tokens = np.insert(tokens, words.offsets[1:], -1)
        row_offsets = words.offsets + np.arange(len(words.offsets))
        starts, ends = true_spans(tokens >= 0)
        long_enough = ends - starts >= self._shortest
        starts = starts[long_enough]
        ends = ends[long_enough]
        rows = np.searchsorted(row_offsets, starts, "right") - 1
        for row, word_offset, start, end in np.c_[
            rows, starts - row_offsets[rows], starts, ends
        ].tolist():
            yield row, word_offset, tokens[start:end].tolist()


def _words(texts: Texts) -> Spans:
    return texts.lowered().words(ALPHANUMERIC)


def _item_words(items: pa.Table) -> Spans:
    return _words(Texts.of(items["text"].combine_chunks()))


def _partition_benchmark(benchmark: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each item to a ``part``. A part exceeds ``part_bytes`` by at most one item."""
    columns = ["item_id", "text"]
    items = benchmark.selectExpr(
        *(f"CAST({name} AS string) AS {name}" for name in columns)
    )
    size_expr = "octet_length(concat_ws(' ', item_id, text))"
    with_offsets = with_running_aggregates(
        items.where("text <> ''").distinct(), [], columns, before=sum_before(size_expr)
    )
    return materialize(
        with_offsets.selectExpr(*columns, f"before DIV {part_bytes} AS part")
    )


def _find_earlier_part_hits(
    docs: DataFrame, items: DataFrame, last_part: int, window: int
) -> DataFrame:
    """Return the hits from all parts before ``last_part``, grouped by row key."""
    items_per_scan = (
        items.where(items["part"].isin(*part_ids))
        for part_ids in batched(range(last_part), _PARTS_PER_SCAN)
    )
    passages = union_all(
        _extract_candidate_passages(docs, _build_window_filter(scan_items, window))
        for scan_items in items_per_scan
    )
    hits = map_batches(
        _colocate_passages_with_items(passages, items),
        partial(_find_hits, window=window),
        _HITS_SCHEMA,
    )
    return aggregate(hits, ROW_KEY, earlier="collect_set(hits)")


def _build_window_filter(items: DataFrame, window: int) -> WindowFilter:
    """Build the filter for the parts in one scan. Only the filter is collected to the driver."""
    # A word and its trailing separator take at least two bytes.
    part_sizes = aggregate(
        items, ["part"], most_words="sum(octet_length(text) + 1) DIV 2"
    )
    num_parts, max_words = part_sizes.selectExpr("count(*)", "max(most_words)").first()

    def build_part_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for (part,), part_batches in _group_sorted_batches(batches, ["part"]):
            part_filter = PartFilter.of(
                _item_words(pa.Table.from_batches(part_batches)), window, max_words
            )
            yield {
                "part": [part],
                "sizes": [part_filter.sizes],
                "bits": [part_filter.bits],
            }

    by_part = items.repartition(num_parts + 1, "part").sortWithinPartitions("part")
    filters = map_batches(
        by_part, build_part_filters, "part bigint, sizes array<int>, bits binary"
    )
    rows = collect_bounded(filters, MAX_PARTS, "filters")
    return WindowFilter({part: PartFilter(*filter_args) for part, *filter_args in rows})


def _extract_candidate_passages(docs: DataFrame, windows: WindowFilter) -> DataFrame:
    """Materialize the passages that pass each part's filter, with their ``first`` word offset."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(windows)

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for texts, chunk in iter_chunks(batches):
            words = _words(texts)
            for part, passages in broadcast_filter.value.passages(words):
                rows = offsets_to_row_indices(passages.offsets)
                yield {
                    **row_keys(chunk, rows),
                    "part": np.full(len(rows), part),
                    "first": np.searchsorted(words.starts, passages.starts)
                    - words.offsets[rows],
                    "text": passages.contents(),
                }

    candidates = map_batches(
        select_with_row_key(docs), extract_passages, _PASSAGES_SCHEMA
    )
    try:
        return materialize(
            candidates.selectExpr("*", "monotonically_increasing_id() AS serial")
        )
    finally:
        broadcast_filter.unpersist()


def _colocate_passages_with_items(passages: DataFrame, items: DataFrame) -> DataFrame:
    """Shard each part's passages and replicate its items. Parts without passages are skipped."""
    num_shards_expr = f"sum(octet_length(text)) DIV {_SHARE_BYTES} + 1"
    part_stats = materialize(
        aggregate(passages, ["part"], shares=num_shards_expr, size="count(*)")
    )
    sharded_passages = join_salted(
        passages, part_stats, ["part"], sizes=part_stats, salt="serial"
    ).selectExpr(
        *("part", "pmod(xxhash64(serial), shares) AS share", "1 AS is_passage"),
        *(*ROW_KEY, "first", "text"),
    )
    replicated_items = items.join(with_join_hint(part_stats), "part").selectExpr(
        *("part", "explode(sequence(0L, shares - 1)) AS share", "0 AS is_passage"),
        *("item_id", "binary(text) AS text"),
    )
    num_partitions = part_stats.selectExpr("coalesce(sum(shares), 1)").first()[0]
    colocated = union_all([replicated_items, sharded_passages]).repartition(
        num_partitions, "part", "share"
    )
    return colocated.sortWithinPartitions(*_ITEMS_FIRST_SORT_KEYS)


def _find_hits(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[Columns]:
    items = None
    for (*_, is_passage), group_batches in _group_sorted_batches(
        batches, _ITEMS_FIRST_SORT_KEYS
    ):
        if is_passage:
            yield from _search_passages(group_batches, _BenchmarkIndex(items, window))
        else:
            items = pa.Table.from_batches(group_batches)


def _search_passages(
    passages: Iterable[pa.RecordBatch], index: _BenchmarkIndex
) -> Iterator[Columns]:
    for texts, chunk in iter_chunks(passages):
        hits, word_offsets = index.search(_words(texts)), chunk["first"].to_numpy()
        hit_records = [
            (
                np.add(hit.spans, word_offsets[row]).tolist(),
                sorted(hit.item_ids),
                hit.longest,
            )
            for row, hit in hits.items()
        ]
        yield {**row_keys(chunk, list(hits)), "hits": hit_records}


def _group_sorted_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[list[int], Iterator[pa.RecordBatch]]]:
    """Group rows into (key, batches) pairs. The input must be sorted by the integer ``keys``."""
    slices = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(
            run_offsets(*(batch[name].to_numpy() for name in keys))
        )
    )
    return groupby(
        slices, lambda batch_slice: [batch_slice[name][0].as_py() for name in keys]
    )


def _build_contamination_columns(
    texts: Texts, words: Spans, hits: list[_Hits], limit: Fraction
) -> Columns:
    span_counts = np.array([len(hit.spans) for hit in hits])
    spans = np.array([span for hit in hits for span in hit.spans], np.int64).reshape(
        -1, 2
    )
    starts, ends = spans.T + np.repeat(words.offsets[:-1], span_counts)
    n_words = words.counts()
    n_hit = row_sums(span_mask(len(words), starts, ends), words.offsets)
    removed = texts.spans(
        span_mask(len(texts.raw), words.starts[starts], words.ends[ends - 1])
    )
    return {
        "n_words": n_words,
        "n_hit": n_hit,
        "longest_match": [hit.longest for hit in hits],
        "item_ids": [sorted(hit.item_ids) for hit in hits],
        "contaminated": (n_hit > 0)
        & (n_hit * limit.denominator >= n_words * limit.numerator),
        "removed": removed.column(),
        "text": removed.remainder().column(),
    }
