"""Compute exact counts of frequent phrases using sample-based candidates (Toivonen 1996).

Phrases that are frequent in a sample become candidates. A full pass counts the candidates and their
negative border: every non-candidate word, and every non-candidate n-gram whose two (n-1)-grams are
both candidates. No other phrase can be frequent unless one on the border is. Such misses are added
to the candidates and another pass counts the new border phrases, until there are no more misses.
Most long phrases in a corpus occur only once and are never shuffled.

The candidates are broadcast as a Bloom filter of bounded size. A false positive is just an extra
candidate, and phrases are counted by their text. An unrepresentative sample or a saturated filter
therefore adds work but does not affect the counts.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from tablegate.errors import ConfigurationError
from tablegate.llm.arrays import (
    chained,
    list_array,
    mix64,
    offsets_to_row_indices,
    run_offsets,
    run_starts,
)
from tablegate.llm.bloom import BloomFilter, bit_masks, word_indices
from tablegate.llm.shingles import word_hashes
from tablegate.llm.tasks import (
    VALID_TEXT,
    Columns,
    iter_chunks,
    ensure_parallelism,
    map_batches,
)
from tablegate.llm.texts import Texts, byte_class
from tablegate.operators.relational import aggregate, union_all
from tablegate.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

UNKNOWN_LANGUAGE = "und"

# Phrases never span these delimiters. Spaces and tabs only separate words within a phrase.
_BREAKS = b".,;:!?\n\v\f\r"
_IS_BREAK = byte_class(_BREAKS)
_IS_LETTER = byte_class(_BREAKS + b" \t", negated=True)

# Lower the sample's count threshold by this factor so that fewer frequent phrases are missed.
_SAMPLE_THRESHOLD_FACTOR = 0.8
_SAMPLE_BUCKETS = 1 << 32
_MIN_FILTER_KEYS = 1 << 12

_PACKET_SCHEMA = "lang string, shard int, count bigint, phrases string"
_CHUNKS_PER_AGGREGATION = 6

_MATCH_ALL_FILTER = BloomFilter(~np.zeros(1, np.uint64))


@dataclass(frozen=True)
class MiningConfig:
    """Phrase mining settings. ``sample_share`` and ``filter_keys`` only affect performance.

    ``filter_keys`` caps the capacity of the candidate Bloom filter. The default fits in 32 MB.
    """

    least_count: int = 10
    most_words: int = 3
    sample_share: float = 0.25
    filter_keys: int = 16_000_000

    def __post_init__(self) -> None:
        if self.least_count < 1 or self.most_words < 2 or self.filter_keys < 1:
            raise ConfigurationError(
                "phrases occur at least once and may have at least two words"
            )
        if not 0 <= self.sample_share <= 1:
            raise ConfigurationError("the sample's share lies between 0 and 1")


def frequent_phrases(
    docs: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Materialize the ``lang``, ``phrase``, ``n_words`` and ``count`` of all frequent phrases.

    Texts have A-Z lowercased and are split into segments at ``.,;:!?`` and line breaks. A phrase
    is a run of consecutive words in a segment, joined by single spaces. Every occurrence counts,
    including overlapping ones and those in duplicate rows. The empty phrase holds the total word
    count. Counts are grouped by ``lang``, with null mapped to ``und``. Null text has no words.
    """
    lang_expr = (
        f"coalesce(make_valid_utf8(CAST(lang AS string)), '{UNKNOWN_LANGUAGE}') AS lang"
    )
    texts = ensure_parallelism(
        docs.selectExpr("doc_id", lang_expr, f"{VALID_TEXT} AS text")
    )
    previous_candidates = None
    candidates = _build_candidate_filter(texts, config)
    results = []
    for pass_no in count(1):
        results.append(
            _count_candidates(
                texts,
                candidates,
                previous_candidates,
                config.most_words,
                config.least_count,
            )
        )
        extensible = results[-1].where(f"n_words BETWEEN 1 AND {config.most_words - 1}")
        previous_candidates = candidates
        candidates = _extend_candidate_filter(candidates, extensible)
        if np.array_equal(previous_candidates.words, candidates.words):
            log.info("the negative border held in pass %d", pass_no)
            return union_all(results)


class _TokenizedChunk:
    """The words in a chunk of texts, with hashes of the phrases starting at each word."""

    def __init__(self, texts: Texts, languages: pa.Array) -> None:
        self.words = texts.lowered().words(_IS_LETTER)
        self._languages, self._rows = languages.cast(
            pa.binary()
        ), offsets_to_row_indices(self.words.offsets)
        is_segment_start = np.zeros(len(self.words) + 1, bool)
        is_segment_start[
            np.searchsorted(self.words.starts, np.flatnonzero(texts.flags(_IS_BREAK)))
        ] = True
        is_segment_start[self.words.offsets] = True
        self._is_followed = ~is_segment_start[1:-1]
        seeds = np.fromiter(
            map(xxh3_64_intdigest, self._languages.to_pylist()), np.uint64
        )
        self._hashes = [mix64(chained(seeds[self._rows], word_hashes(self.words)))]
        self._spellings = self.words.contents().cast(pa.binary())

    def hashes(self, size: int) -> np.ndarray:
        while (num_cached := len(self._hashes)) < size:
            self._hashes.append(
                mix64(chained(self._hashes[-1][:-1], self._hashes[0][num_cached:]))
            )
        return self._hashes[size - 1]

    def within_border(self, candidates: BloomFilter) -> Iterator[np.ndarray]:
        """Yield a start-position mask of candidate and negative-border n-grams for n = 1, 2, ..."""
        should_count = np.ones(len(self.words), bool)
        for size in count(1):
            yield should_count
            is_candidate = should_count.copy()
            is_candidate[should_count] = candidates.holds(
                self.hashes(size)[should_count]
            )
            should_count = (
                is_candidate[:-1] & is_candidate[1:] & self._is_followed[size - 1 :]
            )

    def phrases(self, starts: np.ndarray, size: int) -> pa.RecordBatch:
        """Return ``lang``, ``hash`` and ``phrase`` for the n-grams at the given word offsets."""
        words = (self._spellings.take(starts + offset) for offset in range(size))
        columns = {
            "lang": self._languages.take(self._rows[starts]),
            "hash": self.hashes(size)[starts],
            "phrase": pc.binary_join_element_wise(*words, b" "),
        }
        return pa.record_batch(columns)

    def empty_phrases(self) -> Columns:
        """Return one packed row per language, with its total word count under the empty phrase."""
        languages = self._languages.dictionary_encode()
        lang = languages.dictionary
        word_counts = np.zeros(len(languages.dictionary), np.int64)
        np.add.at(word_counts, languages.indices.to_numpy(), self.words.counts())
        return {
            "lang": lang,
            "shard": [0] * len(lang),
            "count": word_counts,
            "phrases": [""] * len(lang),
        }


def _build_count_packets(occurrences: pa.RecordBatch, num_shards: int) -> Columns:
    """Count phrases and pack them, newline-delimited, into one row per language, shard and count.

    One row per phrase would increase the shuffle size by about 50%.
    """
    hashes = occurrences["hash"].to_numpy()
    phrases = occurrences["phrase"]
    languages = occurrences["lang"].dictionary_encode()
    phrase_indices, counts = _count_occurrences(
        hashes, languages.indices.to_numpy(), phrases
    )
    lang = languages.indices.to_numpy()[phrase_indices]
    shard = (hashes[phrase_indices] % num_shards).astype(np.int32)
    order = np.argsort((counts * len(languages.dictionary) + lang) * num_shards + shard)
    offsets = run_offsets(lang[order], shard[order], counts[order])
    first_in_group = order[offsets[:-1]]
    return {
        "lang": languages.dictionary.take(lang[first_in_group]),
        "shard": shard[first_in_group],
        "count": counts[first_in_group],
        "phrases": pc.binary_join(
            list_array(phrases.take(phrase_indices[order]), offsets), b"\n"
        ),
    }


def _count_occurrences(
    hashes: np.ndarray, languages: np.ndarray, phrases: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each phrase, and the phrase's count.

    Sorting by hash uses far less memory than a hash table of the texts. Adjacent phrases are
    compared as text, so a hash collision at worst produces partial counts that are summed later.
    """
    order = np.argsort(hashes)
    is_run_start = run_starts(hashes[order], languages[order])
    same_hash_indices = np.flatnonzero(~is_run_start)
    is_collision = pc.not_equal(
        phrases.take(order[same_hash_indices]),
        phrases.take(order[same_hash_indices - 1]),
    )
    is_run_start[same_hash_indices] = is_collision.to_numpy(zero_copy_only=False)
    return order[is_run_start], np.diff(np.flatnonzero(is_run_start), append=len(order))


def _build_candidate_filter(texts: DataFrame, config: MiningConfig) -> BloomFilter:
    """Build a Bloom filter of the sample's frequent phrases, with 2x capacity to allow for misses.

    Maximum-length phrases are counted whether they are candidates or on the negative border, so
    they are skipped in the sample.
    """
    sample_predicate = f"pmod(xxhash64(doc_id), {_SAMPLE_BUCKETS}) < {round(config.sample_share * _SAMPLE_BUCKETS)}"
    min_count = max(
        1, int(config.least_count * config.sample_share * _SAMPLE_THRESHOLD_FACTOR)
    )
    with scratch_scope():
        sample_counts = _count_candidates(
            texts.where(sample_predicate),
            _MATCH_ALL_FILTER,
            None,
            config.most_words - 1,
            min_count,
        )
        capacity = min(2 * sample_counts.count() + _MIN_FILTER_KEYS, config.filter_keys)
        return _extend_candidate_filter(
            BloomFilter.for_keys(capacity), sample_counts.where("n_words > 0")
        )


def _count_candidates(
    texts: DataFrame,
    candidates: BloomFilter,
    previous_candidates: BloomFilter | None,
    max_words: int,
    min_count: int,
) -> DataFrame:
    """Count the candidates and their negative border, skipping phrases counted in prior passes."""
    broadcast_filters = texts.sparkSession.sparkContext.broadcast(
        (candidates, previous_candidates)
    )
    num_shards = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        current, previous = broadcast_filters.value
        for group in batched(iter_chunks(batches), _CHUNKS_PER_AGGREGATION):
            phrases_by_size: dict[int, list[pa.Table]] = {
                size: [] for size in range(1, max_words + 1)
            }
            for tokenized in (
                _TokenizedChunk(chunk_texts, chunk["lang"])
                for chunk_texts, chunk in group
            ):
                masks = tokenized.within_border(current)
                if previous is None:
                    yield tokenized.empty_phrases()
                else:
                    masks = map(np.greater, masks, tokenized.within_border(previous))
                for size in phrases_by_size:
                    phrases_by_size[size].append(
                        tokenized.phrases(np.flatnonzero(next(masks)), size)
                    )
            while phrases_by_size:
                yield _build_count_packets(
                    pa.concat_batches(phrases_by_size.popitem()[1]), num_shards
                )

    packed_counts = map_batches(
        texts.select("lang", "text"), count_partition, _PACKET_SCHEMA
    )
    repartitioned = packed_counts.repartitionById(num_shards, "shard")
    partial_counts = repartitioned.selectExpr(
        "*", r"explode(split(phrases, '\n')) AS phrase"
    )
    totals = aggregate(partial_counts, ["shard", "lang", "phrase"], count="sum(count)")
    n_words_expr = "IF(phrase = '', 0, size(split(phrase, ' '))) AS n_words"
    phrases = totals.where(f"count >= {min_count}").selectExpr(
        "lang", "phrase", n_words_expr, "count"
    )
    try:
        return materialize(phrases)
    finally:
        broadcast_filters.destroy()


def _extend_candidate_filter(
    candidates: BloomFilter, phrases: DataFrame
) -> BloomFilter:
    """Add ``phrases`` to a copy of the filter. Only filter bits are collected to the driver."""
    num_filter_words = len(candidates.words)

    def compute_filter_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for texts, chunk in iter_chunks(batches, "phrase"):
            tokenized = _TokenizedChunk(texts, chunk["lang"])
            sizes = tokenized.words.counts()
            starts = tokenized.words.offsets[:-1]
            for size in np.unique(sizes):
                hashes = tokenized.hashes(size)[starts[sizes == size]]
                bits = bit_masks(hashes).view(np.int64)
                yield {"word": word_indices(hashes, num_filter_words), "bits": bits}

    entries = map_batches(
        phrases.select("lang", "phrase"), compute_filter_bits, "word int, bits bigint"
    )
    merged = aggregate(entries, ["word"], bits="bit_or(bits)").toArrow()
    filter_words = candidates.words.copy()
    filter_words[merged["word"].to_numpy()] |= merged["bits"].to_numpy().view(np.uint64)
    return BloomFilter(filter_words)
