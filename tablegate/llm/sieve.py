"""Prefilter document parts with Bloom filters to find duplicate candidates in a corpus.

Part hashes are partitioned into shards. Each shard streams its hashes through two Bloom filters:
a hash already in the seen-once filter is added to the seen-twice filter. Only parts that match
the seen-twice filter are returned, which gives every duplicate plus a few false positives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablegate.llm.arrays import list_array, mix64, lengths_to_offsets, run_offsets
from tablegate.llm.bloom import BloomFilter, bit_masks, word_indices
from tablegate.llm.tasks import (
    ROW_KEY_SCHEMA,
    Columns,
    iter_chunks,
    select_with_row_key,
    map_batches,
    row_keys,
    task_count,
)
from tablegate.llm.texts import Texts
from tablegate.operators.relational import aggregate, union_all
from tablegate.sources.scratch import materialize

FILTER_BYTES_SETTING = "spark.tablegate.llm.broadcastFilterBytes"
DEFAULT_FILTER_BYTES = 64 << 20

# A filter for this many hashes takes 64 MB. A larger corpus gets more shards, not larger filters.
MOST_KEYS_OF_A_SHARD = 30_000_000

_CHUNKS_PER_PACKET = 32
_PACKET_SCHEMA = "shard int, repeated boolean, size bigint, hashes array<bigint>, row_nos array<bigint>"


@dataclass(frozen=True)
class Parts:
    """The row index and hash of each part in a chunk of texts.

    ``describe`` maps the indices of selected parts to their row indices and output columns.
    """

    rows: np.ndarray
    hashes: np.ndarray
    describe: Callable[[np.ndarray], tuple[np.ndarray, Columns]]


def find_duplicate_candidates(
    docs: DataFrame, split: Callable[[Texts], Parts], schema: str
) -> DataFrame:
    """Return the row key and output columns of every part whose hash may occur more than once.

    The seen-twice filters are broadcast if their total size is within ``FILTER_BYTES_SETTING``.
    Otherwise each shard probes its own filter and the matching hashes are joined to the documents.
    """
    spark = docs.sparkSession
    rows = select_with_row_key(docs)
    shards = task_count(docs)
    packets = materialize(_build_hash_packets(rows, split, shards))
    num_keys = packets.selectExpr("coalesce(sum(size), 0)").first()[0]
    if num_keys > shards * MOST_KEYS_OF_A_SHARD:
        shards = num_keys // MOST_KEYS_OF_A_SHARD + 1
        packets = _reshard_packets(packets, shards)
    filters = materialize(_twice_seen(packets, shards, num_keys // shards))
    filter_bytes = filters.selectExpr("coalesce(sum(length(words)), 0)").first()[0]
    if filter_bytes <= int(
        spark.conf.get(FILTER_BYTES_SETTING, str(DEFAULT_FILTER_BYTES))
    ):
        probe = _broadcast_probe(filters, shards)
    else:
        rows, probe = (
            rows.join(_probe_in_shards(packets, filters, shards), "row_no"),
            _listed,
        )

    def select_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for texts, chunk in iter_chunks(batches):
            parts = split(texts)
            row_indices, columns = parts.describe(
                np.flatnonzero(probe(parts.hashes, chunk))
            )
            yield {**row_keys(chunk, row_indices), **columns}

    return map_batches(rows, select_candidates, f"{ROW_KEY_SCHEMA}, {schema}")


def _build_hash_packets(
    rows: DataFrame, split: Callable[[Texts], Parts], shards: int
) -> DataFrame:
    """Group hashes and row numbers into packets by shard and by whether the hash repeats locally."""

    def build_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        def hash_chunk(
            texts: Texts, chunk: pa.RecordBatch
        ) -> tuple[np.ndarray, np.ndarray]:
            parts = split(texts)
            return parts.hashes, chunk["row_no"].to_numpy()[parts.rows]

        for group in batched(
            (hash_chunk(*chunk) for chunk in iter_chunks(batches)), _CHUNKS_PER_PACKET
        ):
            yield _pack_hashes(*map(np.concatenate, zip(*group, strict=True)), shards)

    return map_batches(rows.select("row_no", "text"), build_packets, _PACKET_SCHEMA)


def _reshard_packets(packets: DataFrame, shards: int) -> DataFrame:
    """Repack the hashes for a new shard count without rereading the texts."""

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield _pack_hashes(
                _extract_hashes(batch), batch["row_nos"].flatten().to_numpy(), shards
            )

    return map_batches(packets.select("hashes", "row_nos"), repack, _PACKET_SCHEMA)


def _pack_hashes(hashes: np.ndarray, row_nos: np.ndarray, shards: int) -> Columns:
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    packet_ids = 2 * _assign_shards(hashes, shards) + (counts > 1)[inverse]
    order = np.argsort(packet_ids, kind="stable")
    offsets = run_offsets(packet_ids[order])
    distinct_ids = packet_ids[order[offsets[:-1]]]
    return {
        "shard": distinct_ids // 2,
        "repeated": distinct_ids % 2 == 1,
        "size": np.diff(offsets),
        "hashes": list_array(hashes[order].view(np.int64), offsets),
        "row_nos": list_array(row_nos[order], offsets),
    }


def _twice_seen(packets: DataFrame, shards: int, keys: int) -> DataFrame:
    """Build each shard's seen-twice Bloom filter, sized for ``keys`` hashes.

    Packets are deduplicated first, so even a hot hash is shuffled only once per packet.
    """

    def build_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        seen_once = BloomFilter.for_keys(keys)
        seen_twice = BloomFilter.for_keys(keys)
        shard = None
        for batch in batches:
            shard = batch["shard"][0].as_py()
            hashes, counts = np.unique(_extract_hashes(batch), return_counts=True)
            seen_twice.add(hashes[seen_once.holds(hashes) | (counts > 1)])
            seen_twice.add(_extract_hashes(batch.filter(batch["repeated"])))
            seen_once.add(hashes)
        if shard is not None:
            yield {"shard": [shard], "words": [seen_twice.folded().words.tobytes()]}

    dedup_expr = "if(repeated, array_distinct(hashes), hashes) AS hashes"
    partitioned = packets.selectExpr("shard", "repeated", dedup_expr).repartitionById(
        shards, "shard"
    )
    return map_batches(partitioned, build_filter, "shard int, words binary")


def _broadcast_probe(filters: DataFrame, shards: int) -> Callable:
    filters_by_shard = dict(filters.collect())
    words = [
        np.frombuffer(filters_by_shard.get(shard, bytes(8)), np.uint64)
        for shard in range(shards)
    ]
    sizes = np.array([len(shard_words) for shard_words in words])
    packed_filters = np.concatenate(words), lengths_to_offsets(sizes), sizes
    broadcast_filters = filters.sparkSession.sparkContext.broadcast(packed_filters)

    def probe(hashes: np.ndarray, _: pa.RecordBatch) -> np.ndarray:
        all_words, offsets, lengths = broadcast_filters.value
        shard = _assign_shards(hashes, shards)
        return (
            bit_masks(hashes)
            & ~all_words[offsets[shard] + word_indices(hashes, lengths[shard])]
            == 0
        )

    return probe


def _probe_in_shards(packets: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """Return each row's candidate hashes. Hashes already marked as repeated skip the probe."""

    def probe_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        seen_twice = None
        for batch in batches:
            seen_twice = seen_twice or BloomFilter(
                np.frombuffer(batch["words"][0].as_py(), np.uint64)
            )
            is_candidate = seen_twice.holds(_extract_hashes(batch))
            yield {
                name: batch[name].flatten().filter(is_candidate)
                for name in ("row_nos", "hashes")
            }

    partitioned = union_all([filters, packets.where("NOT repeated")]).repartitionById(
        shards, "shard"
    )
    filter_first = partitioned.sortWithinPartitions(partitioned["words"].isNull())
    probed = map_batches(filter_first, probe_shard, "row_nos bigint, hashes bigint")
    known_duplicates = packets.where("repeated").selectExpr(
        "inline(arrays_zip(row_nos, hashes))"
    )
    candidates = probed.unionByName(known_duplicates).toDF("row_no", "hash")
    return aggregate(candidates, ["row_no"], hashes="collect_set(hash)")


def _listed(hashes: np.ndarray, chunk: pa.RecordBatch) -> np.ndarray:
    return np.isin(hashes, _extract_hashes(chunk))


def _extract_hashes(batch: pa.RecordBatch) -> np.ndarray:
    return batch["hashes"].flatten().to_numpy().view(np.uint64)


def _assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (mix64(hashes) % np.uint64(shards)).astype(np.int64)
