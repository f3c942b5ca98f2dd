"""Cache token ids per word, since tokenization is slow and most words in a text recur often."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tablegate.llm.arrays import (
    binary_array,
    chained,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from tablegate.llm.texts import Texts
from tablegate.sources.filesystem import Location

# Each entry is 96 bytes, so a full cache uses about 100 MB per Python worker.
CACHED_WORDS = 1 << 20

# Key layout: the word's bytes, with length + 1 in the last byte. Value layout: id count, then ids.
_KEY_BYTES = 32
_MAX_IDS_PER_WORD = 15
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255).view(np.uint64)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from a local path or a URI."""
    return (Location(spark, path) if ":/" in path else Path(path)).read_bytes()


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file to the executors."""
    return spark.sparkContext.broadcast(read_file(spark, path))


class WordCache:
    """Caches the result of ``encode`` for each word: its token ids as packed 32-bit integers.

    The cache is direct-mapped by word hash, so its size is fixed and lookups are vectorized.
    Lookups compare the full word, not just its hash. Words with too many bytes or token ids to fit
    in a slot are re-encoded in every chunk.
    """

    def __init__(
        self, encode: Callable[[Texts], Iterable[bytes]], most_words: int | None = None
    ) -> None:
        capacity = most_words or CACHED_WORDS
        self._encode = encode
        self._keys = np.zeros((capacity, _KEY_BYTES // 8), np.uint64)
        self._entries = np.zeros((capacity, 1 + _MAX_IDS_PER_WORD), np.int32)
        self._was_used = np.zeros(capacity, bool)

    def ids_of(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word offsets into them."""
        dict_encoded = words.column().dictionary_encode()
        keys, key_fits = _build_cache_keys(Texts.of(dict_encoded.dictionary))
        slots = (mix64(reduce(chained, keys.T)) % len(self._keys)).view(np.int64)
        is_hit = key_fits & reduce(
            np.logical_and, (self._keys.take(slots, axis=0) == keys).T
        )
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        cached_ids = self._recall(slots[hits])
        new_ids = self._encode(Texts.of(dict_encoded.dictionary.take(misses)))
        if not isinstance(new_ids, Texts):
            new_ids = Texts.of(pa.array(new_ids, pa.large_binary()))
        self._remember(slots[misses], keys[misses], key_fits[misses], new_ids)

        positions = np.empty(len(keys), np.int64)
        positions[np.append(hits, misses)] = np.arange(len(keys))
        combined_ids = pa.concat_arrays([cached_ids, new_ids.column()])
        packed = Texts.of(combined_ids.take(positions[dict_encoded.indices.to_numpy()]))
        return np.frombuffer(packed.raw, np.int32), packed.offsets // 4

    def _recall(self, slots: np.ndarray) -> pa.Array:
        self._was_used[slots] = True
        entries = self._entries.take(slots, axis=0)
        ids = entries.take(_flat_id_indices(np.arange(len(slots)), entries[:, 0]))
        return binary_array(ids, 4 * lengths_to_offsets(entries[:, 0]))

    def _remember(
        self, slots: np.ndarray, keys: np.ndarray, key_fits: np.ndarray, ids: Texts
    ) -> None:
        """Insert the first cacheable new word for each slot, using second-chance eviction."""
        counts = np.diff(ids.offsets) // 4
        cacheable = np.flatnonzero(
            key_fits & (counts <= _MAX_IDS_PER_WORD) & ~self._was_used[slots]
        )
        self._was_used[slots] = False
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        selected = cacheable[first_indices]
        selected_ids = np.frombuffer(ids.raw, np.int32)[
            concat_ranges(ids.offsets[selected] // 4, counts[selected])
        ]
        self._keys[target_slots], self._entries[target_slots, 0] = (
            keys[selected],
            counts[selected],
        )
        self._entries.put(
            _flat_id_indices(target_slots, counts[selected]), selected_ids
        )


def _build_cache_keys(words: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's cache key as uint64 values, and a mask of the words that fit in a key."""
    padded = words.raw + bytes(_KEY_BYTES)
    lengths = np.minimum(np.diff(words.offsets), _KEY_BYTES)
    sliding_windows = np.ndarray(
        len(words.raw) + 1, f"V{_KEY_BYTES}", padded, strides=(1,)
    )
    keys = (
        sliding_windows[words.offsets[:-1]].view(np.uint64).reshape(-1, _KEY_BYTES // 8)
    )
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths + 1
    return keys, lengths < _KEY_BYTES


def _flat_id_indices(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the indices of the given rows' token ids in the flattened entry table."""
    return concat_ranges(rows * (1 + _MAX_IDS_PER_WORD) + 1, counts)
