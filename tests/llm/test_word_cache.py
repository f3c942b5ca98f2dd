"""Test that the word cache matches the encoder despite hash collisions and oversized entries."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablegate.llm.texts import Texts
from tablegate.llm.word_cache import WordCache

WORD_PREFIXES = st.sampled_from([b"", b"\0", b"a" * 29, b"b" * 13])
WORDS = st.builds(
    bytes.__add__,
    WORD_PREFIXES,
    st.lists(st.sampled_from(b"\0ab!"), max_size=4).map(bytes),
)


def ids_by_hand(word):
    return [len(word), *word.replace(b"a", b"")] if word.strip(b"!") else []


def make_recording_cache(num_slots):
    def encode(words):
        encoded_words.extend(words)
        return [np.array(ids_by_hand(word), np.int32).tobytes() for word in words]

    encoded_words = []
    return WordCache(encode, num_slots), encoded_words


def lookup_token_ids(cache, words):
    ids, offsets = cache.ids_of(Texts.of(pa.array(words, pa.binary())))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.lists(WORDS, max_size=12), max_size=5), st.sampled_from([1, 3, 64]))
def test_cached_token_ids_match_encoder(batches, num_slots):
    cache, _ = make_recording_cache(num_slots)
    for words in batches * 2:
        assert lookup_token_ids(cache, words) == list(map(ids_by_hand, words))


def test_only_words_exceeding_slot_capacity_are_reencoded():
    cacheable = [b"a" * 31, b"b" * 14]
    oversized = [b"a" * 32, b"b" * 15]
    cache, encoded_words = make_recording_cache(1024)
    for _ in range(2):
        lookup_token_ids(cache, (cacheable + oversized) * 3)
    assert encoded_words == cacheable + oversized + oversized
