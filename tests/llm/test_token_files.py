"""Test Simple-8b with known values and round trips, and token files against `tokenizers`."""

import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tablegate.errors import StoreError
from tablegate.llm import plans, simple8b, word_cache
from tablegate.llm.byte_bpe import TextEncoder
from tablegate.llm.token_files import read_token_files, write_token_files
from tablegate.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_multiset_equal,
    documents,
    generate_prose,
    read_table_rows,
    make_texts,
    add_conflicting_columns,
)

TOKENIZER = resolve_tokenizer_path(plans.BYTE_BPE)

EDGE_CASE_FRAGMENTS = [
    *"ab Z1.'\n\t\r\0\x1c\x85\xa0é😀　 ",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.text(max_size=30) | st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30
).map("".join)


@cache
def encoders(path):
    return TextEncoder(Path(path).read_bytes()), Tokenizer.from_file(path)


def encode_token_id_bytes(text):
    ids = encoders(TOKENIZER)[1].encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 0], "<u4").tobytes()


def test_simple8b_packs_expected_words():
    packed = simple8b.pack(
        np.array([0] * 240 + [1, 2, 3, 4, 4095] + [70_000], np.uint32)
    )
    word_5x12_bits = 11 << 60 | 4095 << 48 | 4 << 36 | 3 << 24 | 2 << 12 | 1
    assert packed.words.tolist() == [0, word_5x12_bits, 15 << 60 | simple8b.ESCAPE]
    assert packed.escaped.tolist() == [70_000]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=8))
def test_simple8b_round_trips_in_full_and_per_block(runs):
    rng = np.random.default_rng(0)
    values = [
        value for bits, count in runs for value in rng.integers(2**bits, size=count)
    ]
    packed = simple8b.pack(np.array(values, np.uint32))
    assert simple8b.unpack(packed).tolist() == values
    for block, start in enumerate(range(0, len(values), simple8b.BLOCK_SIZE)):
        expected = values[start : start + simple8b.BLOCK_SIZE]
        assert simple8b.unpack(packed, block, block + 1).tolist() == expected


@pytest.mark.parametrize("name", [plans.BYTE_BPE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
@example(["a ", " b", "", "c\n\n d\xa0 e"])
def test_cached_word_encoding_matches_full_text_encoding(name, texts):
    encoder, reference = encoders(resolve_tokenizer_path(name))
    ids, offsets = encoder.encode(make_texts(*texts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(word_cache, "CACHED_WORDS", 50)
    encoder, reference = encoders.__wrapped__(TOKENIZER)
    for text in (generate_prose(seed, 300) for seed in range(3)):
        assert (
            encoder.encode(make_texts(text))[0].tolist() == reference.encode(text).ids
        )
        assert 0 < encoder._cache._keys.any(axis=1).sum() <= 50


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path, at_any_size):
    rows = [
        (i * 37 % 101, generate_prose(i, 5 * i)) for i in range(101)
    ] + EDGE_CASE_ROWS
    output_dir = str(tmp_path / "token files")
    docs_df = add_conflicting_columns(documents(spark, rows))
    write_token_files(docs_df, output_dir, TOKENIZER, end_id=0, frame_tokens=100)
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in actual] == sorted(
        i for i, _ in rows if i is not None
    ) + [None] * 3
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]
    assert_multiset_equal(
        [(row.doc_id, bytes(row.ids)) for row in actual],
        [(i, encode_token_id_bytes(text)) for i, text in rows],
    )


def test_ignores_orphan_files_and_detects_corruption(spark, tmp_path):
    docs_df = documents(spark, [(1, "one"), (2, "two")])
    write_token_files(docs_df, str(tmp_path), TOKENIZER, end_id=0)
    (token_file,) = tmp_path.glob("*.s8b")
    (tmp_path / "tokens-000000-lost.s8b").write_bytes(token_file.read_bytes()[:40])
    assert read_token_files(spark, str(tmp_path)).count() == 2
    with pytest.raises(StoreError):
        write_token_files(docs_df, str(tmp_path), TOKENIZER, end_id=0)
    # Simulate corruption by overwriting the last byte.
    token_file.write_bytes(token_file.read_bytes()[:-1] + b"?")
    with pytest.raises(PythonException, match="is damaged"):
        read_token_files(spark, str(tmp_path)).count()


def test_token_id_files_job_matches_reference_tokenizer(spark, data_dir):
    expected, start = [], 0
    for doc_id, text in sorted(read_table_rows(data_dir)):
        id_bytes = encode_token_id_bytes(text)
        expected.append((doc_id, start, len(id_bytes) // 4, zlib.crc32(id_bytes)))
        start += len(id_bytes) // 4
    assert_multiset_equal(plans.token_id_files(spark, data_dir).collect(), expected)
