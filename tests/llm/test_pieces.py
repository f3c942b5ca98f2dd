"""Test token IDs, spans and decoding against the sentencepiece library."""

import hashlib
import struct
from functools import cache
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tablegate.errors import ConfigurationError
from tablegate.llm import plans
from tablegate.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from tablegate.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_multiset_equal,
    documents,
    compute_sentencepiece_digests,
    read_table_rows,
    make_texts,
)

MODEL = resolve_tokenizer_path(plans.PIECE_MODEL)

EDGE_CASE_FRAGMENTS = [
    *"ab Z1.\n\t\0é▁ﬁ㍿ｶﾞ한😀𐍈¨Ａ",
    "  ",
    "́",
    "​",
    "　",
    "하",
    "<s>",
    "ＡＡ",
]
TEXTS = st.text(max_size=30) | st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25
).map("".join)


def field(field_number, payload):
    size = len(payload)
    prefix = bytes([field_number << 3 | 2])
    while size > 127:
        prefix = prefix + bytes([size & 127 | 128])
        size = size >> 7
    return prefix + bytes([size]) + payload


@cache
def variant(rule, squeeze, symbol):
    """Build a codec and processor with a built-in normalizer and an optional user-defined piece."""
    model = Path(MODEL).read_bytes()
    normalizer_spec = SentencePieceNormalizer(
        rule_name=rule
    ).serialized_normalizer_spec()
    model += field(3, normalizer_spec + bytes([3 << 3, 1, 4 << 3, squeeze, 5 << 3, 1]))
    model += field(1, field(1, symbol.encode()) + bytes([3 << 3, 4])) if symbol else b""
    return PieceCodec(model), SentencePieceProcessor(model_proto=model)


@pytest.mark.parametrize(
    "rules",
    [
        ("identity", 0, ""),
        ("identity", 1, ""),
        ("nmt_nfkc", 1, ""),
        ("nfkc_cf", 0, "ＡＡ"),
    ],
)
@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
@example(["", " ", "  a  b ", "éﬁ", ""])
@example(["Ａ", "ＡＡ"])
def test_ids_spans_and_decoding_match_sentencepiece(rules, texts):
    codec, processor = variant(*rules)
    columns = codec.encode(make_texts(*texts))
    assert codec.decode(columns["ids"]) == [
        processor.decode(processor.encode(text)) for text in texts
    ]
    rows = zip(texts, *(column.to_pylist() for column in columns.values()), strict=True)
    for text, ids, starts, ends in rows:
        expected = processor.encode_as_offset_mapping(text)
        spans = [
            (len(text[:a].encode()), len(text[:b].encode()))
            for a, b in expected["offsets"]
        ]
        assert ids == [*expected["ids"], processor.eos_id()]
        assert list(zip(starts[:-1], ends[:-1], strict=True)) == spans


def test_rejects_model_that_treats_whitespace_as_suffix():
    with pytest.raises(ConfigurationError):
        PieceCodec(Path(MODEL).read_bytes() + field(2, bytes([0xC0, 0x01, 1])))


def test_edge_case_rows_round_trip_and_spans_cover_text(spark):
    processor = SentencePieceProcessor(model_file=MODEL)
    encoded_df = encode_pieces(documents(spark, EDGE_CASE_ROWS), MODEL, carry=["text"])
    for row in encoded_df.toArrow().to_pylist():
        assert row["ids"] == processor.encode(row["text"] or "", add_eos=True)
        assert [0, *row["ends"]] == [*row["starts"], len((row["text"] or "").encode())]
    assert_multiset_equal(
        decode_pieces(encoded_df, MODEL).collect(),
        [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in EDGE_CASE_ROWS],
    )


def test_job_matches_sentencepiece(spark, data_dir):
    result_df = plans.piece_round_trip(spark, data_dir)
    assert_multiset_equal(
        result_df.drop("spans_sha256").collect(),
        compute_sentencepiece_digests(read_table_rows(data_dir)),
    )

    processor = SentencePieceProcessor(model_file=MODEL)
    texts = dict(read_table_rows(data_dir))
    for doc_id, digest in result_df.select("doc_id", "spans_sha256").collect():
        byte_offsets = [0, *accumulate(len(char.encode()) for char in texts[doc_id])]
        spans = [
            *processor.encode_as_offset_mapping(texts[doc_id])["offsets"],
            (-1, -1),
        ]
        packed = b"".join(
            struct.pack("<2i", byte_offsets[start], byte_offsets[end])
            for start, end in spans
        )
        assert digest == hashlib.sha256(packed).hexdigest()
