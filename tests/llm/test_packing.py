"""Test that packing matches the tokenizer, places each token once, and rarely pads or splits."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablegate.errors import ConfigurationError
from tablegate.llm import plans
from tablegate.llm.packing import PackingPolicy, assemble_sequences, pack_documents
from tablegate.llm.packing_plan import (
    enumerate_exact_fills,
    plan_patterns,
    solve_repeats,
)
from tablegate.llm.word_bpe import WordEncoder, encoder_for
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

EOS_TOKEN_ID = 1


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(plans.WORD_BPE)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return encoder_for(Path(path).read_bytes())


def get_validated_sequence_lengths(pieces, window):
    """Return each sequence's token count, asserting that sequence IDs and pieces are contiguous."""
    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(spans_by_sequence) == list(range(len(spans_by_sequence)))
    for offsets, lengths in (
        zip(*sorted(spans), strict=True) for spans in spans_by_sequence.values()
    ):
        assert min(lengths) > 0 and sum(lengths) <= window
        assert offsets == (0, *accumulate(lengths[:-1]))
    return [sum(length for _, length in spans) for spans in spans_by_sequence.values()]


EDGE_CASE_FRAGMENTS = [
    *"aZ's.,!1 \t\n\x1c\x85\xa0 éÉßÿ×İΣ́̌😀",
    "'LL",
    "J",
    "<|endoftext|>",
    "</w>",
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_word_encoder_matches_full_text_tokenization(encoder, ids_of, texts):
    ids, offsets = encoder.encode(make_texts(*texts))
    assert isinstance(encoder, WordEncoder)
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == list(map(ids_of, texts))


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_enumerates_each_exact_fill_once(depth):
    lengths = [1, 2, 3, 5, 8, 10, 13, 19, 20]
    fills = combinations_with_replacement([0, *lengths], depth)
    assert_multiset_equal(
        enumerate_exact_fills(np.array(lengths), 20, depth),
        (f for f in fills if sum(f) == 20),
    )


def test_repeat_counts_satisfy_least_squares_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(2).integers(0, 1000, 32))
    fills = enumerate_exact_fills(np.flatnonzero(histogram), 32, 3)
    matrix = np.stack([np.bincount(fill, minlength=33)[1:] for fill in fills], axis=1)
    repeats = solve_repeats(fills, histogram)
    gradient = matrix.T @ (histogram[1:] - matrix @ repeats)
    assert (
        repeats.min() >= 0
        and gradient.max() < 1e-3
        and abs(gradient[repeats > 0]).max() < 1e-2
    )


@settings(max_examples=40, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=24))
def test_patterns_allocate_one_slot_per_piece(counts):
    solved, greedy = plan_patterns(np.array([0, *counts]), 3)
    slots_by_length = Counter()
    for pattern in solved + greedy:
        for length, count in pattern.pieces:
            slots_by_length[length] += count * pattern.sequences
    assert slots_by_length == Counter(dict(enumerate(counts, 1)))
    assert all(p.tokens == len(counts) for p in solved)
    assert all(p.tokens <= len(counts) and p.sequences for p in greedy)


def test_least_squares_packs_nearly_all_of_a_large_corpus():
    tail_lengths = (
        np.random.default_rng(1).lognormal(6.4, 1.2, 10**6).astype(int) % 2047 + 1
    )
    solved, greedy = plan_patterns(np.bincount(tail_lengths, minlength=2049), 3)
    num_sequences = sum(pattern.sequences for pattern in solved + greedy)
    assert sum(pattern.sequences for pattern in solved) > 0.95 * num_sequences
    assert tail_lengths.sum() > 0.999 * 2048 * num_sequences


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, at_any_size, path, ids_of
):
    rng = random.Random(4)
    rows = [
        (n, generate_prose(n, rng.randint(0, 80))) for n in range(300)
    ] + EDGE_CASE_ROWS
    rows += [(400, "a " * 127), (401, "a " * 255), (402, "a " * 128)]
    docs_df = add_conflicting_columns(documents(spark, rows)).repartition(3)
    packed_df = pack_documents(docs_df, path, EOS_TOKEN_ID, PackingPolicy(window=128))
    pieces = packed_df.collect()
    sequences = assemble_sequences(packed_df, 70_000, 128).collect()
    sequence_lengths = get_validated_sequence_lengths(pieces, 128)
    assert sum(sequence_lengths) > 0.999 * 128 * len(sequence_lengths)

    ids_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences
    }
    actual = [
        (p.doc_id, p.doc_tokens, *token)
        for p in pieces
        for token in enumerate(
            ids_by_sequence[p.sequence_id][p.offset : p.offset + p.length], p.start
        )
    ]
    encoded = [(doc_id, [*ids_of(text), EOS_TOKEN_ID]) for doc_id, text in rows]
    expected = [(n, len(ids), *token) for n, ids in encoded for token in enumerate(ids)]
    assert_multiset_equal(actual, expected)


def test_splits_short_documents_only_when_padding_exceeds_tolerance(spark, path):
    docs_df = documents(spark, [(n, "a " * 39) for n in range(80)])
    unsplit_pieces = pack_documents(
        docs_df, path, EOS_TOKEN_ID, PackingPolicy(64, tolerated_padding=1)
    ).collect()
    assert (
        len(unsplit_pieces) == 80
        and get_validated_sequence_lengths(unsplit_pieces, 64) == [40] * 80
    )
    split_pieces = pack_documents(
        docs_df, path, EOS_TOKEN_ID, PackingPolicy(64)
    ).collect()
    assert get_validated_sequence_lengths(split_pieces, 64) == [64] * 50


@pytest.mark.parametrize(("text", "padding"), [("a b c", 0), ("a b", 13)])
def test_pads_sequence_unless_length_is_power_of_two(
    spark, path, ids_of, text, padding
):
    packed_df = pack_documents(
        documents(spark, [(5, text)]), path, 1 << 20, PackingPolicy(16)
    )
    [row] = assemble_sequences(packed_df, 9, 16).collect()
    assert (
        np.frombuffer(row.ids, "<u4").tolist()
        == [*ids_of(text), 1 << 20] + [9] * padding
    )
    assert (row.doc_ids, row.offsets) == ([5], [0])


def test_empty_table_has_no_pieces_and_null_texts_share_a_sequence(
    spark, empty_data_dir, blank_data_dir
):
    assert plans.sequence_packing(spark, empty_data_dir).isEmpty()
    assert get_validated_sequence_lengths(
        plans.sequence_packing(spark, blank_data_dir).collect(), 2048
    ) == [20]
    with pytest.raises(ConfigurationError):
        PackingPolicy(window=32_768, depth=3)


def test_job_checksums_match_reference_tokenizer(spark, data_dir, ids_of):
    pieces = plans.sequence_packing(spark, data_dir).collect()
    encoded = {
        doc_id: [*ids_of(text), EOS_TOKEN_ID]
        for doc_id, text in read_table_rows(data_dir)
    }
    doc_offsets = Counter()
    for piece in sorted(pieces):
        ids = np.array(encoded[piece.doc_id][piece.start :][: piece.length], "<u4")
        assert (piece.start, piece.ids_crc32) == (
            doc_offsets[piece.doc_id],
            zlib.crc32(ids),
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in encoded.items()}
    assert (
        len(get_validated_sequence_lengths(pieces, 2048))
        <= doc_offsets.total() / (0.98 * 2048) + 1
    )
