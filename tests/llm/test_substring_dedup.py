"""Test suffix arrays against naive sorting, and substring deduplication against window counts."""

import hashlib
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tablegate.errors import ConfigurationError
from tablegate.llm import plans, sieve
from tablegate.llm.substring_dedup import dedup_substrings
from tablegate.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_multiset_equal,
    documents,
    generate_prose,
    read_table_rows,
)


def compute_expected_substring_dedup(rows, window):
    def hash_windows(data):
        return (hash(data[pos : pos + window]) for pos in range(len(data) - window + 1))

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(key for _, data in encoded for key in hash_windows(data))
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for pos, key in enumerate(hash_windows(data)):
            if counts[key] > 1:
                duplicate_mask[pos : pos + window] = b"\1" * window
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        retained_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(data), len(data) - len(retained_bytes), spans, retained_bytes


def outcome(result_df):
    for (
        doc_id,
        n_bytes,
        n_removed,
        removed_spans,
        retained_bytes,
    ) in result_df.collect():
        yield doc_id, n_bytes, n_removed, tuple(map(tuple, removed_spans)), bytes(
            retained_bytes
        )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.binary(max_size=200)
    | st.lists(st.sampled_from(b"\0a\xff"), max_size=400).map(bytes)
)
@example(b"")
@example(b"ab" * 700)
@example(b"\0" * 600)
@example(generate_prose(1, 300).encode() * 3)
def test_suffix_array_and_lcp_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in pairwise([len(text), *suffix_array])
    ]
    assert (
        compute_permuted_lcp(data, suffix_array)[suffix_array].tolist() == expected_lcp
    )


def test_duplicate_requires_full_window_within_one_document(spark):
    passage = generate_prose(1, 100).encode("ascii", "ignore").decode()
    rows = [
        (1, f"<{passage[:200]}>"),
        (2, f"[[{passage[:200]}]"),
        (3, f"({passage[250:449]})"),
        (4, f"{{{passage[250:449]}}}"),
        (5, passage[:100]),
        (6, passage[100:200]),
    ]
    result_df = dedup_substrings(documents(spark, rows).coalesce(1))
    results_by_id = {row[0]: row[3:] for row in outcome(result_df)}
    assert results_by_id[1] == (((1, 201),), b"<>") and results_by_id[2] == (
        ((2, 202),),
        b"[[]",
    )
    assert not any(results_by_id[doc_id][0] for doc_id in (3, 4, 5, 6))


def test_hot_keys_periodic_text_and_edge_cases_match_reference(spark, at_any_size):
    shared_passages = [
        generate_prose(500, 70),
        generate_prose(501, 20),
        generate_prose(502, 27),
    ]
    rows = [
        (
            i,
            f"{generate_prose(i, 40)} {shared_passages[i % 3]} {generate_prose(i + 100, 40)}",
        )
        for i in range(60)
    ]
    rows += [
        (100, "a" * 5000),
        (101, "b" * 200),
        (102, "c" * 201),
        (103, "né " * 60 + "fin"),
    ]
    rows += [
        (
            104,
            f"{generate_prose(104, 50)} {generate_prose(105, 30)} {generate_prose(104, 50)}",
        ),
        *EDGE_CASE_ROWS,
    ]
    result_df = dedup_substrings(documents(spark, rows), hot_anchor_segments=4)
    assert_multiset_equal(
        outcome(result_df), compute_expected_substring_dedup(rows, 200)
    )


def test_adds_bloom_filter_shards_when_capacity_is_exceeded(
    spark, at_any_size, monkeypatch
):
    original_twice_seen = sieve._twice_seen
    capacities = []

    def spy_twice_seen(packets, num_shards, capacity):
        capacities.append(capacity)
        return original_twice_seen(packets, num_shards, capacity)

    monkeypatch.setattr(sieve, "_twice_seen", spy_twice_seen)
    monkeypatch.setattr(sieve, "MOST_KEYS_OF_A_SHARD", 20)
    rows = [
        (i, f"{generate_prose(i, 40)} {generate_prose(500 + i % 20, 70)}")
        for i in range(30)
    ]
    result_df = dedup_substrings(documents(spark, rows))
    assert_multiset_equal(
        outcome(result_df), compute_expected_substring_dedup(rows, 200)
    )
    assert 10 < max(capacities) <= 20


@pytest.mark.parametrize("window", [8, 21])
def test_custom_window_sizes_match_reference(spark, window):
    rows = [(i, generate_prose(i % 40, 10 + i)) for i in range(50)]
    result_df = dedup_substrings(documents(spark, rows), window)
    assert_multiset_equal(
        outcome(result_df), compute_expected_substring_dedup(rows, window)
    )


def test_rejects_window_below_minimum_size(spark):
    with pytest.raises(ConfigurationError):
        dedup_substrings(documents(spark, []), window=7)


def test_job_matches_reference(spark, data_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_removed, spans, retained_bytes in compute_expected_substring_dedup(
            read_table_rows(data_dir), 200
        )
    ]
    assert_multiset_equal(plans.substring_dedup(spark, data_dir).collect(), expected)
